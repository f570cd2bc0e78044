"""The end-to-end workflow as one Spark application, from the producer to both Gold tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.times import HOUR, midnight, period_start
from assayhouse.plans.backfill import backfill
from assayhouse.plans.provision import create_tables
from assayhouse.plans.publish import (
    get_default_feed_path,
    new_ledger_transactions,
    publish_once,
)
from assayhouse.plans.refresh import read_gold, refresh
from assayhouse.quality.gate import Limits, check_quality_gate
from assayhouse.schemas import BRONZE
from assayhouse.sources.feeds import stream_feed
from assayhouse.sources.files import StateFile
from assayhouse.sources.inputs import TOPIC_MESSAGES, stream_input
from assayhouse.sources.warehouse import Warehouse
from assayhouse.streaming.ingest import ingest

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunStatus:
    run_id: str
    stage: str
    status: str


def run_workflow(
    warehouse: Warehouse,
    deliveries: DataFrame,
    produce: Callable[[], None] | None = None,
    limits: Limits | None = None,
    days: tuple[date, date] | None = None,
) -> RunStatus:
    """Create missing tables, ingest all available deliveries into Bronze, and then refresh.

    Args:
        produce: Callback that publishes new messages before ingestion, e.g. via ``publish_once``.
        limits: Limits for the blocking rules. If set, Bronze must pass the quality gate first.
        days: Reprocess only this UTC date range (start inclusive, end exclusive).

    Every stage is idempotent, so an interrupted workflow can simply be rerun. Its status
    (RUNNING, FAILED or SUCCEEDED) is logged and persisted in the namespace's ``_runs`` directory.
    """
    run_id = uuid4().hex

    def read_bronze_table() -> DataFrame:
        return warehouse.table(BRONZE).read()

    def check_rules() -> None:
        df = read_bronze_table()
        event_time = F.col("timestamp")
        if days:
            df = df.filter(
                (event_time >= midnight(days[0])) & (event_time < midnight(days[1]))
            )
        check_quality_gate(warehouse, df, limits, run_id)

    stages = {"create_tables": lambda: create_tables(warehouse)}
    if produce:
        stages["publish"] = produce
    stages["ingest"] = lambda: ingest(warehouse, deliveries)
    if limits is not None:
        stages["check_rules"] = check_rules
    if days:
        stages["backfill"] = lambda: backfill(warehouse, read_bronze_table(), *days)
    else:
        stages["refresh"] = lambda: refresh(warehouse, read_bronze_table())

    def record_status(stage: str, status: str) -> RunStatus:
        current = RunStatus(run_id, stage, status)
        log.info("%s", current)
        StateFile(warehouse.spark, f"{warehouse.location}/_runs/{run_id}.json").write(
            vars(current)
        )
        return current

    for stage, run_stage in stages.items():
        record_status(stage, "RUNNING")
        try:
            run_stage()
        except Exception:
            record_status(stage, "FAILED")
            raise
    return record_status(stage, "SUCCEEDED")


def messages_to_gold(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Run the workflow on the topic. Return Gold with raw Bronze row counts per type and hour."""
    warehouse = Warehouse.open(spark, namespace)
    run_workflow(warehouse, stream_input(spark, data_dir, TOPIC_MESSAGES))
    bronze_counts = (
        warehouse.table(BRONZE)
        .read()
        .groupBy(
            "transaction_type", period_start("timestamp", HOUR).alias("hour_window")
        )
        .agg(F.count("*").alias("bronze_rows"))
    )
    gold = read_gold(warehouse)
    joined = gold.join(bronze_counts, ["transaction_type", "hour_window"])
    return joined.select(*gold.columns, "bronze_rows")


def ledger_to_gold(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Run the workflow with the ledger's new inserts as its source, and return Gold."""
    warehouse = Warehouse.open(spark, namespace)
    feed = get_default_feed_path(warehouse)
    inserts = new_ledger_transactions(spark, data_dir)
    produce = partial(publish_once, warehouse, inserts, "change_id", feed)
    run_workflow(warehouse, stream_feed(spark, feed), produce)
    return read_gold(warehouse)
