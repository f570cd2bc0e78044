"""Maintain Silver and its aggregates directly from the message stream, bypassing Bronze.

To match the batch result exactly, these jobs use no watermark, which would evict old IDs and drop
late rows. The Silver table is their only state, and each batch is merged into it. They share one
stream and checkpoint, and update whichever aggregate tables exist in the namespace.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.operators.messages import (
    ACCEPTED,
    filter_accepted,
    parse_messages,
    filter_rejected,
)
from assayhouse.plans.derived import (
    SLIDING_TOTALS,
    backfill_derived_tables,
    create_gold,
)
from assayhouse.plans.merge import merge_into_silver
from assayhouse.plans.quarantine import MESSAGE_QUARANTINE
from assayhouse.plans.refresh import read_gold, refresh
from assayhouse.schemas import GOLD_HOURLY, SILVER, TableSpec
from assayhouse.sources.files import StateFile, exists
from assayhouse.sources.inputs import TOPIC_MESSAGES, scan_bronze, stream_input
from assayhouse.sources.warehouse import Warehouse
from assayhouse.streaming.runner import MicroBatch, run_stream, stream_folder

_STREAM_NAME = "live_silver"

# Snapshot of the hourly Gold table at the batch-to-streaming cutover.
GOLD_AT_CUTOVER = TableSpec("gold_hourly_at_cutover", GOLD_HOURLY.columns)


def run_silver_stream(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> None:
    """Merge each batch of accepted messages into Silver, and quarantine the rest.

    New aggregate tables are first backfilled from existing data, even if no messages arrive.
    """
    quarantine_table = warehouse.table(MESSAGE_QUARANTINE)
    backfill_derived_tables(warehouse)

    def merge_batch(batch: MicroBatch) -> None:
        batch.append_once(quarantine_table, filter_rejected(batch.rows))
        merge_into_silver(warehouse, filter_accepted(batch.rows))

    rejected_payload = F.when(F.col("verdict") != ACCEPTED, F.col("payload"))
    parsed_df = parse_messages(deliveries).withColumn("payload", rejected_payload)
    run_stream(warehouse, _STREAM_NAME, parsed_df, merge_batch, every)


def run_gold_stream(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> None:
    """Stream into Silver and update both Gold tables for the hours affected by each batch."""
    create_gold(warehouse)
    run_silver_stream(warehouse, deliveries, every)


def keep_sliding_totals_current(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> None:
    """Maintain Silver and per-type totals over one-hour windows that slide every 15 minutes."""
    warehouse.table(SLIDING_TOTALS)
    run_silver_stream(warehouse, deliveries, every)


def cut_over(
    warehouse: Warehouse,
    read_bronze: Callable[[], DataFrame],
    deliveries: DataFrame,
    every: str | None = None,
) -> None:
    """Switch from batch refreshes to streaming, preserving history the topic no longer retains.

    Silver and Gold are seeded from Bronze once; later runs do not read Bronze.
    Messages present in both Bronze and the topic are deduplicated by ID.
    """
    seed_marker = StateFile(
        warehouse.spark, f"{stream_folder(warehouse, _STREAM_NAME)}/seeded.json"
    )
    if not seed_marker.read():
        if exists(
            warehouse.spark, f"{stream_folder(warehouse, _STREAM_NAME)}/checkpoint"
        ):
            raise RuntimeError(
                "the stream has run here already; seeding would erase what it added"
            )
        refresh(warehouse, read_bronze())
        warehouse.store(GOLD_AT_CUTOVER, warehouse.table(GOLD_HOURLY).read())
        seed_marker.write(True)
    run_gold_stream(warehouse, deliveries, every)


def stream_silver(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Stream all available messages into Silver and return the table."""
    warehouse = Warehouse.open(spark, namespace)
    run_silver_stream(warehouse, stream_input(spark, data_dir, TOPIC_MESSAGES))
    return warehouse.table(SILVER).read()


def stream_gold_hourly(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Stream all available messages into Silver and Gold, and return the hourly Gold table."""
    warehouse = Warehouse.open(spark, namespace)
    run_gold_stream(warehouse, stream_input(spark, data_dir, TOPIC_MESSAGES))
    return warehouse.table(GOLD_HOURLY).read()


def stream_sliding_totals(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Stream all available messages into Silver and return the updated sliding-window totals."""
    warehouse = Warehouse.open(spark, namespace)
    keep_sliding_totals_current(
        warehouse, stream_input(spark, data_dir, TOPIC_MESSAGES)
    )
    return warehouse.table(SLIDING_TOTALS).read()


def batch_to_stream_cutover(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Seed from Bronze, process available messages and return Gold with its counts at cutover."""
    warehouse = Warehouse.open(spark, namespace)
    deliveries = stream_input(spark, data_dir, TOPIC_MESSAGES)
    cut_over(warehouse, lambda: scan_bronze(spark, data_dir), deliveries)
    join_keys = ["transaction_type", "hour_window"]
    gold_df = read_gold(warehouse)
    seeded_df = (
        warehouse.table(GOLD_AT_CUTOVER).read().select(*join_keys, "total_transactions")
    )
    joined_df = gold_df.join(seeded_df.toDF(*join_keys, "seeded"), join_keys, "left")
    return joined_df.select(
        *gold_df.columns, F.coalesce("seeded", F.lit(0)).alias("seeded_transactions")
    )
