"""Streaming ingestion that writes each delivery to Bronze or quarantine exactly once."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from assayhouse.operators.messages import (
    filter_accepted,
    parse_messages,
    filter_rejected,
)
from assayhouse.plans.evolution import with_promoted_fields
from assayhouse.plans.quarantine import MESSAGE_QUARANTINE
from assayhouse.schemas import BRONZE
from assayhouse.sources.inputs import TOPIC_MESSAGES, stream_input
from assayhouse.sources.warehouse import Warehouse
from assayhouse.streaming.runner import MicroBatch, run_stream

log = logging.getLogger(__name__)


def ingest(
    warehouse: Warehouse, deliveries: DataFrame, every: str | None = None
) -> None:
    """Validate and decode a stream of deliveries and append them to Bronze, without a shuffle.

    No cleaning is applied: redeliveries, late rows and invalid amounts are all written, and
    ``data`` preserves the raw payload.
    """
    bronze_table = warehouse.table(BRONZE)
    quarantine_table = warehouse.table(MESSAGE_QUARANTINE)

    def write_batch(batch: MicroBatch) -> None:
        accepted_df = filter_accepted(batch.rows).withColumnRenamed("payload", "data")
        ingested_count = batch.append_once(
            bronze_table, with_promoted_fields(accepted_df, bronze_table)
        )
        rejected_count = batch.append_once(
            quarantine_table, filter_rejected(batch.rows)
        )
        log.info(
            "batch %d: %d rows landed, %d rejected",
            batch.number,
            ingested_count,
            rejected_count,
        )

    run_stream(warehouse, "ingest", parse_messages(deliveries), write_batch, every)


def ingest_bronze_stream(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Ingest all available messages and return Bronze with each row's ``message_id``."""
    warehouse = Warehouse.open(spark, namespace)
    ingest(warehouse, stream_input(spark, data_dir, TOPIC_MESSAGES))
    return warehouse.table(BRONZE).read().select("message_id", *BRONZE.names)
