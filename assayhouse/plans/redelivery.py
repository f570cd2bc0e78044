"""Ingest valid messages that are still on the topic but missing from Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayhouse.operators.skew import skew_join
from assayhouse.plans.evolution import with_promoted_fields
from assayhouse.plans.provision import import_bronze
from assayhouse.quality.reconciliation import unlanded_messages
from assayhouse.schemas import BRONZE
from assayhouse.sources.inputs import TOPIC_MESSAGES, read_input, scan_bronze
from assayhouse.sources.scratch import materialize
from assayhouse.sources.warehouse import Warehouse


def append_missing_to_bronze(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Append each missing valid message to Bronze once, with its payload, and return the new rows.

    This is idempotent: appended messages are no longer missing on the next run.
    """
    bronze = warehouse.existing(BRONZE)
    missing = materialize(unlanded_messages(deliveries, bronze.read()).drop("status"))
    payloads = deliveries.select("message_id", deliveries.payload.alias("data"))
    joined = skew_join(payloads, missing, ["message_id"]).select(
        "message_id", *BRONZE.names
    )
    new_rows = materialize(joined.distinct())
    bronze.append(with_promoted_fields(new_rows, bronze))
    return new_rows


def land_missing_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the Bronze input, backfill missing topic messages, and return the backfilled rows."""
    warehouse = Warehouse.open(spark)
    import_bronze(warehouse, scan_bronze(spark, data_dir))
    return append_missing_to_bronze(
        warehouse, read_input(spark, data_dir, TOPIC_MESSAGES)
    )
