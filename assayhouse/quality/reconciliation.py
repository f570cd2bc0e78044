"""Reconciliation of tables against their upstream sources: the topic, the ledger and file loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.operators.bloom import bloom_filter_by_keys
from assayhouse.operators.dedup import max_row_per_key
from assayhouse.operators.ledger import LEDGER_VALUE_COLUMNS, is_booked, latest_changes
from assayhouse.operators.messages import filter_accepted, parse_messages
from assayhouse.operators.silver import read_clean
from assayhouse.operators.skew import skew_join
from assayhouse.schemas import BRONZE, MONEY, TRANSACTION_FIELD_NAMES
from assayhouse.sources.inputs import (
    LEDGER_CHANGES,
    LOAD_EVENTS,
    TOPIC_MESSAGES,
    UPLOAD_ROWS,
    read_bronze,
    read_input,
)
from assayhouse.sources.scratch import materialize


def unlanded_messages(deliveries: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return accepted messages with no Bronze row matching on all five transaction fields.

    ``status`` is ``id_missing`` if the ID is absent from Bronze, otherwise ``version_missing``. The
    topic has short retention, so Bronze is prefiltered by the topic's IDs before any shuffle.
    """
    messages = materialize(
        filter_accepted(parse_messages(deliveries)).drop("payload").distinct()
    )
    bronze_candidates = bloom_filter_by_keys(
        bronze.select(*TRANSACTION_FIELD_NAMES), messages, "transaction_id"
    )
    unmatched = materialize(
        skew_join(
            messages, bronze_candidates.distinct(), TRANSACTION_FIELD_NAMES, "left_anti"
        )
    )

    bronze_ids = bloom_filter_by_keys(
        bronze.select("transaction_id"), unmatched, "transaction_id"
    ).distinct()
    id_statuses = bronze_ids.withColumn("status", F.lit("version_missing"))
    classified = skew_join(unmatched, id_statuses, ["transaction_id"], "left").fillna(
        {"status": "id_missing"}
    )
    return classified.select(*messages.columns, "status")


def ledger_differences(changes: DataFrame, silver: DataFrame) -> DataFrame:
    """Return transactions that differ between Silver and the ledger, each with a ``status``.

    * ``missing``: booked in the ledger but absent from Silver;
    * ``stale``: in Silver, but deleted or without a positive amount in the ledger;
    * ``unknown``: only in Silver, with an event time at or after the start of the change log;
    * ``different``: in both, but the account, type, timestamp, or amount (to the cent) differs.
    """
    ledger_records = latest_changes(changes).select(
        "transaction_id",
        is_booked().alias("booked"),
        F.struct(*LEDGER_VALUE_COLUMNS).alias("ledger"),
    )
    normalized_values = F.struct(*LEDGER_VALUE_COLUMNS).withField(
        "amount", F.col("amount").try_cast(MONEY)
    )
    silver_records = silver.select(
        "transaction_id",
        F.col("amount").alias("silver_amount"),
        normalized_values.alias("silver"),
    )
    log_start = changes.agg(F.min("committed_at")).scalar()
    booked = F.col("booked")
    status = (
        F.when(F.col("silver").isNull(), F.when(booked, "missing"))
        .when(
            booked.isNull(), F.when(F.col("silver.timestamp") >= log_start, "unknown")
        )
        .when(~booked, "stale")
        .when(F.col("ledger") != F.col("silver"), "different")
    )
    classified = ledger_records.join(silver_records, "transaction_id", "full").select(
        "transaction_id",
        status.alias("status"),
        F.when(booked, F.col("ledger.amount")).alias("ledger_amount"),
        "silver_amount",
    )
    return classified.filter(F.col("status").isNotNull())


def control_totals(events: DataFrame, uploads: DataFrame) -> DataFrame:
    """Reconcile each load's row count with the state and declared count in its latest event."""
    latest_events = max_row_per_key(
        events.filter(F.col("target_table") == BRONZE.name),
        ["load_id"],
        ["event_time", "event_id", "load_state", "declared_rows"],
    )
    received_counts = uploads.groupBy("load_id").agg(
        F.count("*").alias("received_rows")
    )
    state = F.col("load_state")
    declared_rows = F.col("declared_rows")
    status = (
        F.when(state.isNull(), "unannounced")
        .when(state == "FAILED", "failed")
        .when(state != "DONE", "unfinished")
        .when(declared_rows.isNull(), "unchecked")
        .when(declared_rows != F.col("received_rows"), "mismatch")
        .otherwise("complete")
    )
    loads = latest_events.join(received_counts, "load_id", "full").fillna(
        {"received_rows": 0}
    )
    return loads.select(
        "load_id", state, declared_rows, "received_rows", status.alias("status")
    )


def topic_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the valid messages on the topic that never reached Bronze."""
    deliveries = read_input(spark, data_dir, TOPIC_MESSAGES)
    return unlanded_messages(deliveries, read_bronze(spark, data_dir))


def ledger_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions that differ between Silver and the source ledger."""
    changes = read_input(spark, data_dir, LEDGER_CHANGES)
    return ledger_differences(changes, read_clean(spark, data_dir))


def load_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every file load against its latest load event and its declared row count."""
    events = read_input(spark, data_dir, LOAD_EVENTS)
    return control_totals(events, read_input(spark, data_dir, UPLOAD_ROWS))
