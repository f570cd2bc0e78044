"""Apply the ledger's change data capture (CDC) stream to a replica table and its aggregates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.operators.gold import hourly_totals
from assayhouse.operators.ledger import (
    DELETE,
    LEDGER_VALUE_COLUMNS,
    is_booked,
    latest_changes,
)
from assayhouse.plans.derived import recompute_totals
from assayhouse.plans.merge import merge
from assayhouse.schemas import (
    BIGINT,
    MONEY_TOTAL,
    STRING,
    TIMESTAMP,
    TableSpec,
    required_field,
    summary_table,
)
from assayhouse.sources.feeds import replay
from assayhouse.sources.inputs import LEDGER_CHANGES, read_input, stream_input
from assayhouse.sources.rewrite import Changes
from assayhouse.sources.warehouse import Warehouse
from assayhouse.streaming.runner import MicroBatch, run_stream

# The latest change per transaction. Deletes are retained as tombstones, partitioned by commit
# date, so that an older change arriving late cannot restore a deleted row.
LEDGER_STATE = TableSpec(
    "ledger_state",
    LEDGER_CHANGES.columns,
    day_column="event_date",
    day_of=("timestamp", "committed_at"),
    bucket_by="transaction_id",
)
LEDGER_HOURLY = summary_table(
    "ledger_hourly",
    (
        required_field("transaction_type", STRING),
        required_field("total_transactions", BIGINT),
        required_field("total_amount", MONEY_TOTAL),
        required_field("hour_window", TIMESTAMP),
    ),
    "hour_window",
)


def live_transactions(warehouse: Warehouse) -> DataFrame:
    """Publish and return the ``ledger_transactions`` view: the replica without tombstones."""
    return warehouse.publish_view(
        "ledger_transactions",
        f"""
        SELECT transaction_id, {", ".join(LEDGER_VALUE_COLUMNS)}, change_id
        FROM {warehouse.table(LEDGER_STATE).name}
        WHERE change_kind != '{DELETE}'
        """,
    )


def apply_changes(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> None:
    """Merge a CDC stream, keeping the highest ``change_id`` per key regardless of arrival order."""
    state_table = warehouse.table(LEDGER_STATE)
    live_transactions(warehouse)

    def merge_batch(batch: MicroBatch) -> None:
        is_newer = F.col("change_id") > F.col("stored.change_id")
        merge(
            state_table,
            batch.rows,
            is_newer,
            partial(_refresh_totals, warehouse),
            latest_changes,
        )

    run_stream(warehouse, "ledger", changes, merge_batch, every)


def keep_ledger_totals_current(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> None:
    """Apply changes and recompute the totals for each changed row's old and new hour.

    A new totals table is first backfilled from the existing replica, even if no changes arrive.
    """
    warehouse.table(LEDGER_HOURLY)
    _refresh_totals(warehouse, Changes())
    apply_changes(warehouse, changes, every)


def ledger_cdc_merge(
    spark: SparkSession, data_dir: str, increments: int = 3
) -> DataFrame:
    """Replay the change log in commit order and return the non-deleted transactions."""
    warehouse = Warehouse.open(spark)
    for changes in replay(
        read_input(spark, data_dir, LEDGER_CHANGES), "committed_at", increments
    ):
        apply_changes(warehouse, changes)
    return live_transactions(warehouse)


def stream_ledger_gold(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Apply all available changes and return exact hourly totals of booked transactions."""
    warehouse = Warehouse.open(spark, namespace)
    keep_ledger_totals_current(warehouse, stream_input(spark, data_dir, LEDGER_CHANGES))
    return warehouse.table(LEDGER_HOURLY).read()


def _refresh_totals(warehouse: Warehouse, changes: Changes) -> None:
    if warehouse.has(LEDGER_HOURLY):
        hourly_table = warehouse.table(LEDGER_HOURLY)
        state_table = warehouse.table(LEDGER_STATE)
        recompute_totals(hourly_table, state_table, _booked_totals, changes)


def _booked_totals(state: DataFrame) -> DataFrame:
    booked_df = state.filter(is_booked()).dropna()
    return hourly_totals(
        booked_df.withColumn("amount", F.col("amount").cast(MONEY_TOTAL))
    )
