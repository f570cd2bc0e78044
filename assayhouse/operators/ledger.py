"""Operators for the ledger change log. A transaction's changes are ordered by ``change_id`` only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.operators.dedup import max_row_per_key
from assayhouse.operators.ordered import ordered_groups
from assayhouse.sources.scratch import materialize

INSERT = "I"
DELETE = "D"

LEDGER_VALUE_COLUMNS = ("account_id", "amount", "transaction_type", "timestamp")


def filter_inserts(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("change_kind") == INSERT)


def is_booked() -> Column:
    """Return a predicate for changes that are not deletes and have a positive amount."""
    return (F.col("change_kind") != DELETE) & F.coalesce(
        F.col("amount") > 0, F.lit(False)
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each transaction, which may be a delete."""
    order_by = ["change_id", "change_kind", "committed_at", *LEDGER_VALUE_COLUMNS]
    return max_row_per_key(changes, ["transaction_id"], order_by)


def versions(changes: DataFrame) -> DataFrame:
    """Return every version of each transaction with its validity interval (SCD Type 2).

    Every non-delete change opens a version, and the next change of any kind closes it. Version
    numbers continue after a delete. ``valid_to`` is null for current versions.
    """
    starts_version = F.col("change_kind") != DELETE
    ordered_changes = (
        ordered_groups(
            materialize(changes.distinct()), ["transaction_id"], ["change_id"]
        )
        .with_running_sums(version_number=starts_version.cast("int"))
        .with_next("next", "committed_at", "change_kind")
    )
    return ordered_changes.rows.filter(starts_version).select(
        "transaction_id",
        F.col("version_number").cast("int"),
        *LEDGER_VALUE_COLUMNS,
        F.col("committed_at").alias("valid_from"),
        F.col("next.committed_at").alias("valid_to"),
        F.col("next.change_kind").eqNullSafe(DELETE).alias("ended_by_delete"),
    )
