"""Tables derived from stored Silver, and the logic that keeps them in sync with it.

Changed hours are recomputed. Unlike applying incremental deltas, recomputation is safe to retry
after a failure and never drifts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.amounts import rollup_aggregates
from assayhouse.functions.times import hour_range_filter
from assayhouse.operators.gold import hourly_totals, roll_up_to_types
from assayhouse.schemas import (
    BIGINT,
    DOUBLE,
    GOLD_BY_TYPE,
    GOLD_HOURLY,
    SILVER,
    STRING,
    TIMESTAMP,
    required_field,
    summary_table,
)
from assayhouse.sources.rewrite import Changes
from assayhouse.sources.warehouse import Table, Warehouse, distinct_days

WINDOW = "1 hour"
SLIDE = "15 minutes"

_WINDOW_TOTALS = (
    required_field("transaction_type", STRING),
    required_field("window_start", TIMESTAMP),
    required_field("total_transactions", BIGINT),
    required_field("total_amount", DOUBLE),
)
QUARTER_HOUR_TOTALS = summary_table(
    "gold_quarter_hours", _WINDOW_TOTALS, "window_start"
)
SLIDING_TOTALS = summary_table("gold_sliding_hours", _WINDOW_TOTALS, "window_start")


def create_gold(warehouse: Warehouse) -> None:
    warehouse.table(GOLD_BY_TYPE)
    warehouse.table(GOLD_HOURLY)


def refresh_derived(warehouse: Warehouse, changes: Changes | None = None) -> None:
    """Refresh each derived table in the namespace, for the given ``changes`` or for all days.

    Every job that merges into Silver calls this last, so no job leaves another job's table stale.
    """
    silver = warehouse.table(SILVER)
    changes = changes or Changes(silver.days())
    if warehouse.has(GOLD_HOURLY):
        hourly = warehouse.table(GOLD_HOURLY)
        recompute_totals(hourly, silver, hourly_totals, changes)
        warehouse.table(GOLD_BY_TYPE).overwrite(roll_up_to_types(hourly.read()))
    if warehouse.has(SLIDING_TOTALS):
        _refresh_sliding_totals(warehouse, silver, changes)


def backfill_derived_tables(warehouse: Warehouse) -> None:
    """Backfill derived tables that are new or missing days. Required at stream startup."""
    days = warehouse.table(SILVER).days()
    if days and any(_iter_staleness_checks(warehouse, days)):
        refresh_derived(warehouse, Changes())


def recompute_totals(
    target: Table,
    source: Table,
    aggregate: Callable[[DataFrame], DataFrame],
    changes: Changes,
) -> set[str]:
    """Recompute the totals in ``target`` with ``aggregate`` and return the days written.

    Each total must fall within a single hour. For a changed day, only the changed hours are read
    from ``source`` and the other totals are preserved. A day present in only one of the tables,
    e.g. when ``target`` is new, is recomputed in full.
    """
    full_days = source.days() ^ target.days()
    if changes.hours is None:
        full_days |= set(changes.days)
    if partial_days := set(changes.days) - full_days:
        source_time = source.spec.day_of[0]
        target_time = target.spec.day_of[0]
        changed = source.read(partial_days).filter(
            hour_range_filter(source_time, changes.hours)
        )
        unchanged = target.read(partial_days).filter(
            ~hour_range_filter(target_time, changes.hours)
        )
        totals = aggregate(source.read(full_days).union(changed)).unionByName(unchanged)
        target.replace_days(totals, full_days | partial_days)
    elif full_days:
        target.replace_days(aggregate(source.read(full_days)), full_days)
    return full_days | partial_days


def _iter_staleness_checks(
    warehouse: Warehouse, silver_days: set[str]
) -> Iterator[bool]:
    if warehouse.has(GOLD_HOURLY):
        yield warehouse.table(GOLD_HOURLY).days() != silver_days
        yield warehouse.table(GOLD_BY_TYPE).read().isEmpty()
    if warehouse.has(SLIDING_TOTALS):
        yield warehouse.table(QUARTER_HOUR_TOTALS).days() != silver_days
        yield not warehouse.table(SLIDING_TOTALS).days() >= silver_days


def _quarter_hour_totals(silver: DataFrame) -> DataFrame:
    return hourly_totals(silver, SLIDE).withColumnRenamed("hour_window", "window_start")


def _refresh_sliding_totals(
    warehouse: Warehouse, silver: Table, changes: Changes
) -> None:
    """Recompute windows that overlap the changed days, including those starting the day before.

    Windows are rolled up from stored quarter-hour totals, so each Silver row is aggregated once
    instead of four times and adjacent days are never read from Silver.
    """
    quarters = warehouse.table(QUARTER_HOUR_TOTALS)
    windows = warehouse.table(SLIDING_TOTALS)
    days = recompute_totals(quarters, silver, _quarter_hour_totals, changes) | (
        silver.days() ^ windows.days()
    )

    day = F.col("day")
    dates = F.lit(sorted(days)).cast("array<date>")
    days_df = warehouse.spark.range(1, numPartitions=1).select(
        F.explode(dates).alias("day")
    )
    start_days = distinct_days(days_df, day - 1, day)
    window_totals = (
        quarters.read(distinct_days(days_df, day - 1, day, day + 1))
        .groupBy("transaction_type", F.window("window_start", WINDOW, SLIDE))
        .agg(*rollup_aggregates())
        .withColumn("window_start", F.col("window.start"))
    )
    windows.replace_days(
        window_totals.filter(windows.row_is_in(start_days)), start_days
    )
