"""Backfill date ranges from Bronze without duplicating transactions or running a full rebuild."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.amounts import rollup_aggregates
from assayhouse.functions.times import DAY, day_number, period_number, utc_date
from assayhouse.operators.bloom import bloom_filter_by_keys
from assayhouse.operators.schema_checks import check_rows
from assayhouse.operators.silver import filter_valid_amounts, deduplicate_by_id
from assayhouse.plans.derived import create_gold, refresh_derived
from assayhouse.plans.merge import MERGE_KEY, merge
from assayhouse.schemas import (
    GOLD_HOURLY,
    SILVER,
    STRING,
    landing_table,
    required_field,
)
from assayhouse.sources.inputs import BACKFILL_REQUESTS
from assayhouse.sources.rewrite import Changes
from assayhouse.sources.scratch import materialize
from assayhouse.sources.warehouse import Warehouse, distinct_days

BACKFILL_LOG = landing_table(
    "backfill_log", (*BACKFILL_REQUESTS.columns, required_field("status", STRING))
)

# Half-open range [start, end), in days since the epoch.
DayRange = tuple[int, int]


def backfill(warehouse: Warehouse, bronze: DataFrame, start: date, end: date) -> None:
    """Reprocess the UTC days from ``start`` (inclusive) to ``end`` (exclusive).

    Each ID with a valid row in the range is deduplicated across all of Bronze, so the retained row
    may fall outside the range. Deduplicating only the range would restore discarded duplicates.
    """
    if start >= end:
        raise ValueError(f"the range from {start} to {end} holds no day")
    _reprocess(warehouse, bronze, [(day_number(start), day_number(end))])


def process_backfill_requests(
    warehouse: Warehouse,
    bronze: DataFrame,
    requests_df: DataFrame,
    requests_per_pass: int = 100,
) -> None:
    """Process every request that is not yet in the log, and log it as done or refused.

    Null, empty and reversed ranges are refused. Valid requests are batched to share Bronze scans,
    so overlapping ranges add no cost. A request is logged only after its batch completes, so an
    interrupted run resumes with the pending requests.
    """
    log_table = warehouse.table(BACKFILL_LOG)
    status = F.when(_is_valid_range(), "done").otherwise("refused")
    while True:
        pending_df = requests_df.join(log_table.read(), "request_id", "left_anti")
        batch_df = materialize(
            pending_df.orderBy("request_id").limit(requests_per_pass)
        )
        ranges_df = batch_df.filter(_is_valid_range()).select(
            F.unix_date("start_date"), F.unix_date("end_date")
        )
        if valid_ranges := ranges_df.collect():
            _reprocess(warehouse, bronze, valid_ranges)
        if log_table.append(batch_df.withColumn("status", status)) < requests_per_pass:
            return


def daily_totals_with_requests(warehouse: Warehouse) -> DataFrame:
    """Return Gold totals per day and type, counting the completed ``requests`` covering the day."""
    daily_df = (
        warehouse.table(GOLD_HOURLY)
        .read()
        .groupBy(utc_date("hour_window").alias("event_date"), "transaction_type")
        .agg(*rollup_aggregates())
    )
    years = F.explode(F.sequence(F.year("start_date"), F.year("end_date"))).alias(
        "year"
    )
    completed_df = (
        warehouse.table(BACKFILL_LOG).read().filter(F.col("status") == "done")
    )
    day = F.col("event_date")
    start = F.col("start_date")
    end = F.col("end_date")
    covers_day = (F.year(day) == F.col("year")) & (day >= start) & (day < end)
    joined_df = daily_df.join(
        completed_df.select("start_date", "end_date", years), covers_day, "left"
    )
    return joined_df.groupBy(*daily_df.columns).agg(F.count("year").alias("requests"))


def _is_valid_range() -> Column:
    return F.col("start_date") < F.col("end_date")


def _reprocess(
    warehouse: Warehouse, bronze: DataFrame, ranges: Sequence[DayRange]
) -> None:
    valid_df = filter_valid_amounts(bronze)
    in_range = _is_in_ranges(ranges)
    candidates_df = bloom_filter_by_keys(valid_df, valid_df.filter(in_range), MERGE_KEY)
    deduped_df = deduplicate_by_id(candidates_df, F.bool_or(in_range).alias("affected"))
    affected_df = materialize(deduped_df.filter("affected").drop("affected"))
    check_rows(affected_df, SILVER)

    create_gold(warehouse)
    silver = warehouse.table(SILVER)
    reprocessed_days = distinct_days(affected_df, silver.day_of_row())

    def refresh_downstream(changes: Changes) -> None:
        refresh_derived(warehouse, Changes(reprocessed_days.union(changes.days)))

    # Gold itself may need repair, so recompute its days even if Silver is unchanged.
    has_changed = F.struct(*affected_df.drop(MERGE_KEY).columns) != F.col("stored")
    if not merge(silver, affected_df, has_changed, refresh_downstream):
        refresh_downstream(Changes())


def _is_in_ranges(ranges: Sequence[DayRange]) -> Column:
    """Check whether ``timestamp`` is in any range. The outer bounds enable predicate pushdown."""
    starts, ends = zip(*ranges)
    timestamp = F.col("timestamp")
    day = period_number("timestamp", DAY)
    range_matches = F.array(*(day.between(start, end - 1) for start, end in ranges))
    return (
        (timestamp >= F.timestamp_micros(F.lit(min(starts) * DAY)))
        & (timestamp < F.timestamp_micros(F.lit(max(ends) * DAY)))
        & F.array_contains(range_matches, True)
    )
