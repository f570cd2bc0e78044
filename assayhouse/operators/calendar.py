"""Time series gap filling and active-day filtering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Generate periods in chunks so that an outlier date cannot produce one huge array.
_PERIODS_PER_CHUNK = 10_000

# Days below this fraction of the typical daily row count are treated as outages or noise.
_ACTIVE_DAY_SHARE = 0.15


def fill_missing_periods(series: DataFrame, period_col: str) -> DataFrame:
    """Add a zero-filled row for each missing period number between the minimum and maximum."""
    bounds = series.agg(
        F.min(period_col).alias("first"), F.max(period_col).alias("last")
    )
    chunk_starts = F.sequence("first", "last", F.lit(_PERIODS_PER_CHUNK))
    chunks = bounds.select("last", F.explode(chunk_starts).alias("start"))
    chunk_end = F.least(F.col("start") + _PERIODS_PER_CHUNK - 1, "last")
    periods = chunks.select(F.explode(F.sequence("start", chunk_end)).alias(period_col))
    return periods.join(series, period_col, "left").fillna(0)


def filter_active_days(
    daily_counts: DataFrame, count_col: str, weight: Column | float = 1.0
) -> DataFrame:
    """Drop days whose row count is far below the weighted median. Expects one row per day.

    Each day is weighted by ``weight`` times the square root of its row count, so neither many
    near-empty days nor a single spike can dominate the median.
    """
    frequency = F.round(F.sqrt(count_col) * weight * 100).cast("long")
    median_count = daily_counts.agg(F.percentile(count_col, 0.5, frequency)).scalar()
    return daily_counts.filter(F.col(count_col) >= _ACTIVE_DAY_SHARE * median_count)
