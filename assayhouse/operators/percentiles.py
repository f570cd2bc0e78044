"""Exact percentiles of groups that are too large to sort in one task.

The first pass uses a quantile sketch to find an interval around each requested percentile. The
second pass counts each distinct value inside the intervals and buckets the values outside them,
leaving about 0.1% of the group to sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayhouse.operators.skew import skew_join
from assayhouse.sources.scratch import materialize

# The sketch's relative rank error is at most 1 / _ACCURACY. The intervals allow twice that.
_ACCURACY = 10_000
_RANK_MARGIN = 2 / _ACCURACY
# The sketch uses doubles, whose rounding error is less than this for any bigint.
_VALUE_MARGIN = 1024


def exact_percentiles(
    df: DataFrame, key: str, value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute ``p<percent>`` per key: the value at ascending rank ceil(percent * n / 100) of n.

    ``value_col`` must be a non-null bigint column. ``df`` is read several times.
    """
    percents = sorted(percents)
    df = df.select(key, value_col)
    quantiles = [
        min(1.0, max(0.0, percent / 100 + sign * _RANK_MARGIN))
        for percent in percents
        for sign in (-1, 1)
    ]
    bounds_df = df.groupBy(key).agg(
        F.percentile_approx(value_col, quantiles, _ACCURACY).alias("bounds")
    )
    value, bounds = F.col(value_col), F.col("bounds")
    intervals = [
        (bounds[index] - _VALUE_MARGIN, bounds[index + 1] + _VALUE_MARGIN)
        for index in range(0, len(quantiles), 2)
    ]

    # Bucket each value outside the intervals just below the next interval, or just above the last.
    # This preserves the rank of every value inside an interval.
    bucket = F.coalesce(
        *(F.when(value <= high, F.greatest(value, low - 1)) for low, high in intervals),
        intervals[-1][1] + 1,
    )
    histogram_df = (
        skew_join(df, materialize(bounds_df), [key])
        .groupBy(key, bucket.alias("coarse"))
        .agg(F.count("*").alias("count"), F.bool_and(value == bucket).alias("is_exact"))
    )
    key_window = Window.partitionBy(key)
    ranked_df = histogram_df.withColumns(
        {
            "reached": F.sum("count").over(key_window.orderBy("coarse")),
            "size": F.sum("count").over(key_window),
        }
    )
    return ranked_df.groupBy(key).agg(*map(_percentile_column, percents))


def _percentile_column(percent: int) -> Column:
    meets_rank = F.col("reached") * 100 >= F.col("size") * percent
    bucket = F.min(F.when(meets_rank, F.struct("coarse", "is_exact")))
    error = F.raise_error(f"percentile {percent} lies outside the sketch's error bound")
    return (
        F.when(bucket["is_exact"], bucket["coarse"])
        .otherwise(error)
        .alias(f"p{percent}")
    )
