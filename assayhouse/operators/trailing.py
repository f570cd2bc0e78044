"""Counts and sums over trailing time windows, in linear time even for hot keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayhouse.functions.times import floor_div, period_number
from assayhouse.operators.bloom import bloom_split_by_keys
from assayhouse.operators.ordered import ordered_groups
from assayhouse.operators.skew import skew_join
from assayhouse.sources.scratch import materialize

_MEASURES = ("transactions", "amount")

# A key is hot if sampling estimates that one of its windows holds at least this many rows.
_HOT_KEY_ROWS = 160
_SAMPLE_FRACTION = 1 / 16


def with_trailing_totals(
    df: DataFrame, key: str, windows: Mapping[str, int]
) -> DataFrame:
    """Add ``transactions_<label>`` and ``amount_<label>`` for each labelled window length.

    A row's window covers rows with the same ``key`` in ``(timestamp - length, timestamp]``.
    ``df`` is read several times, so it should be materialized.
    """
    period = period_number("timestamp", max(windows.values()))
    counts_df = df.sample(_SAMPLE_FRACTION, seed=0).groupBy(key, period).count()
    hot_keys_df = materialize(
        counts_df.filter(F.col("count") >= _HOT_KEY_ROWS * _SAMPLE_FRACTION).select(key)
    )
    if hot_keys_df.isEmpty():
        return _with_sliding_frame_totals(df, key, windows)
    hot_df, cold_df = bloom_split_by_keys(df, hot_keys_df, key)
    return _with_sliding_frame_totals(cold_df, key, windows).unionByName(
        _with_running_sum_totals(hot_df, key, windows)
    )


def _with_sliding_frame_totals(
    df: DataFrame, key: str, windows: Mapping[str, int]
) -> DataFrame:
    """Add totals in one shuffle. Quadratic for hot keys, as Spark recomputes each row's frame."""
    key_window = Window.partitionBy(key).orderBy("micros")
    totals = {}
    for label, length in windows.items():
        frame = key_window.rangeBetween(1 - length, 0)
        totals[f"transactions_{label}"] = F.count("*").over(frame)
        totals[f"amount_{label}"] = F.sum("amount").over(frame)
    return (
        df.withColumn("micros", F.unix_micros("timestamp"))
        .withColumns(totals)
        .drop("micros")
    )


def _with_running_sum_totals(
    df: DataFrame, key: str, windows: Mapping[str, int]
) -> DataFrame:
    """Add totals in linear time, in parallel even for a single key (van Herk, 1992).

    Time is bucketed into periods of the window length. Each window spans a suffix of one period and
    a prefix of the next, so its total is a backward running sum plus a forward one. This avoids
    subtraction, where floating-point error would lose a small amount that follows a huge one.
    """
    group_keys = [key, "timestamp"]
    per_timestamp_df = materialize(
        df.groupBy(*group_keys).agg(
            F.count("*").alias("transactions"), F.sum("amount").alias("amount")
        )
    )
    # Emit each timestamp in its own period, plus a shifted copy at the same offset in the next.
    micros = F.unix_micros("timestamp")
    length = F.col("length")
    is_shifted = F.col("age") == 1
    exploded_df = (
        per_timestamp_df.withColumn(
            "length", F.explode(F.lit(sorted(set(windows.values()))))
        )
        .withColumn("age", F.explode(F.lit([0, 1])))
        .withColumn("period", floor_div(micros, length) + F.col("age"))
        # The window start is exclusive, so a shifted copy sorts just before a row at its offset.
        .withColumn("position", F.pmod(micros, length) * 2 - F.col("age"))
    )

    def mask_measures(condition: Column, prefix: str) -> dict[str, Column]:
        return {
            prefix + name: F.when(condition, F.col(name)).otherwise(0)
            for name in _MEASURES
        }

    running_sums = (
        ordered_groups(exploded_df, [key, "length", "period"], ["position"])
        .with_running_sums(**mask_measures(~is_shifted, "new_"))
        .reversed()
        .with_running_sums(**mask_measures(is_shifted, "old_"))
    )
    totals = [
        F.max(
            F.when(length == size, F.col(f"new_{name}") + F.col(f"old_{name}"))
        ).alias(f"{name}_{label}")
        for label, size in windows.items()
        for name in _MEASURES
    ]
    return skew_join(
        df,
        running_sums.rows.filter(~is_shifted).groupBy(*group_keys).agg(*totals),
        group_keys,
    )
