"""Unsupervised anomaly detection on hourly ingestion metrics.

The signals for each hour are its volume and the shares of rows that are slow, late, duplicated,
invalid or of each type. Volume is modeled with daily and weekly seasonality, and shares are assumed
constant. Residuals are measured in standard deviations of count noise after a variance-stabilizing
square-root transform, so low-volume hours are not flagged just for their small sample size.
Baselines use medians to stay robust to past incidents and are fitted on active days only, so
neither outages nor isolated records that landed long before the feed started can bias them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayhouse.functions.amounts import is_valid_amount
from assayhouse.functions.times import (
    HOUR,
    MINUTE,
    floor_div,
    micros_between,
    period_number,
)
from assayhouse.operators.calendar import filter_active_days, fill_missing_periods
from assayhouse.schemas import KNOWN_TYPES
from assayhouse.sources.inputs import read_bronze
from assayhouse.sources.scratch import materialize

VOLUME = "volume"

# Scales a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_TO_STDDEV = 1.4826


def hourly_signals(bronze: DataFrame) -> DataFrame:
    """Return ``landed_rows`` and each share's numerator for every non-empty landing ``hour``."""
    rows = bronze.withColumn("hour", period_number("landed_at", HOUR))
    lag = micros_between("timestamp", "landed_at")
    txn_type = F.col("transaction_type")
    predicates = {
        "slow_share": lag > MINUTE,
        "late_share": lag > HOUR,
        "invalid_share": ~is_valid_amount(F.col("amount")),
        **{f"{name.lower()}_share": txn_type == name for name in KNOWN_TYPES},
        "unknown_type_share": ~txn_type.isin(*KNOWN_TYPES),
    }
    counts = rows.groupBy("hour").agg(
        F.count("*").alias("landed_rows"),
        *(F.count_if(predicate).alias(name) for name, predicate in predicates.items()),
    )
    first_seen = rows.groupBy("transaction_id").agg(F.min("hour").alias("hour"))
    new_id_counts = first_seen.groupBy("hour").count()
    duplicate_count = F.col("landed_rows") - F.coalesce("count", F.lit(0))
    return counts.join(new_id_counts, "hour", "left").select(
        *counts.columns, duplicate_count.alias("duplicate_share")
    )


def unusual_hours(bronze: DataFrame, alert_score: float = 5.0) -> DataFrame:
    """Rank all hours, including empty ones, by the score of their most anomalous signal.

    ``observed`` and ``expected`` refer to that signal: a row count for volume, otherwise a share.
    Hours outside the feed's active range score 0. All window functions run on hourly aggregates,
    which are small: a year has fewer than 9,000 hours.
    """
    signals = materialize(hourly_signals(bronze))
    hours = fill_missing_periods(signals, "hour").withColumn(
        VOLUME, F.col("landed_rows")
    )
    day = floor_div(F.col("hour"), 24)
    daily = signals.groupBy(day.alias("day")).agg(
        F.sum("landed_rows").alias("rows"),
        F.min("hour").alias("start"),
        F.max("hour").alias("end"),
    )
    active_days = materialize(filter_active_days(daily, "rows"))
    first_hour, last_hour = active_days.agg(F.min("start"), F.max("end")).first()
    is_scored = F.col("hour").between(first_hour, last_hour)
    unpivoted = (
        hours.unpivot(["hour", "landed_rows"], None, "signal", "hits")
        .join(active_days.select("day"), day == F.col("day"), "left")
        .withColumns(
            {"is_judged": is_scored, "is_active": is_scored & F.isnotnull("day")}
        )
    )
    top_signal = F.max(
        F.struct("anomaly_score", "signal", "observed", "expected")
    ).alias("worst")
    rank_window = Window.orderBy(F.desc("worst.anomaly_score"), "hour")
    return (
        _with_anomaly_scores(_with_baselines(unpivoted))
        .groupBy("hour", "landed_rows")
        .agg(top_signal)
        .select(
            F.row_number().over(rank_window).alias("anomaly_rank"),
            F.timestamp_micros(F.col("hour") * HOUR).alias("landed_hour"),
            "landed_rows",
            "worst.*",
            (F.col("worst.anomaly_score") >= alert_score).alias("alert"),
        )
    )


def learned_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank Bronze landing hours by anomalies in volume, lag, duplicates or transaction types."""
    return unusual_hours(read_bronze(spark, data_dir))


def _if_active(value: Column) -> Column:
    return F.when(F.col("is_active"), value)


def _with_baselines(signals: DataFrame) -> DataFrame:
    hits = F.col("hits")
    rows = F.col("landed_rows")
    day = floor_div(F.col("hour"), 24)
    active_hits = F.sum(_if_active(hits))
    active_rows = F.sum(_if_active(rows))

    def over(aggregate: Column, *partition_cols: Column) -> Column:
        return aggregate.over(Window.partitionBy("signal", *partition_cols))

    with_daily_totals = signals.withColumns(
        {
            "day_hits": _if_active(over(active_hits, day)),
            "day_rows": _if_active(over(active_rows, day)),
        }
    )
    # Pool each hour of day across all days, since the median of a low-volume hour is often zero.
    hour_share = over(active_rows, F.pmod("hour", F.lit(24))) / over(active_rows)
    day_median = F.median("day_rows")
    base_rows = (
        F.coalesce(over(day_median, F.pmod(day, F.lit(7))), over(day_median))
        * hour_share
    )
    base_share = over(F.median(F.try_divide("day_hits", "day_rows")))
    is_volume = F.col("signal") == VOLUME
    return with_daily_totals.withColumns(
        {
            "observed": F.when(is_volume, hits).otherwise(F.try_divide(hits, rows)),
            "expected": F.when(is_volume, base_rows).otherwise(base_share),
        }
    )


def _with_anomaly_scores(baselines: DataFrame) -> DataFrame:
    sqrt_observed = F.sqrt("observed")
    sqrt_expected = F.sqrt("expected")
    residual = F.when(
        F.col("signal") == VOLUME, 2 * (sqrt_observed - sqrt_expected)
    ).otherwise(
        2 * F.sqrt("landed_rows") * (F.asin(sqrt_observed) - F.asin(sqrt_expected))
    )
    residuals = baselines.withColumn("departure", F.abs(residual))
    # Scale by the MAD to allow for overdispersion: at high volume, variation exceeds count noise.
    mad = F.median(_if_active(F.col("departure"))).over(Window.partitionBy("signal"))
    score = F.col("departure") / F.greatest(_MAD_TO_STDDEV * mad, F.lit(1.0))
    return residuals.withColumn("anomaly_score", score * F.col("is_judged").cast("int"))
