"""Bronze ingestion monitors: volume drops, ingestion lag, and ingestion gaps.

All rows are counted, including duplicate and invalid ones. Each monitor first aggregates Bronze to
a few rows per hour or day, so window functions run over time periods rather than transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayhouse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    micros_between,
    period_number,
    utc_date,
)
from assayhouse.operators.calendar import fill_missing_periods
from assayhouse.operators.percentiles import exact_percentiles
from assayhouse.operators.skew import skew_join
from assayhouse.sources.inputs import read_bronze
from assayhouse.sources.scratch import materialize

LAG_PERCENTILES = (50, 95, 99)


def volume_drops(
    bronze: DataFrame, baseline_days: int = 7, alert_share: float = 0.5
) -> DataFrame:
    """Compare hourly row counts, including empty hours, with the same hour on preceding days.

    An hour alerts if its count is below ``alert_share`` of the baseline mean. The first
    ``baseline_days`` days have no baseline and never alert.
    """
    hour = period_number("landed_at", HOUR).alias("hour")
    hourly_counts = fill_missing_periods(
        bronze.groupBy(hour).agg(F.count("*").alias("landed_rows")), "hour"
    )
    hour_of_day_window = Window.partitionBy(F.pmod("hour", F.lit(24)))
    baseline_window = hour_of_day_window.orderBy("hour").rowsBetween(-baseline_days, -1)
    has_history = F.count("*").over(baseline_window) == baseline_days
    baseline = F.when(has_history, F.avg("landed_rows").over(baseline_window))
    return hourly_counts.select(
        F.timestamp_micros(F.col("hour") * HOUR).alias("landed_hour"),
        "landed_rows",
        baseline.alias("baseline_rows"),
        (F.col("landed_rows") < baseline * alert_share).eqNullSafe(True).alias("alert"),
    )


def daily_lags(bronze: DataFrame, late_after: int = HOUR) -> DataFrame:
    """Compute row counts and exact ingestion lag percentiles (microseconds) per landing date."""
    lags = bronze.select(
        utc_date("landed_at").alias("landed_date"),
        micros_between("timestamp", "landed_at").alias("lag"),
    )
    counts = lags.groupBy("landed_date").agg(
        F.count("*").alias("landed_rows"),
        F.count_if(F.col("lag") > late_after).alias("late_rows"),
        F.count_if(F.col("lag") < 0).alias("future_rows"),
        F.max("lag").alias("max_lag_us"),
    )
    percentiles = exact_percentiles(lags, "landed_date", "lag", LAG_PERCENTILES)
    return counts.join(percentiles, "landed_date").select(
        *counts.drop("max_lag_us").columns,
        *(
            F.col(f"p{percentile}").alias(f"p{percentile}_lag_us")
            for percentile in LAG_PERCENTILES
        ),
        "max_lag_us",
    )


def landing_gaps(bronze: DataFrame, longer_than: int = 30 * MINUTE) -> DataFrame:
    """Find ingestion gaps and count the rows that occurred during each gap but landed after it."""
    # A gap cannot fit inside a period of the threshold's length, so only each period's min and max
    # landing times are needed. By default that leaves at most 48 rows per day to sort.
    period_bounds = bronze.groupBy(period_number("landed_at", longer_than)).agg(
        F.min("landed_at").alias("gap_end"), F.max("landed_at").alias("last_landing")
    )
    gap_start = F.lag("last_landing").over(Window.orderBy("gap_end")).alias("gap_start")
    duration_us = micros_between("gap_start", "gap_end")
    gaps = materialize(
        period_bounds.select(gap_start, "gap_end").filter(duration_us > longer_than)
    )

    gap_days = F.sequence(
        period_number("gap_start", DAY), period_number("gap_end", DAY)
    )
    events = bronze.select(
        "timestamp", "landed_at", period_number("timestamp", DAY).alias("day")
    )
    event_time = F.col("timestamp")
    start = F.col("gap_start")
    end = F.col("gap_end")
    delayed_counts = (
        skew_join(events, gaps.withColumn("day", F.explode(gap_days)), ["day"])
        .filter((event_time > start) & (event_time < end) & (F.col("landed_at") >= end))
        .groupBy("gap_start")
        .count()
    )
    return gaps.join(delayed_counts, "gap_start", "left").select(
        "gap_start",
        "gap_end",
        (duration_us / SECOND).alias("gap_seconds"),
        F.coalesce("count", F.lit(0)).alias("delayed_rows"),
    )


def volume_drop_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which Bronze ingestion volume fell well below the baseline."""
    return volume_drops(read_bronze(spark, data_dir))


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily Bronze ingestion lag to inform freshness targets and late-data thresholds."""
    return daily_lags(read_bronze(spark, data_dir))


def ingest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Bronze ingestion gaps longer than 30 minutes."""
    return landing_gaps(read_bronze(spark, data_dir))
