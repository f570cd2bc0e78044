"""Dashboard views of the hourly Gold table. They read only aggregates, never transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayhouse.functions.amounts import rollup_aggregates
from assayhouse.functions.times import (
    HOUR,
    calendar_periods,
    day_number,
    period_number,
    utc_date,
)
from assayhouse.operators.gold import compute_hourly_totals

_HOURS_PER_WEEK = 7 * 24


def calendar_rollup(hourly: DataFrame) -> DataFrame:
    """Roll up each type's totals by day, week and month, with its amount share and peak hour."""
    peak_sort_key = F.struct(-F.col("total_transactions"), "hour_window")
    periods_df = (
        hourly.select("*", calendar_periods(utc_date("hour_window")))
        .groupBy("grain", "period_start", "transaction_type")
        .agg(
            *rollup_aggregates(),
            F.min_by("hour_window", peak_sort_key).alias("peak_hour"),
        )
    )
    period_total = F.sum("total_amount").over(
        Window.partitionBy("grain", "period_start")
    )
    amount_share = (F.col("total_amount") / period_total).alias("amount_share")
    return periods_df.select(
        *periods_df.drop("peak_hour").columns, amount_share, "peak_hour"
    )


def hourly_trend(hourly: DataFrame, start: date, end: date) -> DataFrame:
    """Return a zero-filled hourly series per type from ``start`` to ``end`` (exclusive).

    Each row includes rolling 24-hour totals and the count for the same hour a week earlier. Both
    use data from before ``start`` where needed.
    """
    first_hour = day_number(start) * 24
    last_hour = day_number(end) * 24 - 1
    if first_hour > last_hour:
        raise ValueError(f"the range from {start} to {end} holds no day")
    hours = F.explode(
        F.sequence(F.lit(first_hour), F.lit(last_hour)).cast("array<bigint>")
    ).alias("hour")
    time_spine_df = hourly.select("transaction_type").distinct().select("*", hours)
    series_df = (
        hourly.withColumn("hour", period_number("hour_window", HOUR))
        .unionByName(time_spine_df, allowMissingColumns=True)
        .fillna(0)
        .groupBy("transaction_type", "hour")
        .agg(*rollup_aggregates())
    )

    def rolling_sum(measure: str, start_hours_ago: int, end_hours_ago: int) -> Column:
        window = Window.partitionBy("transaction_type").orderBy("hour")
        return F.coalesce(
            F.sum(measure).over(window.rangeBetween(-start_hours_ago, -end_hours_ago)),
            F.lit(0),
        )

    trend_df = series_df.withColumns(
        {
            "hour_window": F.timestamp_micros(F.col("hour") * HOUR),
            "transactions_24h": rolling_sum("total_transactions", 23, 0),
            "amount_24h": rolling_sum("total_amount", 23, 0),
            "transactions_week_before": rolling_sum(
                "total_transactions", _HOURS_PER_WEEK, _HOURS_PER_WEEK
            ),
        }
    )
    return trend_df.filter(F.col("hour").between(first_hour, last_hour)).drop("hour")


def gold_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the hourly totals up to days, weeks and months."""
    return calendar_rollup(compute_hourly_totals(spark, data_dir))


def gold_hourly_trend(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 2, 19),
    end: date = date(2024, 4, 1),
) -> DataFrame:
    """Return a gap-filled hourly series for each type over the report's date range."""
    return hourly_trend(compute_hourly_totals(spark, data_dir), start, end)
