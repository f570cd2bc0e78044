"""Aggregations that build Gold from Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayhouse.functions.amounts import rollup_aggregates, total_aggregates
from assayhouse.operators.silver import read_clean


def totals_by_type(silver: DataFrame) -> DataFrame:
    return silver.groupBy("transaction_type").agg(*total_aggregates())


def hourly_totals(silver: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Compute totals per type and event-time window (start inclusive, end exclusive)."""
    grouped = silver.groupBy("transaction_type", F.window("timestamp", duration))
    return flatten_window(grouped.agg(*total_aggregates()))


def flatten_window(windowed_df: DataFrame) -> DataFrame:
    """Select the Gold columns in order, replacing the ``window`` struct with its start time."""
    start = F.col("window.start").alias("hour_window")
    return windowed_df.select(
        "transaction_type", "total_transactions", "total_amount", start
    )


def roll_up_to_types(hourly: DataFrame) -> DataFrame:
    """Roll up hourly totals by type, avoiding a second scan of Silver."""
    return hourly.groupBy("transaction_type").agg(*rollup_aggregates())


def latest_rows(hourly: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest ``count`` rows, numbered from 1 and sorted by type within each hour."""
    order_by = [F.desc("hour_window"), F.asc("transaction_type")]
    position = F.row_number().over(Window.orderBy(*order_by))
    return (
        hourly.orderBy(*order_by)
        .limit(count)
        .select(position.alias("row_position"), "*")
    )


def compute_hourly_totals(
    spark: SparkSession, data_dir: str, duration: str = "1 hour"
) -> DataFrame:
    """Compute the Gold hourly totals for any window duration, without writing them."""
    return hourly_totals(read_clean(spark, data_dir), duration)
