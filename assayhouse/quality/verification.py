"""Verification that the totals in the stored Gold tables match the stored Silver table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.amounts import rollup_aggregates, total_aggregates
from assayhouse.functions.times import HOUR, period_start
from assayhouse.plans.refresh import refresh
from assayhouse.schemas import GOLD_BY_TYPE, GOLD_HOURLY, SILVER, TableSpec
from assayhouse.sources.inputs import scan_bronze
from assayhouse.sources.scratch import materialize
from assayhouse.sources.warehouse import Warehouse

# Floating-point sums vary slightly with the order of addition.
RELATIVE_TOLERANCE = 1e-9


class VerificationError(RuntimeError):
    """A published table's totals do not match Silver."""


def compare_published(warehouse: Warehouse) -> DataFrame:
    """Summarize each published table, with ``agrees`` set if its totals match Silver."""

    def summarize_table(
        spec: TableSpec, aggregates: list[Column], event_time: Column
    ) -> DataFrame:
        summary = (
            warehouse.existing(spec)
            .read()
            .agg(
                F.count("*").alias("row_count"),
                *aggregates,
                period_start(F.max(event_time), HOUR).alias("latest_hour"),
            )
        )
        return summary.select(F.lit(spec.name).alias("table_name"), "*").fillna(0)

    summaries = [
        summarize_table(SILVER, total_aggregates(), F.col("timestamp")),
        summarize_table(
            GOLD_BY_TYPE, rollup_aggregates(), F.lit(None).cast("timestamp")
        ),
        summarize_table(GOLD_HOURLY, rollup_aggregates(), F.col("hour_window")),
    ]
    report = materialize(reduce(DataFrame.unionByName, summaries))
    silver_totals = (
        report.filter(F.col("table_name") == SILVER.name).drop("latest_hour").first()
    )
    tolerance = RELATIVE_TOLERANCE * silver_totals.total_amount
    matches_silver = (
        F.col("total_transactions") == silver_totals.total_transactions
    ) & (
        (F.col("total_amount") == silver_totals.total_amount)
        | (F.abs(F.col("total_amount") - silver_totals.total_amount) <= tolerance)
    )
    return report.withColumn("agrees", matches_silver)


def verify(warehouse: Warehouse) -> DataFrame:
    """Return the ``compare_published`` report, or raise if a table is missing or mismatched."""
    report = compare_published(warehouse)
    if mismatches := [
        row.asDict()
        for row in report.drop("latest_hour").filter("NOT agrees").collect()
    ]:
        raise VerificationError(f"tables disagree with Silver: {mismatches}")
    return report


def verify_published_tables(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Refresh from the Bronze input, then verify the stored tables."""
    warehouse = Warehouse.open(spark, namespace)
    refresh(warehouse, scan_bronze(spark, data_dir))
    return verify(warehouse)
