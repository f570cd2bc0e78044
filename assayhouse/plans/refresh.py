"""The main batch job: rebuild Silver and both Gold tables from all of Bronze, and read them back.

Each table is computed from its stored upstream table, so all three stay consistent and Bronze is
deduplicated only once. Every write is an overwrite, so rerunning the job recovers from an
interrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.operators.gold import (
    hourly_totals,
    latest_rows,
    roll_up_to_types,
    totals_by_type,
)
from assayhouse.operators.schema_checks import check_rows
from assayhouse.operators.silver import clean, normalize_timestamp, read_clean
from assayhouse.plans.derived import create_gold, refresh_derived
from assayhouse.schemas import GOLD_BY_TYPE, GOLD_HOURLY, SILVER
from assayhouse.sources.inputs import scan_bronze
from assayhouse.sources.scratch import temporary_copy
from assayhouse.sources.sinks import Sink
from assayhouse.sources.warehouse import Warehouse

PREVIEW_ROWS = 20


def refresh(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Rebuild all three tables. If ``bronze`` fails validation, none of them is modified."""
    refresh_silver(warehouse, bronze)
    refresh_gold(warehouse)


def refresh_silver(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Overwrite Silver and return the stored table.

    Silver's rows are a subset of Bronze's, so validation runs on the scan, before the shuffle.
    """
    bronze = normalize_timestamp(bronze)
    check_rows(bronze, SILVER)
    return warehouse.store(SILVER, clean(bronze))


def refresh_gold(warehouse: Warehouse) -> None:
    """Overwrite both Gold tables, and any other derived table, from all of stored Silver."""
    create_gold(warehouse)
    refresh_derived(warehouse)


def refresh_to_sink(sink: Sink, bronze: DataFrame) -> None:
    """Rebuild all three tables in an external sink, which is never read and needs no namespace."""
    bronze = normalize_timestamp(bronze)
    check_rows(bronze, SILVER)
    with temporary_copy(clean(bronze)) as silver, temporary_copy(
        hourly_totals(silver)
    ) as hourly:
        by_type = roll_up_to_types(hourly)
        sink.overwrite({SILVER: silver, GOLD_HOURLY: hourly, GOLD_BY_TYPE: by_type})


def show_gold(warehouse: Warehouse) -> None:
    """Print the first rows of both Gold tables to stdout."""
    for spec in (GOLD_BY_TYPE, GOLD_HOURLY):
        warehouse.table(spec).read().show(PREVIEW_ROWS, truncate=False)


def read_gold(warehouse: Warehouse) -> DataFrame:
    """Return the stored hourly rows joined with the stored totals per type."""
    by_type = warehouse.table(GOLD_BY_TYPE).read()
    type_totals = by_type.toDF("transaction_type", "type_transactions", "type_amount")
    return (
        warehouse.table(GOLD_HOURLY)
        .read()
        .join(type_totals, "transaction_type", "left")
    )


def medallion_refresh(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Refresh a namespace from the Bronze input, show both Gold tables, and return them joined."""
    warehouse = Warehouse.open(spark, namespace)
    refresh(warehouse, scan_bronze(spark, data_dir))
    show_gold(warehouse)
    return read_gold(warehouse)


def silver_clean(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish only Silver: drop invalid amounts and deduplicate transactions across all history."""
    return refresh_silver(
        Warehouse.open(spark, namespace), scan_bronze(spark, data_dir)
    )


def silver_row_count(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish Silver and count the stored rows."""
    return silver_clean(spark, data_dir, namespace).agg(F.count("*").alias("count"))


def gold_by_type(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish the count and total amount per type, and return the stored table."""
    totals = totals_by_type(read_clean(spark, data_dir))
    return Warehouse.open(spark, namespace).store(GOLD_BY_TYPE, totals)


def read_gold_by_type(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Query the stored totals per type with SQL, refreshing first if the table does not exist."""
    warehouse = Warehouse.open(spark, namespace)
    if not warehouse.has(GOLD_BY_TYPE):
        refresh(warehouse, scan_bronze(spark, data_dir))
    return spark.sql(f"SELECT * FROM {warehouse.table(GOLD_BY_TYPE).name}")


def gold_hourly(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish the count and total amount per type and hour, and return the stored table."""
    totals = hourly_totals(read_clean(spark, data_dir))
    return Warehouse.open(spark, namespace).store(GOLD_HOURLY, totals)


def latest_gold_rows(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish Gold hourly and return its ten most recent rows."""
    return latest_rows(gold_hourly(spark, data_dir, namespace))


def preview_rows(
    spark: SparkSession, data_dir: str, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Dry-run a refresh and return the oldest hourly rows, where bad timestamps tend to appear."""
    totals = hourly_totals(read_clean(spark, data_dir))
    return totals.orderBy("hour_window", "transaction_type").limit(count)
