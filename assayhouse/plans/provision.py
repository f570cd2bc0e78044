"""Provision a namespace. Setup can be rerun on one that already contains data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.operators.schema_checks import check_columns
from assayhouse.plans.evolution import with_promoted_fields
from assayhouse.plans.refresh import refresh
from assayhouse.schemas import BRONZE, GOLD_BY_TYPE, LAYERS
from assayhouse.sources.inputs import scan_bronze
from assayhouse.sources.warehouse import REQUIRED_PROPERTY, Table, Warehouse


def create_tables(warehouse: Warehouse) -> None:
    """Create Bronze, Silver and both Gold tables. Existing tables keep their data."""
    for spec in LAYERS:
        warehouse.table(spec)


def set_up_warehouse(warehouse: Warehouse) -> None:
    """Create the tables and their views, and recreate the Gold by-type table empty.

    Every refresh fully rebuilds that table, so recreating it rolls out schema changes at no
    extra cost.
    """
    create_tables(warehouse)
    warehouse.table(GOLD_BY_TYPE).recreate()
    publish_declared_views(warehouse)


def publish_declared_views(warehouse: Warehouse) -> None:
    """Create a ``<table>_declared`` view for each table, without partition or load columns."""
    for spec in LAYERS:
        query = f"SELECT {', '.join(spec.names)} FROM {warehouse.table(spec).name}"
        warehouse.publish_view(f"{spec.name}_declared", query)


def import_bronze(warehouse: Warehouse, history: DataFrame) -> int:
    """Append externally ingested rows to Bronze, preserving ``landed_at`` if present."""
    check_columns(history.schema, BRONZE)
    bronze = warehouse.table(BRONZE)
    return bronze.append(with_promoted_fields(history, bronze))


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return catalog metadata for each declared column of the four tables, with row counts."""
    return reduce(
        DataFrame.unionByName, (_describe(warehouse.table(spec)) for spec in LAYERS)
    )


def provision_tables(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Set up a namespace, load and refresh it, rerun setup, and describe the stored tables."""
    warehouse = Warehouse.open(spark, namespace)
    set_up_warehouse(warehouse)
    import_bronze(warehouse, scan_bronze(spark, data_dir))
    refresh(warehouse, warehouse.table(BRONZE).read())

    reopened = Warehouse(spark, warehouse.namespace)
    set_up_warehouse(reopened)
    return describe_tables(reopened)


def _describe(table: Table) -> DataFrame:
    properties = dict(table.spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect())
    required_names = properties.get(REQUIRED_PROPERTY, "").split(",")
    df = table.scan()
    columns = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.name in required_names).alias("required"),
        )
        for position, field in enumerate(df.schema, start=1)
        if field.name in table.spec.names
    ]
    return df.agg(F.count("*").alias("row_count")).select(
        F.lit(table.spec.name).alias("table_name"),
        F.inline(F.array(*columns)),
        "row_count",
    )
