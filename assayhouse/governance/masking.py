"""Column-level policy tags and tag-based masked views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.amounts import rollup_aggregates, total_aggregates
from assayhouse.functions.privacy import mask_sql
from assayhouse.operators.silver import read_clean
from assayhouse.operators.skew import skew_join
from assayhouse.plans.refresh import refresh_silver
from assayhouse.schemas import SILVER, TableSpec
from assayhouse.sources.inputs import ACCESS_GRANTS, read_input, scan_bronze
from assayhouse.sources.scratch import materialize
from assayhouse.sources.warehouse import Table, Warehouse

SENSITIVE = "Sensitive"

# Maps column names to policy tags.
POLICY = {"account_id": SENSITIVE}

_TAG_PREFIX = "policy_tag="


def tag_column(table: Table, column: str, tag: str) -> None:
    """Store a tag as the column comment, visible to all readers through ``DESCRIBE TABLE``."""
    statement = f"ALTER TABLE {table.name} ALTER COLUMN `{column}` COMMENT :tag"
    table.spark.sql(statement, {"tag": _TAG_PREFIX + tag})


def column_tags(table: Table) -> dict[str, str]:
    comments = {
        field.name: field.metadata.get("comment", "") for field in table.scan().schema
    }
    return {
        name: comment.removeprefix(_TAG_PREFIX)
        for name, comment in comments.items()
        if comment.startswith(_TAG_PREFIX)
    }


def publish_masked_view(warehouse: Warehouse, spec: TableSpec = SILVER) -> DataFrame:
    """Apply the policy tags and publish ``<table>_masked`` with every Sensitive column masked.

    The underlying table data is not modified.
    """
    table = warehouse.table(spec)
    for column in POLICY.keys() & spec.names:
        tag_column(table, column, POLICY[column])
    tags = column_tags(table)
    select_exprs = [
        f"{mask_sql(name)} AS `{name}`" if tags.get(name) == SENSITIVE else f"`{name}`"
        for name in spec.names
    ]
    query = f"SELECT {', '.join(select_exprs)} FROM {table.name}"
    return warehouse.publish_view(f"{spec.name}_masked", query)


def get_current_permissions(grants: DataFrame) -> DataFrame:
    """Return whether each reader group's latest decision on the Sensitive tag is a grant."""
    decision = F.struct("decided_at", "grant_id", "decision")
    latest = F.max(F.when(F.col("policy_tag") == SENSITIVE, decision))["decision"]
    return grants.groupBy("reader_group").agg(
        latest.eqNullSafe("GRANT").alias("may_unmask")
    )


def totals_as_seen_by_groups(silver: DataFrame, grants: DataFrame) -> DataFrame:
    """Return account totals per reader group, combining accounts with the same masked ID.

    The masked and unmasked totals are each aggregated once, then joined to the reader groups.
    """
    visible_account_id = F.when(F.col("may_unmask"), F.col("account_id")).otherwise(
        F.expr(mask_sql("account_id"))
    )
    totals = materialize(
        silver.groupBy("account_id")
        .agg(*total_aggregates())
        .withColumn("may_unmask", F.explode(F.lit([True, False])))
        .groupBy("may_unmask", visible_account_id.alias("account_id"))
        .agg(*rollup_aggregates())
    )
    return skew_join(
        totals, materialize(get_current_permissions(grants)), ["may_unmask"]
    ).select(
        "reader_group", "account_id", "may_unmask", "total_transactions", "total_amount"
    )


def mask_sensitive_columns(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish Silver and return a view of it with ``account_id`` masked."""
    warehouse = Warehouse.open(spark, namespace)
    refresh_silver(warehouse, scan_bronze(spark, data_dir))
    return publish_masked_view(warehouse)


def reader_group_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account totals per reader group, unmasked only for groups with a current grant."""
    grants = read_input(spark, data_dir, ACCESS_GRANTS)
    return totals_as_seen_by_groups(read_clean(spark, data_dir), grants)
