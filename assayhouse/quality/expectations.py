"""Data quality rules checked before the Silver write. Failing rows are stored for review."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from assayhouse.functions.amounts import is_valid_amount
from assayhouse.functions.times import format_iso_timestamp
from assayhouse.operators.skew import skew_join
from assayhouse.operators.uploads import parse_upload_amount
from assayhouse.schemas import (
    KNOWN_TYPES,
    STRING,
    TRANSACTION_FIELD_NAMES,
    TableSpec,
    optional,
    required_field,
)
from assayhouse.sources.inputs import UPLOAD_ROWS, read_bronze, read_input
from assayhouse.sources.scratch import materialize
from assayhouse.sources.warehouse import Warehouse

# Fields are stored as strings because a failing upload row may not parse to the expected types.
FAILED_ROWS = TableSpec(
    "quality_failures",
    (
        required_field("source_name", STRING),
        *(optional(name, STRING) for name in TRANSACTION_FIELD_NAMES),
        required_field("broken_rules", ArrayType(STRING)),
    ),
)


def transaction_rules(amount: Column) -> dict[str, Column]:
    """Return the standard rules, which require ``id_repeated`` from ``flag_duplicate_ids``."""
    has_id = F.col("transaction_id").isNotNull()
    return {
        "id_not_null": has_id,
        "id_unique": has_id & ~F.col("id_repeated"),
        "account_not_null": F.col("account_id").isNotNull(),
        "amount_positive": is_valid_amount(amount),
        "type_known": F.col("transaction_type").isin(*KNOWN_TYPES),
    }


def flag_duplicate_ids(df: DataFrame) -> DataFrame:
    """Add ``id_repeated``, which is true if another row has the same ``transaction_id``."""
    id_flags = df.groupBy("transaction_id").agg((F.count("*") > 1).alias("id_repeated"))
    duplicate_ids = materialize(id_flags.filter("id_repeated"))
    return skew_join(df, duplicate_ids, ["transaction_id"], "left").fillna(
        {"id_repeated": False}
    )


def find_failing_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return failing rows with their failed rules in ``broken_rules``. A null result fails."""
    violations = [
        F.when(~predicate.eqNullSafe(True), name) for name, predicate in rules.items()
    ]
    failing_rows = df.filter(F.coalesce(*violations).isNotNull())
    return failing_rows.withColumn(
        "broken_rules", F.array_compact(F.array(*violations))
    )


def build_rule_report(
    df: DataFrame, failing_rows: DataFrame, rule_names: list[str]
) -> DataFrame:
    """Return checked and failed row counts for each rule, even if the input is empty."""
    checked_rows = df.select(F.lit(None).cast("array<string>").alias("broken_rules"))
    violations = F.col("broken_rules")
    counts = checked_rows.unionByName(failing_rows.select(violations)).agg(
        F.count_if(violations.isNull()).alias("checked_rows"),
        *(
            F.count_if(F.array_contains(violations, name)).alias(name)
            for name in rule_names
        ),
    )
    return counts.unpivot(
        "checked_rows", rule_names, "rule_name", "failed_rows"
    ).select(
        "rule_name",
        "checked_rows",
        "failed_rows",
        (F.col("failed_rows") == 0).alias("passed"),
    )


def check_sources(
    warehouse: Warehouse, bronze: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Apply the standard rules to Bronze and uploads, store failing rows, and report per rule."""

    def find_source_failures(
        source_name: str, df: DataFrame, rules: Mapping[str, Column]
    ) -> DataFrame:
        flagged = flag_duplicate_ids(df.select(*TRANSACTION_FIELD_NAMES))
        return find_failing_rows(flagged, rules).withColumn(
            "source_name", F.lit(source_name)
        )

    bronze_rules = transaction_rules(F.col("amount"))
    string_casts = {
        "amount": F.col("amount").cast("string"),
        "timestamp": format_iso_timestamp("timestamp"),
    }
    bronze_failures = find_source_failures("bronze", bronze, bronze_rules).withColumns(
        string_casts
    )
    upload_failures = find_source_failures(
        "upload", uploads, transaction_rules(parse_upload_amount())
    )
    stored_failures = warehouse.store(
        FAILED_ROWS, bronze_failures.unionByName(upload_failures)
    )

    def build_source_report(source_name: str, df: DataFrame) -> DataFrame:
        failing_rows = stored_failures.filter(F.col("source_name") == source_name)
        rule_report = build_rule_report(df, failing_rows, list(bronze_rules))
        return rule_report.select(F.lit(source_name).alias("source_name"), "*")

    return build_source_report("bronze", bronze).unionByName(
        build_source_report("upload", uploads)
    )


def quality_expectations(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Validate all Bronze and upload rows against the standard rules."""
    bronze = read_bronze(spark, data_dir)
    uploads = read_input(spark, data_dir, UPLOAD_ROWS)
    return check_sources(Warehouse.open(spark, namespace), bronze, uploads)
