"""Validate and load uploaded files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.amounts import total_aggregates
from assayhouse.functions.times import utc_date
from assayhouse.operators.schema_checks import check_rows
from assayhouse.operators.silver import filter_valid_amounts, deduplicate_by_id
from assayhouse.operators.skew import skew_join
from assayhouse.operators.uploads import (
    filter_valid_lines,
    count_errors_per_load,
    filter_invalid_lines,
    parse_uploads,
)
from assayhouse.plans.refresh import refresh_gold
from assayhouse.schemas import (
    BRONZE,
    SILVER,
    STRING,
    TRANSACTION_COLUMNS,
    TRANSACTION_FIELD_NAMES,
    TableSpec,
    landing_table,
    required_field,
)
from assayhouse.sources.inputs import UPLOAD_ROWS, read_input, scan_bronze
from assayhouse.sources.scratch import materialize
from assayhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UPLOAD_QUARANTINE = landing_table(
    "upload_quarantine", (*UPLOAD_ROWS.columns, required_field("reason", STRING))
)
VALID_LOADS = TableSpec("conforming_loads", TRANSACTION_COLUMNS)


def store_valid_loads(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Store rows only from files with no validation errors. Return error counts per file."""
    parsed = parse_uploads(lines)
    report = materialize(count_errors_per_load(parsed))
    rejected_loads = report.filter(~F.col("conforms")).select("load_id")
    accepted_lines = skew_join(lines, rejected_loads, ["load_id"], "left_anti")
    warehouse.table(VALID_LOADS).overwrite(
        filter_valid_lines(parse_uploads(accepted_lines))
    )
    return report


def quarantine_lines(warehouse: Warehouse, parsed: DataFrame) -> int:
    return warehouse.table(UPLOAD_QUARANTINE).append_new(
        filter_invalid_lines(parsed), "row_id"
    )


def load_lines(warehouse: Warehouse, parsed: DataFrame) -> None:
    """Append valid lines to Bronze and invalid lines to the quarantine table.

    Lines are identified by ``row_id``, so a previously loaded file is skipped and a partially
    loaded file is completed.
    """
    num_loaded = warehouse.table(BRONZE).append_new(
        filter_valid_lines(parsed), "row_id"
    )
    log.info(
        "loaded %d lines and quarantined %d",
        num_loaded,
        quarantine_lines(warehouse, parsed),
    )


def refresh_from_both_sources(
    warehouse: Warehouse, bronze: DataFrame, lines: DataFrame
) -> DataFrame:
    """Rebuild Silver and Gold from the union of Bronze and uploads; neither takes precedence.

    Returns totals per day and type, with the count broken down by the sources each id came from.
    """
    check_rows(bronze, SILVER)
    parsed = parse_uploads(lines)
    quarantine_lines(warehouse, parsed)

    def tag_source(df: DataFrame, uploaded: bool) -> DataFrame:
        return df.select(*TRANSACTION_FIELD_NAMES, F.lit(uploaded).alias("uploaded"))

    combined = filter_valid_amounts(
        tag_source(bronze, False).unionByName(
            tag_source(filter_valid_lines(parsed), True)
        )
    )
    source_flags = (
        F.bool_or("uploaded").alias("ever"),
        F.bool_and("uploaded").alias("always"),
    )
    silver = materialize(deduplicate_by_id(combined, *source_flags))
    warehouse.table(SILVER).overwrite(silver)
    refresh_gold(warehouse)

    ever_uploaded = F.col("ever")
    always_uploaded = F.col("always")
    return silver.groupBy(
        utc_date("timestamp").alias("event_date"), "transaction_type"
    ).agg(
        *total_aggregates(),
        F.count_if(~ever_uploaded).alias("bronze_only"),
        F.count_if(always_uploaded).alias("upload_only"),
        F.count_if(ever_uploaded & ~always_uploaded).alias("in_both"),
    )


def enforce_schema(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Validate each uploaded file against the declared columns, types and required fields."""
    lines = read_input(spark, data_dir, UPLOAD_ROWS)
    return store_valid_loads(Warehouse.open(spark, namespace), lines)


def load_uploads_to_bronze(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Load all uploaded lines, and return the Bronze rows that came from files."""
    warehouse = Warehouse.open(spark, namespace)
    load_lines(warehouse, parse_uploads(read_input(spark, data_dir, UPLOAD_ROWS)))
    uploaded = warehouse.table(BRONZE).read().filter(F.col("row_id").isNotNull())
    return uploaded.select("row_id", "load_id", *TRANSACTION_FIELD_NAMES)


def refresh_with_uploads(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Refresh from the Bronze input and all uploads, counting each transaction once."""
    bronze = scan_bronze(spark, data_dir)
    lines = read_input(spark, data_dir, UPLOAD_ROWS)
    return refresh_from_both_sources(Warehouse.open(spark, namespace), bronze, lines)
