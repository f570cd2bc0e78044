"""Cleaning and deduplication rules that build Silver from Bronze."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.amounts import is_valid_amount
from assayhouse.functions.times import parse_iso_timestamp, wall_clock_as_utc
from assayhouse.operators.dedup import min_row_per_key
from assayhouse.schemas import TRANSACTION_FIELD_NAMES
from assayhouse.sources.inputs import read_bronze

# Deduplication keeps the row that sorts first by these columns. This is a total order, so the
# result does not depend on arrival order or partitioning.
DEDUP_ORDER = ("timestamp", "amount", "account_id", "transaction_type")

_TIMESTAMP_CONVERTERS = {
    "string": parse_iso_timestamp,
    "timestamp_ntz": wall_clock_as_utc,
}


def normalize_timestamp(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Convert an ISO string or ``timestamp_ntz`` column to UTC; unparseable strings become null."""
    converter = _TIMESTAMP_CONVERTERS.get(dict(df.dtypes).get(column))
    return df.withColumn(column, converter(column)) if converter else df


def filter_valid_amounts(df: DataFrame) -> DataFrame:
    return df.filter(is_valid_amount(F.col("amount")))


def deduplicate_by_id(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per transaction ID, followed by any ``aggregates`` over all of its rows."""
    deduped_df = min_row_per_key(df, ["transaction_id"], DEDUP_ORDER, *aggregates)
    return deduped_df.select(
        *TRANSACTION_FIELD_NAMES, *deduped_df.columns[len(TRANSACTION_FIELD_NAMES) :]
    )


def clean(bronze: DataFrame) -> DataFrame:
    """Drop invalid amounts, then deduplicate, so an invalid row never displaces a valid one."""
    return deduplicate_by_id(filter_valid_amounts(bronze))


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Silver rows from the Bronze input without writing them."""
    return clean(read_bronze(spark, data_dir))


def filter_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze transactions with a finite, positive amount, including duplicates."""
    return filter_valid_amounts(read_bronze(spark, data_dir)).select(
        *TRANSACTION_FIELD_NAMES
    )


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Bronze by ID without validating amounts; ``copies`` is each ID's row count."""
    return deduplicate_by_id(read_bronze(spark, data_dir), F.count("*").alias("copies"))
