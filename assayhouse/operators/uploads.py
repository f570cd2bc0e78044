"""Parse and validate the raw text lines of uploaded files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.amounts import parse_plain_decimal
from assayhouse.functions.times import parse_iso_timestamp
from assayhouse.schemas import TRANSACTION_FIELD_NAMES
from assayhouse.sources.inputs import UPLOAD_ROWS, read_input


def parse_upload_amount() -> Column:
    """Trim ``amount`` and parse it as a number, returning null if it is invalid."""
    return parse_plain_decimal(F.trim("amount"))


def parse_uploads(lines_df: DataFrame) -> DataFrame:
    """Add each line's typed values and validation errors, with the first error as ``reason``.

    A line is valid, with a null ``reason``, if all five fields are non-null, the amount is a plain
    decimal and the timestamp is a full ISO date-time. Empty strings do not count as missing.
    """
    typed_values = F.struct(
        parse_upload_amount().alias("typed_amount"),
        parse_iso_timestamp("timestamp").alias("typed_timestamp"),
    )
    errors = {
        "missing_values": sum(
            F.col(name).isNull().cast("int") for name in TRANSACTION_FIELD_NAMES
        ),
        "mistyped_amount": F.col("amount").isNotNull() & F.col("typed_amount").isNull(),
        "mistyped_timestamp": F.col("timestamp").isNotNull()
        & F.col("typed_timestamp").isNull(),
    }
    reason = (
        F.when(F.col("missing_values") > 0, "missing_value")
        .when(F.col("mistyped_amount"), "mistyped_amount")
        .when(F.col("mistyped_timestamp"), "mistyped_timestamp")
    )
    # The single-row generator prevents downstream filters from re-evaluating the regexes.
    typed_df = lines_df.select("*", F.inline(F.array(typed_values)))
    return typed_df.withColumns(errors).withColumn("reason", reason)


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return valid lines as typed transactions, with their ``row_id`` and ``load_id``."""
    typed_cols = {
        "amount": F.col("typed_amount"),
        "timestamp": F.col("typed_timestamp"),
    }
    valid_df = parsed_df.filter(F.col("reason").isNull()).withColumns(typed_cols)
    return valid_df.select("row_id", "load_id", *TRANSACTION_FIELD_NAMES)


def filter_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines in their raw form, with their ``reason``."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        *UPLOAD_ROWS.names, "reason"
    )


def count_errors_per_load(parsed_df: DataFrame) -> DataFrame:
    counts_df = parsed_df.groupBy("load_id").agg(
        F.count("*").alias("total_rows"),
        F.sum("missing_values").alias("missing_values"),
        F.count_if("mistyped_amount").alias("mistyped_amounts"),
        F.count_if("mistyped_timestamp").alias("mistyped_timestamps"),
        F.count("reason").alias("bad_rows"),
    )
    return counts_df.withColumn("conforms", F.col("bad_rows") == 0)


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each uploaded line's timestamp to UTC, with a status of ok, missing or invalid."""
    status = (
        F.when(F.col("timestamp").isNull(), "missing")
        .when(F.col("event_time").isNull(), "invalid")
        .otherwise("ok")
    )
    lines_df = read_input(spark, data_dir, UPLOAD_ROWS)
    parsed_df = lines_df.withColumn("event_time", parse_iso_timestamp("timestamp"))
    return parsed_df.select("row_id", "event_time", status.alias("status"))
