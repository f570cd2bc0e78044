"""Synthetic transactions for load tests and environments where real data is not allowed.

Values are derived from hashes rather than ``rand``, so output is deterministic for a given seed
regardless of partitioning or task retries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.times import DAY, SECOND, day_number
from assayhouse.schemas import KNOWN_TYPES
from assayhouse.sources.inputs import read_bronze

# Inclusive ranges for generated values.
ACCOUNT_NUMBERS = (1000, 9999)
AMOUNT_CENTS = (10_00, 5000_00)


def generate_transactions(
    spark: SparkSession,
    num_rows: int,
    start_date: date,
    step: int = SECOND // 2,
    seed: int = 0,
) -> DataFrame:
    """Generate transactions ``step`` microseconds apart, from midnight UTC on ``start_date``."""
    event_time = F.timestamp_micros(F.col("id") * step + day_number(start_date) * DAY)
    row_key = F.concat_ws(":", F.lit(start_date.isoformat()), "id")
    return spark.range(num_rows).select(
        *_generate_fields(row_key, seed), event_time.alias("timestamp")
    )


def synth_transactions(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate synthetic Bronze data, preserving only the row count, timestamps and redeliveries."""
    bronze_df = read_bronze(spark, data_dir)
    return bronze_df.select(
        *_generate_fields(F.col("transaction_id"), seed), "timestamp"
    )


def _generate_fields(row_key: Column, seed: int) -> list[Column]:
    def hash_field(field: str) -> Column:
        return F.md5(F.concat(F.lit(f"{seed}:{field}:"), row_key))

    def sample_int(field: str, low: int, high: int) -> Column:
        hash_value = F.conv(F.substring(hash_field(field), 1, 12), 16, 10).cast(
            "bigint"
        )
        return hash_value % (high - low + 1) + low

    uuid = F.regexp_replace(
        hash_field("id"), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
    )
    account_id = F.concat(
        F.lit("ACC-"), sample_int("account", *ACCOUNT_NUMBERS).cast("string")
    )
    txn_type = F.element_at(
        F.lit(list(KNOWN_TYPES)), sample_int("type", 1, len(KNOWN_TYPES)).cast("int")
    )
    return [
        uuid.alias("transaction_id"),
        account_id.alias("account_id"),
        (sample_int("amount", *AMOUNT_CENTS) / 100).alias("amount"),
        txn_type.alias("transaction_type"),
    ]
