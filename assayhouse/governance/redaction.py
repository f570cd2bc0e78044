"""Redaction of account numbers in raw payloads, which column masking does not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.privacy import ACCOUNT_NUMBER, REDACTED_ACCOUNT
from assayhouse.sources.inputs import read_bronze


def redact(bronze: DataFrame) -> DataFrame:
    """Redact account numbers in each non-null ``data`` payload and count the replacements.

    Payloads are not parsed, so truncated messages and free-text memos are also covered.
    """
    return bronze.filter(F.col("data").isNotNull()).select(
        "transaction_id",
        "landed_at",
        F.regexp_replace("data", ACCOUNT_NUMBER, REDACTED_ACCOUNT).alias(
            "redacted_data"
        ),
        F.regexp_count("data", F.lit(ACCOUNT_NUMBER)).alias("redactions"),
    )


def redact_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact every raw payload in Bronze."""
    return redact(read_bronze(spark, data_dir))
