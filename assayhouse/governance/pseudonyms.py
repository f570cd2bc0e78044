"""Pseudonymized Silver export for grouping and joining by account without exposing account IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.privacy import hmac_token
from assayhouse.operators.silver import read_clean
from assayhouse.schemas import STRING, TRANSACTION_COLUMNS, TableSpec, required_field
from assayhouse.sources.warehouse import Warehouse

PSEUDONYMOUS_SILVER = TableSpec(
    "silver_pseudonymous",
    tuple(
        (
            required_field("account_token", STRING)
            if column.name == "account_id"
            else column
        )
        for column in TRANSACTION_COLUMNS
    ),
)


def export_with_tokens(
    warehouse: Warehouse, silver: DataFrame, secret: str
) -> DataFrame:
    """Write Silver with each account ID replaced by an HMAC token, and return the export.

    Tokens depend only on the ID and the secret, so exports that share a secret can be joined.
    """
    token = hmac_token(warehouse.spark, F.col("account_id"), secret)
    return warehouse.store(
        PSEUDONYMOUS_SILVER, silver.withColumn("account_token", token)
    )


def pseudonymize_accounts(
    spark: SparkSession, data_dir: str, secret: str, namespace: str | None = None
) -> DataFrame:
    """Export clean transactions with account tokens. ``secret`` intentionally has no default."""
    return export_with_tokens(
        Warehouse.open(spark, namespace), read_clean(spark, data_dir), secret
    )
