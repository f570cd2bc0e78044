"""Audit history (SCD Type 2) of ledger transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayhouse.operators.ledger import LEDGER_VALUE_COLUMNS, versions
from assayhouse.schemas import (
    BOOLEAN,
    INT,
    STRING,
    TIMESTAMP,
    TableSpec,
    optional,
    required_field,
)
from assayhouse.sources.inputs import LEDGER_CHANGES, read_input
from assayhouse.sources.warehouse import Warehouse

LEDGER_HISTORY = TableSpec(
    "ledger_history",
    (
        required_field("transaction_id", STRING),
        required_field("version_number", INT),
        *(LEDGER_CHANGES.schema[name] for name in LEDGER_VALUE_COLUMNS),
        required_field("valid_from", TIMESTAMP),
        optional("valid_to", TIMESTAMP),
        required_field("ended_by_delete", BOOLEAN),
    ),
)


def ledger_version_history(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Rebuild and return the history table, with one row per version of each transaction."""
    history = versions(read_input(spark, data_dir, LEDGER_CHANGES))
    return Warehouse.open(spark, namespace).store(LEDGER_HISTORY, history)
