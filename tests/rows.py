"""Helpers for building input rows. All accounts, IDs and messages in the tests are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from assayhouse.schemas import TableSpec
from assayhouse.sources.inputs import BRONZE_TRANSACTIONS


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO string as a naive UTC datetime. Time-only values default to 2024-01-01."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-01 {text}")


def make_bronze_row(
    transaction_id: str | None,
    amount: float | None,
    event_time: str,
    kind: str = "PAYMENT",
    account: str | None = "ACC-1000",
    landed_at: str | None = None,
) -> tuple:
    """Build a Bronze input row. The ingestion time, `landed_at`, defaults to the event time."""
    return (
        transaction_id,
        account,
        amount,
        kind,
        parse_timestamp(event_time),
        None,
        parse_timestamp(landed_at or event_time),
    )


def payload(**overrides: object) -> str:
    """Build a JSON message from valid defaults and overrides. Pass `...` to omit a field."""
    fields = {
        "transaction_id": "t1",
        "account_id": "ACC-1000",
        "amount": 19.99,
        "transaction_type": "PAYMENT",
        "timestamp": "2024-01-01T10:00:00.123456",
        **overrides,
    }
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ...}
    )


def create_arrow_table(spec: TableSpec, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(spec.schema.toNullable())
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, spec: TableSpec, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(spec, rows))


def create_bronze_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(spark, BRONZE_TRANSACTIONS, list(rows))


def write_table(data_dir: Path, spec: TableSpec, rows: list[tuple]) -> None:
    """Atomically add a Parquet file to an input table so streams never read a partial file."""
    table_dir = data_dir / f"{spec.name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(create_arrow_table(spec, rows), table_dir / ".unfinished")
    (table_dir / ".unfinished").rename(table_dir / f"{uuid4().hex}.parquet")
