"""Raw input schemas and readers. Each input is a ``<name>.parquet`` file or folder in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from assayhouse.functions.amounts import parse_double
from assayhouse.functions.times import parse_iso_timestamp
from assayhouse.operators.schema_checks import check_columns
from assayhouse.schemas import (
    BIGINT,
    BOOLEAN,
    BRONZE,
    DATE,
    MONEY,
    STRING,
    TIMESTAMP,
    TRANSACTION_FIELD_NAMES,
    TableSpec,
    optional,
    required_field,
)
from assayhouse.sources.feeds import stream_reader

BRONZE_TRANSACTIONS = TableSpec(
    "bronze_transactions",
    BRONZE.columns,
    load_columns=(required_field("landed_at", TIMESTAMP),),
)
TOPIC_MESSAGES = TableSpec(
    "topic_messages",
    (
        required_field("message_id", BIGINT),
        required_field("publish_time", TIMESTAMP),
        optional("payload", STRING),
    ),
)
UPLOAD_ROWS = TableSpec(
    "upload_rows",
    (
        required_field("row_id", BIGINT),
        required_field("load_id", BIGINT),
        required_field("loaded_at", TIMESTAMP),
        *(optional(name, STRING) for name in TRANSACTION_FIELD_NAMES),
    ),
)
LOAD_EVENTS = TableSpec(
    "load_events",
    (
        required_field("event_id", BIGINT),
        required_field("load_id", BIGINT),
        required_field("target_table", STRING),
        required_field("load_state", STRING),
        required_field("event_time", TIMESTAMP),
        optional("declared_rows", BIGINT),
    ),
)
LEDGER_CHANGES = TableSpec(
    "ledger_changes",
    (
        required_field("change_id", BIGINT),
        required_field("change_kind", STRING),
        required_field("committed_at", TIMESTAMP),
        required_field("transaction_id", STRING),
        optional("account_id", STRING),
        optional("amount", MONEY),
        optional("transaction_type", STRING),
        optional("timestamp", TIMESTAMP),
    ),
)
FRAUD_REVIEWS = TableSpec(
    "fraud_reviews",
    (
        required_field("review_id", BIGINT),
        required_field("transaction_id", STRING),
        required_field("reviewed_at", TIMESTAMP),
        optional("is_fraud", BOOLEAN),
    ),
)
BACKFILL_REQUESTS = TableSpec(
    "backfill_requests",
    (
        required_field("request_id", BIGINT),
        optional("start_date", DATE),
        optional("end_date", DATE),
        optional("reason", STRING),
    ),
)
ACCESS_GRANTS = TableSpec(
    "access_grants",
    (
        required_field("grant_id", BIGINT),
        required_field("reader_group", STRING),
        optional("policy_tag", STRING),
        required_field("decision", STRING),
        required_field("decided_at", TIMESTAMP),
    ),
)


def read_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input with its declared schema."""
    return spark.read.schema(spec.schema).parquet(f"{data_dir}/{spec.name}.parquet")


def stream_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Stream an input's existing and newly arriving files, oldest first."""
    # The file source requires a folder or a glob, and a glob also matches a single file.
    pattern = f"{data_dir}/{{{spec.name}.parquet}}"
    return stream_reader(spark).schema(spec.schema).parquet(pattern)


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, BRONZE_TRANSACTIONS)


def scan_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Bronze after validating its file schema against the declared columns and types.

    Timestamps stored without a time zone are accepted and read as UTC.
    """
    file_schema = spark.read.parquet(
        f"{data_dir}/{BRONZE_TRANSACTIONS.name}.parquet"
    ).schema
    normalized_fields = [
        (
            optional(field.name, TIMESTAMP)
            if field.dataType == TimestampNTZType()
            else field
        )
        for field in file_schema
    ]
    check_columns(normalized_fields, BRONZE_TRANSACTIONS)
    return read_bronze(spark, data_dir)


def scan_external_bronze(
    spark: SparkSession, source: str, source_format: str | None = None, **options: str
) -> DataFrame:
    """Read Bronze rows from a catalog table, or from a path or name that a connector can load.

    CSV and JSON columns are read as strings and parsed strictly, because Spark's readers would
    parse ``10:00:00`` as a time today and ``40.00d`` as 40. Unparseable values become null, which
    every job that writes these rows rejects.
    """
    reader = spark.read.options(**options)
    if source_format not in ("csv", "json"):
        return (
            reader.format(source_format).load(source)
            if source_format
            else reader.table(source)
        )
    string_schema = StructType([optional(name, STRING) for name in BRONZE.names])
    parsed_columns = {
        "amount": parse_double(F.col("amount")),
        "timestamp": parse_iso_timestamp("timestamp"),
    }
    return reader.load(source, source_format, string_schema).withColumns(parsed_columns)
