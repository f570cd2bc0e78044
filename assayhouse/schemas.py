"""Table specification helpers and the Bronze, Silver and Gold schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)
STRING = StringType()
TIMESTAMP = TimestampType()

# The transaction types expected from producers. No table enforces this list.
KNOWN_TYPES = ("DEPOSIT", "WITHDRAWAL", "PAYMENT", "TRANSFER")


def required_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and partitioning.

    Attributes:
        columns: The public schema that readers can rely on.
        load_columns: Ingestion metadata (when and how a row was loaded), stored after ``columns``.
        day_column: The date partition column, if any.
        day_of: Timestamp columns; ``day_column`` is the UTC date of the first non-null one.
            Empty if ``day_column`` is one of ``columns``.
        is_summary: Whether each day has only a few rows, regardless of transaction volume.
        bucket_by: The merge key, if any. Its hash can split each date partition into buckets.
    """

    name: str
    columns: tuple[StructField, ...]
    load_columns: tuple[StructField, ...] = ()
    day_column: str | None = None
    day_of: tuple[str, ...] = ()
    is_summary: bool = False
    bucket_by: str | None = None

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def required_names(self) -> list[str]:
        return [column.name for column in self.columns if not column.nullable]

    @property
    def schema(self) -> StructType:
        return StructType([*self.columns, *self.load_columns])


def landing_table(
    name: str, columns: tuple[StructField, ...], origin: tuple[StructField, ...] = ()
) -> TableSpec:
    """Define a table that is loaded by appends and partitioned by landing date."""
    load_columns = (
        optional("landed_at", TIMESTAMP),
        optional("batch_key", STRING),
        *origin,
    )
    return TableSpec(name, columns, load_columns, "landed_date", ("landed_at",))


def summary_table(
    name: str,
    columns: tuple[StructField, ...],
    time_column: str,
    day_column: str = "event_date",
) -> TableSpec:
    """Define an aggregate table, partitioned by date so that individual days can be recomputed."""
    return TableSpec(
        name, columns, day_column=day_column, day_of=(time_column,), is_summary=True
    )


TRANSACTION_COLUMNS = (
    required_field("transaction_id", STRING),
    required_field("account_id", STRING),
    required_field("amount", DOUBLE),
    required_field("transaction_type", STRING),
    required_field("timestamp", TIMESTAMP),
)
TRANSACTION_FIELD_NAMES = tuple(column.name for column in TRANSACTION_COLUMNS)

DECODED_MESSAGE_COLUMNS = (
    required_field("message_id", BIGINT),
    required_field("publish_time", TIMESTAMP),
    *TRANSACTION_COLUMNS,
)

TYPE_TOTALS_COLUMNS = (
    required_field("transaction_type", STRING),
    required_field("total_transactions", BIGINT),
    required_field("total_amount", DOUBLE),
)

BRONZE = landing_table(
    "bronze",
    (*TRANSACTION_COLUMNS, optional("data", STRING)),
    origin=(
        optional("message_id", BIGINT),
        optional("load_id", BIGINT),
        optional("row_id", BIGINT),
    ),
)
SILVER = TableSpec(
    "silver",
    TRANSACTION_COLUMNS,
    day_column="event_date",
    day_of=("timestamp",),
    bucket_by="transaction_id",
)
GOLD_BY_TYPE = TableSpec("gold_by_type", TYPE_TOTALS_COLUMNS)
GOLD_HOURLY = summary_table(
    "gold_hourly",
    (*TYPE_TOTALS_COLUMNS, optional("hour_window", TIMESTAMP)),
    "hour_window",
)
LAYERS = (BRONZE, SILVER, GOLD_BY_TYPE, GOLD_HOURLY)
