"""Validate, decode, repair and encode transaction messages.

A message is a JSON object with the five transaction fields. Extra fields are ignored and business
rules are not applied: a message with a negative amount or an unknown type is still valid.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.amounts import is_finite, parse_plain_decimal
from assayhouse.functions.strict_json import json_type, with_parsed_object
from assayhouse.functions.times import (
    format_iso_timestamp,
    parse_iso_timestamp,
    utc_date,
)
from assayhouse.operators.silver import read_clean
from assayhouse.schemas import TRANSACTION_FIELD_NAMES
from assayhouse.sources.inputs import TOPIC_MESSAGES, read_input

# Message fields and their JSON types, in serialization order.
MESSAGE_FIELDS = {
    "transaction_id": "string",
    "account_id": "string",
    "amount": "number",
    "transaction_type": "string",
    "timestamp": "string",
}

ACCEPTED = "accepted"
REJECT_REASONS = ("malformed", "missing_field", "wrong_type", "bad_timestamp")


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Add the five fields parsed from ``payload`` and a ``verdict``. Supports streaming input.

    ``verdict`` is the first validation result that applies:

    * ``malformed``: not exactly one strict JSON object, or contains a duplicate key;
    * ``missing_field``: a field is absent or null (names are case-sensitive);
    * ``wrong_type``: a field has the wrong JSON type, or the amount overflows a double;
    * ``bad_timestamp``: the timestamp is not a valid, complete ISO date-time;
    * ``accepted``.
    """
    return _add_verdict(_extract_fields(messages_df), messages_df.columns)


def repair_and_parse_messages(messages_df: DataFrame) -> DataFrame:
    """Like ``parse_messages``, but first repair two known producer errors.

    Quoted plain decimal amounts become numbers, and YYYY/MM/DD dates become YYYY-MM-DD.
    ``amount_repaired`` and ``timestamp_repaired`` flag each repair. Missing values are not imputed.
    """
    is_quoted = F.col("amount_type") == "string"
    parsed_amount = parse_plain_decimal(
        F.try_variant_get("fields.amount", "$", "string")
    )
    hyphenated = F.regexp_replace(
        "timestamp", r"\A([0-9]{4})/([0-9]{2})/([0-9]{2})", "$1-$2-$3"
    )
    flags = {
        "amount_repaired": is_quoted & parsed_amount.isNotNull(),
        "timestamp_repaired": ~hyphenated.eqNullSafe(F.col("timestamp")),
    }
    was_quoted = F.col("amount_repaired")
    repairs = {
        "amount": F.when(was_quoted, parsed_amount).otherwise(F.col("amount")),
        "amount_type": F.when(was_quoted, "number").otherwise(F.col("amount_type")),
        "timestamp": hyphenated,
    }
    repaired_df = _extract_fields(messages_df).withColumns(flags).withColumns(repairs)
    return _add_verdict(repaired_df, [*messages_df.columns, *flags])


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("verdict") == ACCEPTED).drop("verdict")


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return rejected messages in their raw form, with ``verdict`` renamed to ``reason``."""
    return parsed_df.filter(F.col("verdict") != ACCEPTED).select(
        *TOPIC_MESSAGES.names, F.col("verdict").alias("reason")
    )


def encode(transactions_df: DataFrame) -> DataFrame:
    """Serialize each row to a single-line JSON ``payload``, or set ``reason`` if it is invalid.

    Every payload produced is accepted by ``parse_messages``.
    """
    reason = F.coalesce(
        *(F.when(F.col(name).isNull(), f"missing_{name}") for name in MESSAGE_FIELDS),
        F.when(~is_finite(F.col("amount").cast("double")), "amount_not_finite"),
        F.when(
            ~F.year(utc_date("timestamp")).between(1, 9999), "timestamp_out_of_range"
        ),
    )
    message = F.struct(*MESSAGE_FIELDS).withField(
        "timestamp", format_iso_timestamp("timestamp")
    )
    validated_df = transactions_df.withColumn("reason", reason)
    return validated_df.withColumn(
        "payload", F.when(F.col("reason").isNull(), F.to_json(message))
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic messages and return the accepted ones as typed transactions."""
    parsed_df = parse_messages(read_input(spark, data_dir, TOPIC_MESSAGES))
    return filter_accepted(parsed_df).select(
        "message_id", "publish_time", *TRANSACTION_FIELD_NAMES
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each cleaned transaction as a message payload."""
    return encode(read_clean(spark, data_dir)).select("transaction_id", "payload")


def _extract_fields(messages_df: DataFrame) -> DataFrame:
    """Add the ``fields`` struct, plus each field's value and JSON type (``<field>_type``)."""
    fields_ddl = ", ".join(f"{name}: variant" for name in MESSAGE_FIELDS)
    columns = {}
    for name, expected in MESSAGE_FIELDS.items():
        field = F.col("fields")[name]
        columns[name] = F.try_variant_get(
            field, "$", "double" if expected == "number" else "string"
        )
        columns[f"{name}_type"] = json_type(field)
    parsed_df = with_parsed_object(
        messages_df, "fields", "payload", f"struct<{fields_ddl}>"
    )
    return parsed_df.withColumns(columns)


def _add_verdict(messages_df: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    type_pairs = [
        (F.col(f"{name}_type"), expected) for name, expected in MESSAGE_FIELDS.items()
    ]
    has_missing_field = reduce(or_, (actual == "null" for actual, _ in type_pairs))
    has_wrong_type = reduce(
        or_, (actual != expected for actual, expected in type_pairs)
    )
    verdict = (
        F.when(F.col("fields").isNull(), "malformed")
        .when(has_missing_field, "missing_field")
        .when(has_wrong_type | ~is_finite(F.col("amount")), "wrong_type")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
        .otherwise(ACCEPTED)
    )
    decoded = F.struct(*TRANSACTION_FIELD_NAMES, verdict.alias("verdict"))
    # Predicate pushdown would repeat the JSON parse in every term of a downstream filter on these
    # columns. A single-row generator blocks the pushdown, so each payload is parsed only once.
    typed_df = messages_df.withColumn("timestamp", parse_iso_timestamp("timestamp"))
    return typed_df.select(*passthrough_cols, F.inline(F.array(decoded)))
