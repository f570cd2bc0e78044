"""Strict JSON parsing based on Spark's VARIANT type.

``from_json`` cannot validate: it silently converts missing fields to null and coerces numbers to
strings. A variant preserves each value's original type.

Spark's parser imposes limits beyond the JSON spec on digits, nesting depth, and key and string
length. It also replaces unpaired surrogates with a question mark. Only the rare inputs that may be
affected are reparsed with Python's parser.
"""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps variant SQL types to JSON types. All unlisted types are numbers.
_VARIANT_TO_JSON_TYPE = {
    "STRING": "string",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
}

# Inputs shorter than this cannot hit any of Spark's parser limits.
_MAX_SAFE_JSON_LENGTH = 1000
_HIGH = r"\\u[dD][89abAB].."
_LOW = r"\\u[dD][c-fC-F].."
_UNPAIRED_SURROGATE = f"{_HIGH}(?!{_LOW})|(?<!{_HIGH}){_LOW}"


def with_parsed_object(
    df: DataFrame, output_col: str, json_col: str, target_type: str
) -> DataFrame:
    """Parse ``json_col`` into a struct or map of variants; null unless exactly one JSON object.

    Spark's parser rejects duplicate keys but ignores trailing content after the first value. To
    detect it, the input is wrapped in an array with its own hash appended as a sentinel. The
    sentinel parses as the second element only if there is no trailing content.

    The fallback parser validates nested objects and arrays but returns them empty. It leaves
    unpaired surrogates escaped so that distinct strings remain distinct.
    """
    raw_json = F.col(json_col)
    fallback_col = f"_{output_col}_reread"
    sentinel = F.xxhash64(raw_json)
    wrapped_json = F.concat(
        F.lit("["), raw_json, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get(output_col, "$[1]", "bigint") == sentinel
    needs_fallback = (
        F.col(output_col).isNull() & (F.octet_length(raw_json) > _MAX_SAFE_JSON_LENGTH)
    ) | (raw_json.contains("\\u") & raw_json.rlike(_UNPAIRED_SURROGATE))

    def to_map_entry(field: Column) -> Column:
        value = F.when(field.is_string, field.text.cast("variant"))
        return F.struct(field.key, value.otherwise(F.parse_json(field.text)))

    fallback_variant = F.to_variant_object(
        F.map_from_entries(F.transform(fallback_col, to_map_entry))
    )
    fields = F.coalesce(
        F.when(
            F.col(fallback_col).isNotNull(),
            F.try_variant_get(fallback_variant, "$", target_type),
        ),
        F.when(is_single_value, F.try_variant_get(output_col, "$[0]", target_type)),
    )
    # Use separate projections: in a single expression, Spark would reparse for every reference.
    return (
        df.withColumn(output_col, F.try_parse_json(wrapped_json))
        .withColumn(
            fallback_col,
            _parse_json_fallback(F.when(needs_fallback, raw_json.cast("binary"))),
        )
        .withColumn(output_col, fields)
        .drop(fallback_col)
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant. A missing value is treated as ``null``."""
    sql_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    json_types = F.create_map(
        *(F.lit(name) for pair in _VARIANT_TO_JSON_TYPE.items() for name in pair)
    )
    return F.coalesce(F.try_element_at(json_types, sql_type), F.lit("number"))


def _parse_json_fallback(json_bytes: Column) -> Column:
    """Parse a strict JSON object's top-level fields: strings as is, the rest as abbreviated JSON.

    The helpers are nested so that they are serialized with the task and executors need only PyArrow.
    """
    field_type = pa.struct(
        {"key": pa.string(), "is_string": pa.bool_(), "text": pa.string()}
    )

    def reject(violation):
        raise ValueError(f"{violation} is not strict JSON")

    def require_unique_keys(pairs):
        return (
            fields
            if len(fields := dict(pairs)) == len(pairs)
            else reject("a repeated key")
        )

    def serialize(value):
        if isinstance(value, str):
            return value.encode(errors="backslashreplace").decode()
        if isinstance(value, dict | list):
            return json.dumps(type(value)())
        return json.dumps(value).replace("Infinity", "1e999")

    def parse_object(payload):
        decoder = json.JSONDecoder(
            object_pairs_hook=require_unique_keys,
            parse_int=float,
            parse_constant=reject,
        )
        # Unlike the C scanner, the pure-Python one supports nesting up to the recursion limit.
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
        original_limit = sys.getrecursionlimit()
        sys.setrecursionlimit(original_limit + min(len(payload), 2**30))
        try:
            value = decoder.decode(payload.decode())
        except (ValueError, RecursionError):
            value = None
        finally:
            sys.setrecursionlimit(original_limit)
        if not isinstance(value, dict):
            return None
        return [
            (serialize(key), isinstance(item, str), serialize(item))
            for key, item in value.items()
        ]

    def parse_batch(batch):
        return pa.array(
            [payload and parse_object(payload) for payload in batch.to_pylist()],
            pa.list_(field_type),
        )

    return_type = "array<struct<key: string, is_string: boolean, text: string>>"
    return F.arrow_udf(parse_batch, return_type)(json_bytes)
