"""Schema evolution: promote a new message field to a Bronze column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.strict_json import json_type, with_parsed_object
from assayhouse.schemas import BRONZE
from assayhouse.sources.rewrite import DayRewrite
from assayhouse.sources.warehouse import Table, Warehouse, distinct_days


def promote_field(warehouse: Warehouse, name: str) -> None:
    """Add the nullable string column ``name`` to Bronze and backfill it from stored messages.

    Jobs that open Bronze afterwards populate it on write; stop any running ingest first. Only days
    in which a row gains a value are rewritten, so the operation is idempotent and a rerun
    completes an interrupted run.
    """
    bronze = warehouse.table(BRONZE)
    with DayRewrite(bronze) as rewrite:
        bronze.add_column(name)
        # JSON keys can use Unicode escapes, so a message containing one may also have the field.
        may_have_field = F.col("data").contains(f'"{name}"') | F.col("data").contains(
            "\\u"
        )
        candidates = bronze.read().filter(F.col(name).isNull() & may_have_field)
        day_if_populated = F.when(F.col(name).isNotNull(), bronze.day_of_row())
        if days := distinct_days(
            _with_json_fields(candidates, [name]), day_if_populated
        ):
            rewrite.stage(_with_json_fields(bronze.read(days), [name]))
            rewrite.publish(days)


def with_promoted_fields(df: DataFrame, bronze: Table) -> DataFrame:
    """Populate Bronze's promoted columns from the JSON message in ``data``."""
    return _with_json_fields(df, bronze.added_columns) if bronze.added_columns else df


def _with_json_fields(df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Extract top-level JSON fields by exact name. Missing or non-string values become null."""
    fields_ddl = ", ".join(f"`{name}`: variant" for name in field_names)
    fields = {name: F.col("_fields")[name] for name in field_names}
    string_columns = {
        name: F.when(
            json_type(field) == "string", F.try_variant_get(field, "$", "string")
        )
        for name, field in fields.items()
    }
    parsed = with_parsed_object(df, "_fields", "data", f"struct<{fields_ddl}>")
    return parsed.withColumns(string_columns).drop("_fields")
