"""Validate rows against a table's declared schema, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from assayhouse.schemas import TableSpec

_NULL_VIOLATION_MESSAGE = "a required value is null"


class SchemaViolationError(ValueError):
    """Raised when rows do not conform to the target table's schema."""


def check_columns(fields: Iterable[StructField], spec: TableSpec) -> None:
    """Raise if a declared column is missing or has the wrong type. Does not read any data."""
    actual_types = {column.name: column.dataType.simpleString() for column in fields}
    errors = [
        f"{column.name} should be {expected} but is {actual_types.get(column.name, 'missing')}"
        for column in spec.columns
        if actual_types.get(column.name) != (expected := column.dataType.simpleString())
    ]
    if errors:
        raise SchemaViolationError(f"{spec.name}: {'; '.join(errors)}")


def check_rows(rows: DataFrame, spec: TableSpec) -> None:
    """Raise if the columns do not match the schema or a required column contains nulls.

    The null filter is pushed down to the scan, where Parquet's null counts let Spark skip
    row groups without nulls.
    """
    check_columns(rows.schema, spec)
    null_checks = {name: F.col(name).isNull() for name in spec.required_names}
    null_counts = (
        rows.filter(reduce(or_, null_checks.values()))
        .agg(
            *(F.count_if(is_null).alias(name) for name, is_null in null_checks.items())
        )
        .first()
    )
    errors = [
        f"{name} is null in {count} rows"
        for name, count in null_counts.asDict().items()
        if count
    ]
    if errors:
        raise SchemaViolationError(f"{spec.name}: {'; '.join(errors)}")


@contextmanager
def refusing_nulls(rows: DataFrame, spec: TableSpec) -> Iterator[DataFrame]:
    """Yield ``rows`` with a NOT NULL check that fails the job if a required value is null.

    The check runs inside the job, so valid data needs no second pass. Nulls are counted only after
    a failure, to raise a ``SchemaViolationError`` in place of the original exception.
    """
    if not spec.required_names:
        yield rows
        return
    guard_col = spec.required_names[0]
    has_null = reduce(or_, (F.col(name).isNull() for name in spec.required_names))
    guarded = F.when(has_null, F.raise_error(_NULL_VIOLATION_MESSAGE)).otherwise(
        F.col(guard_col)
    )
    try:
        yield rows.withColumn(guard_col, guarded)
    except Exception as exc:
        if _NULL_VIOLATION_MESSAGE in str(exc):
            check_rows(rows, spec)
        raise
