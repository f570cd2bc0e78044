"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps as naive UTC datetimes."""
    return sorted(
        zip(*(column.to_pylist() for column in _to_normalized_table(result).columns)),
        key=_sort_key,
    )


def records_of(result: DataFrame | pa.Table) -> list[dict]:
    return _to_normalized_table(result).to_pylist()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, comparing doubles with a relative tolerance."""
    actual = _to_normalized_table(actual)
    expected = _to_normalized_table(expected)
    assert actual.schema == expected.schema
    assert_rows_equal(actual, collect_sorted_rows(expected))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def _to_normalized_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with doubles last, so rounding errors do not change how rows are paired."""
    exact_keys = [
        _null_safe_sort_key(value) for value in row if not isinstance(value, float)
    ]
    floats = [value for value in row if isinstance(value, float)]
    return exact_keys, [
        (math.isnan(value), 0.0 if math.isnan(value) else value) for value in floats
    ]


def _null_safe_sort_key(value: object) -> tuple:
    return (
        (True, value, "")
        if isinstance(value, int)
        else (value is not None, 0, str(value))
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
