"""Expressions for parsing, validating and aggregating amounts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_DOUBLE_PATTERN = r"\A(NaN|[+-]?(Inf|Infinity|[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?))\z"


def is_finite(number: Column) -> Column:
    """Check that a number is finite. NaN also fails, because Spark orders it above infinity."""
    return F.abs(number) < math.inf


def is_valid_amount(amount: Column) -> Column:
    """Check that an amount is positive and finite, using predicates that push down to Parquet."""
    return (amount > 0) & (amount < math.inf)


def parse_plain_decimal(text: Column) -> Column:
    """Parse a decimal such as ``-12.50`` to the nearest double; null on other formats or overflow.

    A cast alone would also accept ``1e3``, ``40.00d`` and ``NaN``.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_double(text: Column) -> Column:
    """Parse a double, including scientific notation, NaN and infinities; null if malformed."""
    return F.when(F.trim(text).rlike(_DOUBLE_PATTERN), text.try_cast("double"))


def amount_where(condition: Column) -> Column:
    """Return the row's amount if the condition is true, otherwise zero."""
    return F.when(condition, F.col("amount")).otherwise(0.0)


def total_aggregates() -> list[Column]:
    """Return the Gold count and sum aggregates for transactions. Amounts are not signed by type."""
    return [
        F.count("*").alias("total_transactions"),
        F.sum("amount").alias("total_amount"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the Gold count and sum aggregates for pre-aggregated rows."""
    return [F.sum(name).alias(name) for name in ("total_transactions", "total_amount")]
