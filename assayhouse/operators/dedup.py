"""Deduplication helpers that select one whole row per key.

Selection uses an aggregate, so each task reduces its own duplicates before the shuffle and a
skewed key holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each key's lowest-sorting row, plus any ``aggregates``."""
    return _select_row_per_key(F.min, df, keys, order_by, aggregates)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Like ``min_row_per_key``, but select the highest-sorting row."""
    return _select_row_per_key(F.max, df, keys, order_by, aggregates)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    agg_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by)).alias("_chosen"), *aggregates
    )
    return agg_df.select(*keys, "_chosen.*", *agg_df.columns[len(keys) + 1 :])
