"""Hot key detection, and skew-tolerant aggregations and joins.

A key is hot if it would fill over half a shuffle partition, so there are never more than two hot
keys per partition. Hot keys are detected by sampling, which can affect how work is distributed but
never the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayhouse.session import fits_broadcast, shuffle_partitions

# Session config: keys with fewer rows than this threshold are not worth splitting.
MIN_HOT_ROWS_SETTING = "spark.assayhouse.skew.minRows"
_MIN_HOT_ROWS = 20_000

# Expected number of sampled rows for a key at the minimum row threshold.
_SAMPLED_PER_HOT_KEY = 50
# Splits are hash-partitioned, so an even distribution takes several per partition.
_SPLITS_PER_PARTITION = 16


@dataclass(frozen=True)
class HotKeys:
    """Detected hot keys. ``sizes`` maps each key's hash to its size in shuffle partitions."""

    columns: Sequence[str]
    sizes: dict[int, float]

    @property
    def test(self) -> Column:
        """Predicate that matches rows with a hot key."""
        columns = ", ".join(f"`{name}`" for name in self.columns)
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.sizes)
        return F.expr(f"xxhash64({columns}) IN ({hashes})")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = _MIN_HOT_ROWS
) -> HotKeys | None:
    """Detect hot keys in one pass over the key columns. Return None if there are none."""
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(min_rows)))
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / min_rows)
    counts_df = (
        df.sample(fraction, seed=0).groupBy(F.xxhash64(*keys).alias("hash")).count()
    )
    row_share = F.col("count") / counts_df.agg(F.sum("count")).scalar()
    sizes_df = counts_df.filter(F.col("count") >= min_rows * fraction).select(
        "hash", (row_share * shuffle_partitions(spark)).alias("partitions")
    )
    hot_key_sizes = sizes_df.filter(F.col("partitions") > 0.5).collect()
    return HotKeys(keys, dict(hot_key_sizes)) if hot_key_sizes else None


def get_split_count(partitions: float) -> int:
    """Return the number of splits for hot rows that would fill this many shuffle partitions."""
    return math.ceil(partitions * _SPLITS_PER_PARTITION)


def reduce_per_key(
    df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, a chain of aggregations whose grouping keys all include ``key``.

    By default each aggregation shuffles, which distributes a hot key but repeatedly moves all other
    rows. Only hot keys use that plan; the rest are repartitioned once by ``key`` for all steps.
    """
    hot_keys = find_hot_keys(df, [key])
    if not hot_keys:
        return transform(df.repartition(key))
    return transform(df.filter(~hot_keys.test).repartition(key)).unionByName(
        transform(df.filter(hot_keys.test))
    )


def with_key_aggregate(
    df: DataFrame, key: str, name: str, aggregate: Column, min_rows: int = _MIN_HOT_ROWS
) -> DataFrame:
    """Add a column with an aggregate over all rows sharing ``key``, which must be non-null.

    A window needs one shuffle, whereas grouping and joining back needs two. Hot keys would overload
    a window task, but there are few of them, so their aggregates are broadcast and their rows are
    not shuffled. ``df`` is read several times, so it should be materialized.
    """
    window_exprs = {name: aggregate.over(Window.partitionBy(key))}
    hot_keys = find_hot_keys(df, [key], min_rows)
    if not hot_keys:
        return df.withColumns(window_exprs)
    hot_df = df.filter(hot_keys.test)
    agg_df = F.broadcast(hot_df.groupBy(key).agg(aggregate.alias(name)))
    return (
        df.filter(~hot_keys.test)
        .withColumns(window_exprs)
        .unionByName(hot_df.join(agg_df, key))
    )


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` that has few rows per key.

    A lookup within the session's broadcast threshold uses a plain join. Otherwise each hot key is
    salted in proportion to its row count, and only its lookup rows are replicated. ``how`` must be
    inner, left, left_semi or left_anti. The join keys must have the same types on both sides.
    ``df`` may be read twice, so it should be materialized or cheap to compute.
    """
    hot_keys = None if fits_broadcast(lookup_df) else find_hot_keys(df, on)
    if not hot_keys:
        return df.join(lookup_df, list(on), how)

    values = ", ".join(
        f"({key_hash}L, {get_split_count(size)})"
        for key_hash, size in hot_keys.sizes.items()
    )
    salt_counts_df = F.broadcast(
        df.sparkSession.sql(f"VALUES {values} AS hot (_hash, _salts)")
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            salt_counts_df, F.xxhash64(*on) == F.col("_hash"), "left"
        )
        return joined_df.select(*side_df.columns, salt.alias("_salt"))

    # Unlike a random salt, this is deterministic across task retries. Hashing the partition ID
    # keeps exact duplicates as well distributed as they were in the input.
    salted_df = add_salt(
        df, F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_salts)
    )
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
