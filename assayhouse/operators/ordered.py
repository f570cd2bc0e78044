"""Skew-tolerant running sums and lag/lead over ordered groups of any size.

A standard window sorts each group in a single task. Here, hot groups are first range-partitioned
into consecutive blocks and windows run per block. Carry-over values from other blocks (their sums
or a boundary row) are computed on one row per block and joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assayhouse.operators.skew import find_hot_keys, get_split_count
from assayhouse.sources.scratch import materialize

_BLOCK = "_block"


def ordered_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Group ``df`` by non-null ``keys`` and sort each group by ``order_by``, which must not tie.

    ``df`` is read several times, so it should be materialized or cheap to compute.
    """
    unsplit_df = df.withColumn(_BLOCK, F.lit(0))
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return OrderedGroups(unsplit_df, None, keys, order_by)
    # Range boundaries are sampled, so materialize the blocks to keep them stable across reads.
    hot_df = df.filter(hot_keys.test).repartitionByRange(
        get_split_count(sum(hot_keys.sizes.values())), *keys, *order_by
    )
    split_df = materialize(hot_df.withColumn(_BLOCK, F.spark_partition_id()))
    return OrderedGroups(
        unsplit_df.filter(~hot_keys.test).unionByName(split_df),
        split_df,
        keys,
        order_by,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Chainable window operations that add columns to ordered groups and share one shuffle."""

    _blocks: DataFrame
    _split: DataFrame | None
    _keys: Sequence[str]
    _order: Sequence[str]
    _backwards: bool = False

    @property
    def rows(self) -> DataFrame:
        return self._blocks.drop(_BLOCK)

    def reversed(self) -> OrderedGroups:
        """Return the same groups with the sort order reversed."""
        return replace(self, _backwards=not self._backwards)

    def with_running_sums(self, **terms: Column) -> OrderedGroups:
        """Add a per-group running sum of each term, including this row. Terms must be non-null."""
        running_frame = self._within_block().rowsBetween(Window.unboundedPreceding, 0)
        preceding_blocks = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self._add(
            {name: F.sum(term).over(running_frame) for name, term in terms.items()},
            {
                name: F.sum(F.sum(term)).over(preceding_blocks)
                for name, term in terms.items()
            },
            lambda local_sum, carry: F.coalesce(carry + local_sum, local_sum),
        )

    def with_previous(self, name: str, *columns: str) -> OrderedGroups:
        """Add a struct of ``columns`` from the previous row; null on a group's first row."""
        values = F.struct(*columns)
        last_in_block = (F.min_by if self._backwards else F.max_by)(
            values, F.struct(*self._order)
        )
        return self._add(
            {name: F.lag(values).over(self._within_block())},
            {name: F.lag(last_in_block).over(self._across_blocks())},
            F.coalesce,
        )

    def with_next(self, name: str, *columns: str) -> OrderedGroups:
        """Add a struct of ``columns`` from the next row; null on a group's last row."""
        return self.reversed().with_previous(name, *columns).reversed()

    def _add(
        self,
        local_exprs: Mapping[str, Column],
        carry_exprs: Mapping[str, Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        blocks_df = self._blocks.withColumns(dict(local_exprs))
        if self._split is not None:
            # Safe to broadcast: hot key and block counts are bounded by the shuffle partition count
            # and blocks are consecutive, so this has fewer than 20 rows per shuffle partition.
            carry_df = self._split.groupBy(*self._keys, _BLOCK).agg(
                F.struct(
                    *(expr.alias(name) for name, expr in carry_exprs.items())
                ).alias("_carried")
            )
            joined_df = blocks_df.join(
                F.broadcast(carry_df), [*self._keys, _BLOCK], "left"
            )
            combined = {
                name: combine(F.col(name), F.col("_carried")[name])
                for name in local_exprs
            }
            blocks_df = joined_df.withColumns(combined).select(*blocks_df.columns)
        return replace(self, _blocks=blocks_df)

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, _BLOCK).orderBy(
            *map(self._directed, self._order)
        )

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(self._directed(_BLOCK))

    def _directed(self, column: str) -> Column:
        return F.desc(column) if self._backwards else F.asc(column)
