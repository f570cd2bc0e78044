"""A blocked Bloom filter stored as a table of 64-bit words (Putze, Sanders and Singler, 2007).

Each key hashes to one word and sets a few bits in it. Building the filter is an aggregation and
probing it is a join, so it scales like any other table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The broadcast filter has a false positive rate of about 0.5%. It is capped at 4.2 million rows of
# two bigints; beyond that the rate rises, and above _MOST_KEYS the filter is not worth building.
_KEYS_PER_WORD = 4
_MIN_WORDS = 2**17
_MAX_WORDS = 2**22
_MOST_KEYS = 100_000_000


@dataclass(frozen=True)
class BloomLayout:
    words: int
    bits_per_key: int

    def build(self, df: DataFrame, key: str) -> DataFrame:
        """Build the filter with one (``word``, ``bits``) row per non-zero word, up to ``words`` rows."""
        word_index, mask = self.word(key), self._mask(key)
        return df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))

    def word(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.words))

    def may_hold(self, bits: Column, key: str) -> Column:
        """Check whether all the key's bits are set. May give false positives, never false negatives."""
        return self._mask(key).bitwiseAND(F.bitwise_not(bits)) == 0

    def _mask(self, key: str) -> Column:
        # A shift uses the low six bits of its distance, so one hash gives up to ten bit positions.
        bit_exprs = (
            f"shiftleft(1L, int(shiftright(xxhash64(`{key}`, 1), {6 * i}) & 63))"
            for i in range(self.bits_per_key)
        )
        return F.expr(" | ".join(bit_exprs))


def bloom_filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df``, without shuffling ``df``.

    All matching rows are kept along with some false positives, so an exact join or aggregation must
    follow. That step then shuffles about as many rows as ``keys_df`` has, instead of the full
    history. If ``keys_df`` is too large for a broadcast filter, all rows are kept.
    """
    return bloom_split_by_keys(df, keys_df, key)[0]


def bloom_split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that pass ``bloom_filter_by_keys`` and the rest. No key appears in both."""
    num_keys = keys_df.count()
    if num_keys > _MOST_KEYS:
        return df, df.limit(0)
    layout = BloomLayout(
        min(max(num_keys // _KEYS_PER_WORD, _MIN_WORDS), _MAX_WORDS), 4
    )
    bloom_filter = F.broadcast(layout.build(keys_df, key).toDF("_word", "_bits"))
    is_hit = (layout.word(key) == F.col("_word")) & layout.may_hold(F.col("_bits"), key)
    return df.join(bloom_filter, is_hit, "left_semi"), df.join(
        bloom_filter, is_hit, "left_anti"
    )
