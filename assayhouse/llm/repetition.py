"""Quality filters for repetition within a text, measured with a word-level suffix array.

Suffixes that share a prefix are adjacent in the array. The longest common prefix (LCP) of each
suffix with its two neighbors therefore gives the longest repeated passage starting at each word,
with no limit on its length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.batches import Columns, with_batch_columns
from assayhouse.llm.words import (
    TokenizedTexts,
    build_byte_lookup,
    build_span_mask,
    flatten_to_bytes,
    sum_segments,
)

_SYMBOLS = build_byte_lookup(b"#*$%&|<>")

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    repeat_chars long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter.

    A repeat is a passage of at least ``repeat_words`` words that occurs more than once in a text.
    """

    repeat_words: int = 8
    min_words: int = 20
    max_repeated_word_percent: int = 30
    max_covered_fraction: float = 0.25
    max_longest_repeat: int = 200


def check_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags for each text.

    ``repeat_spans`` is the union of all occurrences of all repeats, as word positions, and
    ``n_repeat_words`` and ``repeat_chars`` give its size. Occurrences may overlap. ``base_failed``
    flags texts with too few words or too many repeated words. ``kept`` additionally requires the
    repeated fraction of word characters and ``longest_repeat`` (in words) to be within the limits.

    Each row is evaluated independently, including duplicate rows and rows with a null id. A null
    or empty text has no words and fails.
    """
    metrics = with_batch_columns(
        docs,
        partial(_compute_repetition_metrics, repeat_words=rules.repeat_words),
        _METRICS_SCHEMA,
    )
    word_count = F.col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_word_percent * word_count
    )
    within_limits = (
        F.col("repeat_chars") <= rules.max_covered_fraction * F.col("word_chars")
    ) & (F.col("longest_repeat") <= rules.max_longest_repeat)
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def _compute_repetition_metrics(texts: pa.Array, repeat_words: int) -> Columns:
    words = TokenizedTexts.of(texts)
    lengths = _longest_repeats(words)
    # Keep only maximal repeats, skipping any that is just a suffix of the previous one.
    starts = np.flatnonzero(
        (lengths >= repeat_words) & (np.diff(lengths, prepend=0) >= 0)
    )
    repeat_mask = build_span_mask(starts, starts + lengths[starts], len(words))
    max_lengths = np.zeros(len(texts), np.int64)
    np.maximum.at(max_lengths, words.owners[starts], lengths[starts])

    data, word_offsets = flatten_to_bytes(words.values)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    char_counts = np.diff(
        word_offsets - np.searchsorted(continuation_bytes, word_offsets)
    )
    symbol_positions = np.flatnonzero(_SYMBOLS[data])
    return {
        "n_words": words.counts(),
        "word_chars": sum_segments(char_counts, words.edges),
        "n_symbols": np.diff(
            np.searchsorted(symbol_positions, word_offsets[words.edges])
        ),
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts.to_pylist()],
        "n_repeat_words": sum_segments(repeat_mask, words.edges),
        "repeat_chars": sum_segments(char_counts * repeat_mask, words.edges),
        "longest_repeat": max_lengths,
        "repeat_spans": words.spans(repeat_mask),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _longest_repeats(words: TokenizedTexts) -> np.ndarray:
    """Return the length of the longest passage starting at each word that recurs in its text."""
    token_ids, vocab = words.vocabulary()
    # Give each text its own symbol range and end sentinel so one suffix array covers the batch.
    alphabet_offsets = np.arange(len(words.counts())) * (len(vocab) + 1)
    symbols = np.repeat(alphabet_offsets, words.counts() + 1)
    word_positions = np.arange(len(words)) + words.owners
    symbols[word_positions] += token_ids + 1

    order, rank_levels = _suffix_array(symbols)
    lcp = np.concatenate(
        [[0], _common_prefix_lengths(order[:-1], order[1:], rank_levels), [0]]
    )
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[order] = np.maximum(lcp[:-1], lcp[1:])
    return repeat_lengths[word_positions]


def _suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a suffix array by prefix doubling and return it with the ranks at each level.

    Level j ranks suffixes by their first 2**j symbols. A rank is the start index of a group of
    equal prefixes, and only groups with ties are re-sorted.
    """
    size = len(symbols)
    order, tied = np.arange(size), np.arange(size)
    ranks = np.zeros(size, np.int64)
    keys, rank_levels = symbols, []
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied][key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        ranks[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = ranks[order[tied]] * size + ranks[order[tied] + (1 << len(rank_levels))]
        rank_levels.append(ranks.astype(np.int32))
    return order, rank_levels


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, rank_levels: list[np.ndarray]
) -> np.ndarray:
    """Compute the LCP length of each pair of suffixes by binary lifting over the rank levels."""
    candidates_by_level = [np.arange(len(left))]
    for ranks in rank_levels:
        pairs = candidates_by_level[-1]
        candidates_by_level.append(
            pairs[ranks[left[pairs]] == ranks[right[pairs]]].astype(np.int32)
        )
    lengths = np.zeros(len(left), np.int64)
    for level, ranks in reversed(list(enumerate(rank_levels))):
        pairs = candidates_by_level.pop()
        is_match = (
            ranks[left[pairs] + lengths[pairs]] == ranks[right[pairs] + lengths[pairs]]
        )
        lengths[pairs[is_match]] += 1 << level
    return lengths
