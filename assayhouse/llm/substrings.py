"""Substring deduplication: remove passages seen earlier in the corpus, using seed-and-extend.

*Seed.* Winnowing (Schleimer et al., 2003) selects the minimum-hash n-gram of each word window as
its anchor. Identical windows have the same anchor at the same offset, and adjacent windows usually
share an anchor, so only a fraction of the n-grams are shuffled, and only as hashes. Text is
shuffled only for the context around anchors that occur more than once.

*Extend.* Each occurrence of an anchor is joined only to its first occurrence, avoiding an all-pairs
join, and the match is extended word by word in both directions. A match covering a full window is
a duplicate. A window extending past the match may still equal a window at a later occurrence; these
few windows are compared with each other by SHA-256, which makes the result exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.batches import (
    Columns,
    with_batch_columns,
    flat_map_batches,
    text_bytes,
)
from assayhouse.llm.tables import document_key, sortable_id, temp_column_name
from assayhouse.llm.words import (
    TokenizedTexts,
    to_binary_array,
    build_span_mask,
    sizes_to_offsets,
    flatten_to_bytes,
    hash_ngrams,
)
from assayhouse.operators.skew import with_key_aggregate
from assayhouse.sources.scratch import materialize, workspace

# These rows carry text, so the hot-key threshold is lower than usual.
_MIN_HOT_ROWS = 1000


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Substring deduplication options. ``window_words`` is the minimum duplicate length in words.

    ``anchor_words`` only affects performance: lower values give fewer anchors but more chance matches.
    """

    window_words: int = 20
    anchor_words: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words <= self.window_words:
            raise ValueError("need 0 < anchor_words <= window_words")


def remove_repeats(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Add a deduplicated copy of each text, removing word windows that also occur earlier.

    Occurrences are ordered by document ID, then start position. Words are split on ASCII
    whitespace and compared without normalization. Adds ``n_words``, ``n_removed``,
    ``removed_spans`` (maximal half-open word ranges) and ``kept_text``, which omits each removed
    word and its trailing whitespace.

    Null text is treated as empty. Null IDs sort last, and different texts sharing an ID are ordered
    by hash. Rows with the same ID and text are treated as one document and get the same result.
    """
    key_col = temp_column_name()
    spans_col = temp_column_name()
    with workspace(docs.sparkSession) as persist_result:
        grouped_spans = _repeated_spans(docs, config).groupBy(
            F.struct("id", "content").alias(key_col)
        )
        spans_by_doc = persist_result(
            grouped_spans.agg(F.collect_set(F.struct("start", "end")).alias(spans_col))
        )
    joined = docs.join(spans_by_doc, document_key() == F.col(key_col), "left")
    schema = """
        n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>,
        kept_text string
    """
    return with_batch_columns(
        joined, _remove_spans, schema, F.coalesce(spans_col, F.array())
    ).drop(key_col, spans_col)


def _repeated_spans(docs: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return per-document word spans whose union is all the duplicated text."""
    window_size = config.window_words
    extended = materialize(_extend_seed_matches(_find_seed_matches(docs, config)))
    start = F.col("start")
    low = F.col("low")
    high = F.col("high")
    matched_spans = extended.filter(high - low >= window_size).select(
        "id", "content", (start + low).alias("start"), (start + high).alias("end")
    )

    unmatched_offsets = F.filter(
        F.sequence(F.lit(0), F.size("words") - window_size),
        lambda pos: (pos < low) | (pos + window_size > high),
    )
    window_text = F.array_join(F.slice("words", F.col("at") + 1, window_size), " ")
    unmatched_windows = materialize(
        extended.withColumn("at", F.explode(unmatched_offsets)).select(
            F.unhex(F.sha2(window_text, 256)).alias("digest"),
            F.struct("id", "content", (start + F.col("at")).alias("start")).alias(
                "place"
            ),
        )
    )
    duplicates = _with_min_per_key(unmatched_windows, "digest", F.col("place")).filter(
        F.col("first") < F.col("place")
    )
    return matched_spans.unionByName(
        duplicates.select("place.*").withColumn("end", start + window_size)
    )


def _with_min_per_key(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Add a ``first`` column with the minimum ``value`` for each row's key."""
    return with_key_aggregate(df, key, "first", F.min(value), _MIN_HOT_ROWS)


def _winnow(
    words: TokenizedTexts, config: SubstringDedupConfig
) -> tuple[np.ndarray, ...]:
    """Return each anchor's hash, word index, and the start and end of the windows that selected it."""
    ngram_hashes = hash_ngrams(words.hashes(), config.anchor_words)
    ngrams_per_window = config.window_words - config.anchor_words + 1
    # Sliding minimum by doubling: merge two possibly overlapping halves, taking the rightmost on ties.
    min_hashes = ngram_hashes
    min_indices = np.arange(len(ngram_hashes))
    width = 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_indices = np.where(
            min_hashes[step:] <= min_hashes[:-step],
            min_indices[step:],
            min_indices[:-step],
        )
        min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        width += step
    window_starts = words.starts_of_runs(config.window_words)
    selected = min_indices[window_starts]
    is_first = np.diff(selected, prepend=-1) != 0
    is_last = np.diff(selected, append=-1) != 0
    anchors = selected[is_first]
    return (
        ngram_hashes[anchors],
        anchors,
        window_starts[is_first],
        window_starts[is_last] + config.window_words,
    )


def _recurring_positions(docs: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return, per ``id``, the ``positions`` of anchors that occur more than once in the corpus."""

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(batch["text"])
        hashes, anchors, _, _ = _winnow(words, config)
        ids = batch["id"].take(words.owners[anchors])
        return {"anchor": hashes, "id": ids, "position": words.positions(anchors)}

    texts = docs.select(sortable_id().alias("id"), text_bytes())
    with workspace(docs.sparkSession) as persist_result:
        anchors = materialize(
            flat_map_batches(
                texts, extract_anchors, "anchor long, id long, position int"
            )
        )
        counted = with_key_aggregate(
            anchors, "anchor", "uses", F.count("*"), _MIN_HOT_ROWS
        )
        recurring = counted.filter(F.col("uses") > 1)
        return persist_result(
            recurring.groupBy("id").agg(F.collect_set("position").alias("positions"))
        )


def _find_seed_matches(docs: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return one row per occurrence of a recurring anchor.

    ``context`` holds ``size`` words beginning at ``start``, of which ``lead`` precede the anchor.
    """

    def extract_seeds(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(batch["text"])
        row_indices, positions = _flatten(batch["positions"])
        is_recurring = np.zeros(len(words), bool)
        # Texts with the same ID share one position list, so some positions may be out of bounds.
        is_recurring[
            (words.edges[row_indices] + positions)[
                positions < words.counts()[row_indices]
            ]
        ] = True
        winnowed = _winnow(words, config)
        hashes, anchors, starts, ends = (
            column[is_recurring[winnowed[1]]] for column in winnowed
        )
        return {
            "anchor": hashes,
            "id": batch["id"].take(words.owners[anchors]),
            "content": batch["content"].take(words.owners[anchors]),
            "start": words.positions(starts),
            "lead": anchors - starts,
            "size": ends - starts,
            "context": words.passages(starts, ends),
        }

    texts = docs.select(document_key().alias("doc"), text_bytes()).select(
        "doc.*", "text"
    )
    schema = "anchor long, id long, content long, start int, lead int, size int, context binary"
    return materialize(
        flat_map_batches(
            texts.join(_recurring_positions(docs, config), "id"), extract_seeds, schema
        )
    )


def _extend_seed_matches(seeds: DataFrame) -> DataFrame:
    """Return the context range [``low``, ``high``) of each later occurrence that matches the first.

    ``words`` holds the tokenized context for partial matches and is null for full matches.
    """
    location = F.struct(
        "id", "content", (F.col("start") + F.col("lead")).alias("position")
    )
    pairs = _with_min_per_key(
        seeds, "anchor", F.struct(location.alias("place"), "lead", "context")
    )
    anchor_offset, size = F.col("lead"), F.col("size")

    def split_words(context_col: str) -> Column:
        return F.split(F.decode(context_col, "ISO-8859-1"), " ")

    def common_prefix_length(left: Column, right: Column) -> Column:
        is_equal = F.array_append(F.zip_with(left, right, F.equal_null), False)
        return (F.array_position(is_equal, False) - 1).cast("int")

    contexts = [
        (split_words("context"), anchor_offset),
        (split_words("first.context"), F.col("first.lead")),
    ]
    left_length = common_prefix_length(
        *(F.reverse(F.slice(words, 1, offset)) for words, offset in contexts)
    )
    right_length = common_prefix_length(
        *(F.slice(words, offset + 1, size) for words, offset in contexts)
    )
    is_exact_match = F.col("context") == F.col("first.context")
    bounds = {
        "low": F.when(is_exact_match, 0).otherwise(anchor_offset - left_length),
        "high": F.when(is_exact_match, size).otherwise(anchor_offset + right_length),
    }
    is_partial = F.col("high") - F.col("low") < size
    return (
        pairs.filter(F.col("first.place") < location)
        .withColumns(bounds)
        .select(
            "id",
            "content",
            "start",
            *bounds,
            F.when(is_partial, contexts[0][0]).alias("words"),
        )
    )


def _flatten(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parent row indices and element values."""
    sizes = pc.list_value_length(column).to_numpy()
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy()


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> Columns:
    words = TokenizedTexts.of(texts)
    word_offsets = np.repeat(words.edges[:-1], pc.list_value_length(spans).to_numpy())
    starts, ends = (
        word_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    is_removed = build_span_mask(starts, ends, len(words))

    data, byte_offsets = flatten_to_bytes(texts)
    removed = np.flatnonzero(is_removed)
    row_indices = words.owners[removed]
    removed_starts = words.byte_starts[removed]
    removed_ends = np.minimum(
        np.append(words.byte_starts, len(data))[removed + 1],
        byte_offsets[row_indices + 1],
    )
    segment_sizes = np.diff(
        np.column_stack([removed_starts, removed_ends]).ravel(),
        prepend=0,
        append=len(data),
    )
    kept_bytes = data[np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)]
    kept_sizes = np.diff(byte_offsets) - np.bincount(
        row_indices, removed_ends - removed_starts, len(texts)
    ).astype(int)
    return {
        "n_words": words.counts(),
        "n_removed": np.bincount(row_indices, minlength=len(texts)),
        "removed_spans": words.spans(is_removed),
        "kept_text": to_binary_array(kept_bytes, sizes_to_offsets(kept_sizes))
        .cast(pa.binary())
        .view(pa.string()),
    }
