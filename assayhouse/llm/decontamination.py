"""Detect benchmark contamination in a corpus using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles. A passage containing t of a window's m
shingles must contain at least one of any m - t + 1 of them. Shingles are therefore ranked by
corpus frequency, and only the m - t + 1 rarest, the window's *prefix*, are joined with the
documents. Candidates are dropped if the aligned window extends past the document's bounds, and
the rest are verified word by word.

The join is distributed, so the benchmark can be any size. Tasks prefilter their shingles with a
bounded-size bitmap, which removes most non-matches before the join without affecting the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.batches import (
    Columns,
    with_batch_columns,
    flat_map_batches,
    build_list_array,
    text_bytes,
)
from assayhouse.llm.tables import document_key, temp_column_name
from assayhouse.llm.words import (
    TokenizedTexts,
    to_binary_array,
    flatten_to_bytes,
    hash_ngrams,
)
from assayhouse.operators.skew import skew_join
from assayhouse.sources.scratch import materialize, workspace

_WORD_BYTES = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

# Bitmap bits allocated per shingle, with the total size capped at 32 MB.
_BITS_PER_SHINGLE = 4096
_MAX_BITS = 1 << 28


@dataclass(frozen=True)
class OverlapConfig:
    """Match settings. ``containment`` is the minimum fraction of aligned shingles that must match.

    A value of 1.0 requires identical words. An item shorter than ``window_words`` is one window.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "need 0 < shingle_words <= window_words and 0 < containment <= 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Report the overlap between each row of ``docs`` and the benchmark's ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Returns
    ``doc_id``, ``n_words``, ``hit_spans`` (half-open ranges of matched word positions), ``n_hit``
    (the number of matched words), the sorted ``item_ids``, and ``contaminated``.

    Null or empty text on either side never matches. Duplicate rows and rows with a null ID are
    evaluated on their own text. Items with a null ID can match but are omitted from ``item_ids``.
    """
    windows = _build_benchmark_windows(benchmark, config)
    scanned_docs, matches = _match_windows(docs, windows, config)
    doc_hits = _hits_per_document(matches, windows)
    return skew_join(scanned_docs, doc_hits, ["doc"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("spans", F.array()).alias("hit_spans"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array()).alias("item_ids"),
        F.isnotnull("spans").alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    key_col = temp_column_name()
    _, matches = _match_windows(
        docs, _build_benchmark_windows(benchmark, config), config
    )
    contaminated = materialize(matches.select(F.col("doc").alias(key_col)).distinct())
    return docs.join(contaminated, document_key() == F.col(key_col), "left_anti")


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    data, offsets = flatten_to_bytes(texts)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    return TokenizedTexts.of(to_binary_array(lowercased, offsets), _WORD_BYTES)


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return one row per sliding ``window`` of each item, with ``size`` and hashed ``shingles``."""

    def extract_windows(batch: pa.RecordBatch) -> Columns:
        words = _tokenize(batch["text"])
        counts, hashes = words.counts(), words.hashes()
        short_items = np.flatnonzero((counts > 0) & (counts < config.window_words))
        starts = np.append(
            words.starts_of_runs(config.window_words), words.edges[short_items]
        )
        sizes = np.minimum(counts[words.owners[starts]], config.window_words)
        shingle_lengths = np.minimum(sizes, config.shingle_words)
        ngrams = {
            length: hash_ngrams(hashes, length)
            for length in set(shingle_lengths.tolist())
        }
        return {
            "item_id": batch["item_id"].take(words.owners[starts]),
            "window": words.passages(starts, starts + sizes),
            "size": sizes,
            "shingles": [
                ngrams[n][start : start + size - n + 1]
                for start, size, n in zip(starts, sizes, shingle_lengths)
            ],
        }

    items = benchmark.select("item_id", text_bytes())
    schema = (
        f"item_id {items.dtypes[0][1]}, window binary, size int, shingles array<long>"
    )
    return materialize(flat_map_batches(items, extract_windows, schema))


def _match_windows(
    docs: DataFrame, windows: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc`` key and word count, and the verified matches for each key."""
    shingle_length = F.least("size", F.lit(config.shingle_words))
    shingle_lengths = [
        row[0] for row in windows.select(shingle_length).distinct().collect()
    ]
    prefixes = _select_prefix_shingles(docs, windows, shingle_lengths, config)
    scanned_docs = _find_candidate_shingles(
        docs, _broadcast_shingle_bitmap(prefixes), shingle_lengths, config
    )

    probes = scanned_docs.select("doc", "n_words", F.inline("probes"))
    start = F.col("position") - F.col("offset")
    candidates = skew_join(probes, prefixes, ["shingle"]).filter(
        (start >= 0) & (start + F.col("size") <= F.col("n_words"))
    )
    passage = F.slice(
        _split("context"), F.col("lead") - F.col("offset") + 1, F.col("size")
    )
    compared = candidates.withColumn(
        "same", F.zip_with(passage, _split("window"), F.equal_null)
    )
    matching_positions = F.filter(
        F.sequence(F.lit(1), F.col("size") - shingle_length + 1),
        lambda position: F.array_min(F.slice("same", position, shingle_length)),
    )
    matches = compared.filter(F.size(matching_positions) >= F.col("needed")).select(
        "doc", "window", start.alias("start"), (start + F.col("size")).alias("end")
    )
    return scanned_docs.drop("probes"), matches


def _hits_per_document(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate matches per ``doc`` into the word count ``n_hit``, ``spans`` and ``items``.

    A window can occur in many items and documents, and repeatedly within a document. Matches are
    grouped by document and window before joining to items, and hot windows are spread over tasks.
    """
    with workspace(matches.sparkSession) as persist_result:
        matched_words = matches.withColumn(
            "word", F.explode(F.sequence("start", F.col("end") - 1))
        )
        window_hits = materialize(
            matched_words.groupBy("doc", "window").agg(
                F.collect_set("word").alias("words")
            )
        )
        window_items = materialize(windows.select("window", "item_id").distinct())
        doc_items = skew_join(window_hits.drop("words"), window_items, ["window"]).drop(
            "window"
        )
        doc_hits = (
            window_hits.select("doc", F.explode("words").alias("word"))
            .unionByName(doc_items, allowMissingColumns=True)
            .groupBy("doc")
            .agg(
                F.sort_array(F.collect_set("word")).alias("words"),
                F.sort_array(F.collect_set("item_id")).alias("items"),
            )
        )
        n_hit = F.size("words").cast("long").alias("n_hit")
        return persist_result(
            doc_hits.select(
                "doc", n_hit, _consecutive_spans(F.col("words")).alias("spans"), "items"
            )
        )


def _select_prefix_shingles(
    docs: DataFrame,
    windows: DataFrame,
    shingle_lengths: list[int],
    config: OverlapConfig,
) -> DataFrame:
    """Select enough of each distinct window's rarest shingles that any match must contain one."""
    exploded = windows.select(
        "window", "size", F.posexplode("shingles").alias("offset", "shingle")
    )
    shingles = materialize(exploded.distinct())
    bitmap = _broadcast_shingle_bitmap(shingles)

    def count_shingles(batch: pa.RecordBatch) -> Columns:
        _, hashes = _filter_shingles(
            _tokenize(batch["text"]), shingle_lengths, bitmap.value
        )
        return dict(zip(["shingle", "uses"], np.unique(hashes, return_counts=True)))

    partial_counts = flat_map_batches(
        docs.select(text_bytes()), count_shingles, "shingle long, uses long"
    )
    frequencies = partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    sort_key = F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "shingle", "offset")
    ranked = (
        shingles.join(frequencies, "shingle", "left")
        .groupBy("window", "size")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("ranked"))
        .withColumn("needed", F.ceil(F.round(config.containment * F.size("ranked"), 9)))
    )
    prefix = F.slice("ranked", 1, (F.size("ranked") - F.col("needed") + 1).cast("int"))
    return materialize(
        ranked.select("window", "size", "needed", F.inline(prefix)).drop("uses")
    )


def _find_candidate_shingles(
    docs: DataFrame, table: Broadcast, shingle_lengths: list[int], config: OverlapConfig
) -> DataFrame:
    """Find each row's candidate prefix shingles, with enough context to verify a window match."""
    window_words = config.window_words

    def build_probes(texts: pa.Array) -> Columns:
        words = _tokenize(texts)
        starts, shingles = _filter_shingles(words, shingle_lengths, table.value)
        doc_indices = words.owners[starts]
        positions = words.positions(starts)
        n_preceding = np.minimum(positions, window_words - 1).astype(np.int32)
        ends = np.minimum(starts + window_words, words.edges[doc_indices + 1])
        context = words.passages(starts - n_preceding, ends)
        probes = pa.StructArray.from_arrays(
            [shingles, positions, n_preceding, context],
            ["shingle", "position", "lead", "context"],
        )
        return {
            "n_words": words.counts(),
            "probes": build_list_array(probes, doc_indices, len(texts)),
        }

    keyed_docs = docs.select("doc_id", document_key().alias("doc"), "text")
    probes_schema = (
        "array<struct<shingle: long, position: long, lead: int, context: binary>>"
    )
    return materialize(
        with_batch_columns(
            keyed_docs, build_probes, f"n_words long, probes {probes_schema}"
        ).drop("text")
    )


def _broadcast_shingle_bitmap(rows: DataFrame) -> Broadcast:
    """Broadcast a bitmap indexed by ``shingle`` low bits. Collects at most one row per 64 bits."""
    n_bits = min(
        1 << (max(rows.count(), 1) * _BITS_PER_SHINGLE).bit_length(), _MAX_BITS
    )
    bit_indices = rows.select(F.pmod("shingle", F.lit(n_bits)).alias("slot"))
    blocks = bit_indices.groupBy(F.shiftright("slot", 6).cast("int").alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(slot % 64 AS INT))")).alias("bits")
    )
    nonzero_blocks = blocks.toArrow()
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(bitmap)


def _filter_shingles(
    words: TokenizedTexts, shingle_lengths: list[int], table: np.ndarray
) -> np.ndarray:
    """Return start word indices and hashes of the shingles set in the bitmap, in text order."""

    def iter_candidates(hashes: np.ndarray) -> Iterator[np.ndarray]:
        for length in shingle_lengths:
            starts = words.starts_of_runs(length)
            shingles = hash_ngrams(hashes, length)[starts]
            is_set = table[shingles >> 6 & len(table) - 1] >> (shingles & 63) & 1 == 1
            yield np.stack([starts[is_set], shingles[is_set]])

    candidates = np.hstack(
        [np.empty((2, 0), np.int64), *iter_candidates(words.hashes())]
    )
    return candidates[:, np.argsort(candidates[0], kind="stable")]


def _split(passage_col: str) -> Column:
    return F.split(F.col(passage_col).cast("string"), " ")


def _consecutive_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous half-open spans, in linear time."""
    next_positions = F.transform(positions, lambda position: position + 1)
    return F.zip_with(
        F.array_except(positions, next_positions),
        F.array_except(next_positions, positions),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
