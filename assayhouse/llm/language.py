"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random +1/-1 vector. An n-gram is encoded by rotating each letter's vector by
its position and multiplying elementwise (*binding*). N-grams are summed into text profiles, and
profiles into language prototypes (*bundling*). Texts are classified by highest cosine similarity.

Letter vectors are derived from code points, so any script is supported. All sums are integers, so
profiles and prototypes do not depend on how rows are partitioned.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.batches import Columns, with_batch_columns, iter_slices, text_bytes
from assayhouse.llm.tables import temp_column_name
from assayhouse.llm.words import sizes_to_offsets
from assayhouse.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_NGRAM_SIZE = 3
# Each slice uses a dense matrix of texts by distinct n-grams, so smaller slices waste less work.
_SLICE_BYTES = 1 << 18
_NGRAM_BATCH_SIZE = 1024

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted profiles, with one L2-normalized row of ``prototypes`` per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Three standard deviations of the cosine similarity between unrelated profiles."""
        return 3 / float(np.sqrt(self.prototypes.shape[1]))


def fit_profiles(docs: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from ``text``. Rows missing either value are ignored.

    Profiles are pre-aggregated per partition, so each task shuffles only one vector per language.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                encoded_langs = batch["lang"][rows].dictionary_encode()
                profile_sums = _sum_profiles_by_group(
                    batch["text"][rows], encoded_langs.indices.to_numpy(), dimensions
                )
                for lang, vector in zip(
                    encoded_langs.dictionary.to_pylist(), profile_sums
                ):
                    sums[lang] += vector.astype(np.int64)
                _validate_language_count(len(sums))
        for lang, vector in sums.items():
            yield pa.record_batch({"lang": [lang], "vector": [vector]})

    labeled_docs = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), text_bytes()
    )
    components = materialize(
        labeled_docs.mapInArrow(sum_by_language, "lang string, vector array<long>")
        .select("lang", F.posexplode("vector").alias("axis", "value"))
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .filter(F.col("value") != 0)
    )
    _validate_language_count(components.select("lang").distinct().count())
    table = components.toArrow()
    languages, lang_indices = np.unique(table["lang"].to_numpy(), return_inverse=True)
    prototypes = np.zeros((len(languages), dimensions))
    prototypes[lang_indices, table["axis"].to_numpy()] = table["value"].to_numpy()
    return LanguageProfiles(tuple(languages), _normalize_rows(prototypes))


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to its prototype, clipped at 0.

    Each row is classified independently using its full text. Ties go to the first language in
    code point order. Null text and text without letters are labeled ``und`` with score 0, as is
    every row if ``profiles`` contains no languages.
    """
    labels = np.array([*profiles.languages, UNDETERMINED], object)
    prototypes_bc = docs.sparkSession.sparkContext.broadcast(profiles.prototypes)

    def predict_batch(texts: pa.Array) -> Columns:
        vectors = _normalize_rows(
            _sum_profiles_by_group(
                texts, np.arange(len(texts)), prototypes_bc.value.shape[1]
            )
        )
        undetermined_scores = np.where(vectors.any(axis=1), -np.inf, np.inf)
        similarities = (vectors @ prototypes_bc.value.T).round(12)
        best_indices = np.column_stack([similarities, undetermined_scores]).argmax(
            axis=1
        )
        return {
            "lang_pred": labels[best_indices],
            "score": similarities.max(axis=1, initial=0.0),
        }

    return with_batch_columns(
        docs, predict_batch, "lang_pred string, score double", max_bytes=_SLICE_BYTES
    )


def keep_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float | None = None
) -> DataFrame:
    """Return the original rows that match a fitted language, by default at chance level or above.

    If ``profiles`` contains no languages, all rows whose text contains a letter are kept.
    """
    if not profiles.languages:
        _log.warning(
            "no language was learned, so only texts without a letter are dropped"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    row_col = temp_column_name()
    predictions = identify_language(
        docs.select(F.struct("*").alias(row_col), "text"), profiles
    )
    threshold = profiles.chance_score if min_score is None else min_score
    is_known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= threshold)
    return predictions.filter(is_known).select(f"{row_col}.*")


def _validate_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it the right column?"
        )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _letter_bits(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Generate each letter's sign vector with SplitMix64, packed eight signs per byte."""
    state = (code_points[:, None] << 32 | np.arange(1, dimensions // 64 + 1)).astype(
        np.uint64
    )
    state *= np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        state = (state ^ state >> np.uint64(shift)) * np.uint64(factor)
    return state.astype("<u8").view(np.uint8)


def _count_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the alphabet and each text's n-grams, as base-``len(alphabet)`` integers, with counts.

    Text is lowercased, and each run of non-letters collapses to one space, encoded as digit 0.
    """
    lowercased = [
        f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(lowercased).encode("utf-32-le"), "<u4")
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    alphabet = np.array(
        [ord(" "), *(code for code in unique_code_points if chr(code).isalpha())]
    )
    digit_lookup = np.zeros(
        unique_code_points[-1] + 1,
        np.min_scalar_type(len(alphabet) ** _NGRAM_SIZE << 8),
    )
    digit_lookup[alphabet] = np.arange(len(alphabet))

    ngram_counts = []
    for digits in np.split(
        digit_lookup[code_points],
        sizes_to_offsets([len(text) for text in lowercased])[1:-1],
    ):
        digits = digits[np.append(True, (digits[1:] | digits[:-1]) != 0)]
        ngrams = digits[: max(len(digits) - _NGRAM_SIZE + 1, 0)]
        for position in range(1, _NGRAM_SIZE):
            ngrams = ngrams * len(alphabet) + digits[position : position + len(ngrams)]
        ngram_counts.append(np.unique(ngrams, return_counts=True))
    return alphabet, ngram_counts


def _sum_profiles_by_group(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the text profiles for each zero-based group ID.

    Each n-gram is weighted by the bit length of its count in the text. This log scaling keeps a
    heavily repeated word from dominating the profile.
    """
    alphabet, ngram_counts = _count_ngrams(texts)
    ngrams, counts = map(np.concatenate, zip(*ngram_counts))
    row_indices = np.repeat(
        group_ids, [len(text_ngrams) for text_ngrams, _ in ngram_counts]
    )
    order = np.argsort(ngrams, kind="stable")
    unique_ngrams, col_indices = np.unique(ngrams[order], return_inverse=True)
    row_indices = row_indices[order]
    weights = np.frexp(counts[order])[1]

    letter_vectors = _letter_bits(alphabet, dimensions)
    rotated = [
        np.roll(letter_vectors, position, axis=1) for position in range(_NGRAM_SIZE)
    ]
    profile_sums = np.zeros((group_ids.max() + 1, dimensions))
    for start in range(0, len(unique_ngrams), _NGRAM_BATCH_SIZE):
        batch = unique_ngrams[start : start + _NGRAM_BATCH_SIZE]
        ngram_digits = np.unravel_index(batch, [len(alphabet)] * _NGRAM_SIZE)
        # A set bit encodes -1, so multiplying signs is equivalent to XORing bits.
        ngram_bits = np.bitwise_xor.reduce(
            [bits[digits] for bits, digits in zip(rotated, ngram_digits)]
        )
        entries = slice(*np.searchsorted(col_indices, [start, start + len(batch)]))
        flat_indices = row_indices[entries] * len(batch) + col_indices[entries] - start
        weight_matrix = np.bincount(
            flat_indices, weights[entries], len(profile_sums) * len(batch)
        ).reshape(len(profile_sums), -1)
        negative_weights = weight_matrix.astype(np.float32) @ np.unpackbits(
            ngram_bits, axis=1
        ).astype(np.float32)
        profile_sums += weight_matrix.sum(axis=1, keepdims=True) - 2 * negative_weights
    return profile_sums
