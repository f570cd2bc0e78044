"""Text quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams over its tokens (words and punctuation runs)
and over their shapes, which generalize to unseen words. Each binary feature is scaled by the log
ratio of its frequency in high-quality and low-quality texts. A linear model with hinge loss is
then fitted by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from assayhouse.llm.batches import Columns, with_batch_columns, build_list_array
from assayhouse.llm.training import SampleLimits, labelled_sample
from assayhouse.llm.words import (
    NON_WHITESPACE,
    TokenizedTexts,
    build_byte_lookup,
    flatten_to_bytes,
    hash_ngrams,
    hash_values,
)

_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS
_TOKEN_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 2, 3, 4)

_PUNCTUATION = build_byte_lookup(string.punctuation.encode())
_TOKEN_BYTES = NON_WHITESPACE.astype(np.uint8) + _PUNCTUATION
_BYTE_CLASSES = (
    build_byte_lookup(string.ascii_uppercase.encode())
    + 2 * build_byte_lookup(string.digits.encode())
    + 3 * _PUNCTUATION
)

# Logistic slope that maps margins of -1 and +1 to scores of about 0.05 and 0.95.
_SLOPE = 3.0
_MAX_EPOCHS = 30
_GRADIENT_TOLERANCE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """The log-count ratio and weight of each n-gram hash bucket (8 MB in total), and the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Fit the classifier on a ``labelled_sample``, where ``label`` is 1 for high-quality text.

    ``cost`` is the penalty for margin violations; lower it for noisy labels. With no labels, the
    model scores every text 0.5.
    """

    def extract_features(texts: pa.Array) -> Columns:
        text_indices, buckets = _hashed_ngram_features(texts)
        return {
            "buckets": build_list_array(
                buckets.astype(np.int32), text_indices, len(texts)
            )
        }

    examples = with_batch_columns(
        labelled_sample(docs, labels, limits), extract_features, "buckets array<int>"
    )
    table = examples.select("draw", "label", "buckets").toArrow()
    order = np.argsort(table["draw"].to_numpy())
    feature_rows = [table["buckets"][i].values.to_numpy() for i in order.tolist()]
    targets = np.where(table["label"].to_numpy()[order], 1.0, -1.0)
    ratios = _log_count_ratios(feature_rows, targets)
    return QualityModel(
        ratios, *_dual_coordinate_descent(feature_rows, targets, ratios, cost)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` between 0 and 1, where higher is better.

    Each row is scored independently, using only its full text. A null or empty text has no
    n-grams, so its score depends only on the model's bias.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights, model.bias)
    )

    def score_batch(texts: pa.Array) -> Columns:
        ratios, weights, bias = broadcast_model.value
        text_indices, buckets = _hashed_ngram_features(texts)
        values = ratios[buckets]
        norms = np.sqrt(np.bincount(text_indices, values * values, len(texts)))
        margins = np.bincount(
            text_indices, values * weights[buckets], len(texts)
        ) / np.maximum(norms, 1)
        return {"score": (1 + np.tanh(_SLOPE * (margins + bias) / 2)) / 2}

    return with_batch_columns(docs, score_batch, "score double")


def _hashed_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, hash bucket) pairs of a batch as two arrays."""
    tokens = TokenizedTexts.of(texts, _TOKEN_BYTES)
    token_ids, vocab = tokens.vocabulary()
    # A token identical to the previous token gets a separate shape code.
    is_repeat = (np.diff(token_ids, prepend=-1) == 0) & (
        np.diff(tokens.owners, prepend=-1) == 0
    )
    shapes = (2 * _token_shapes(vocab)[token_ids] + is_repeat).astype(np.uint64)
    pairs = []
    for hashes, ngram_sizes in (
        (hash_values(vocab)[token_ids], _TOKEN_NGRAM_SIZES),
        (shapes, _SHAPE_NGRAM_SIZES),
    ):
        for ngram_size in ngram_sizes:
            starts = tokens.starts_of_runs(ngram_size)
            buckets = hash_ngrams(hashes, ngram_size)[starts] & (_BUCKETS - 1)
            pairs.append(tokens.owners[starts] << _BUCKET_BITS | buckets)
    min_dtype = np.min_scalar_type(len(texts) << _BUCKET_BITS)
    pairs = np.sort(np.concatenate(pairs).astype(min_dtype)).astype(np.int64)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> _BUCKET_BITS, pairs & (_BUCKETS - 1)


def _token_shapes(tokens: pa.Array) -> np.ndarray:
    """Encode each token's first and last byte classes, and whether it is longer than four bytes."""
    data, offsets = flatten_to_bytes(tokens)
    boundary_classes = (
        4 * _BYTE_CLASSES[data[offsets[:-1]]] + _BYTE_CLASSES[data[offsets[1:] - 1]]
    )
    return 2 * boundary_classes + (pc.binary_length(tokens).to_numpy() > 4)


def _log_count_ratios(
    feature_rows: list[np.ndarray], targets: np.ndarray
) -> np.ndarray:
    """Return each bucket's log ratio of positive to negative document frequency, or 0 if unseen."""
    doc_freqs = {target: np.zeros(_BUCKETS) for target in (1.0, -1.0)}
    class_sizes = {
        target: max(np.count_nonzero(targets == target), 1) for target in doc_freqs
    }
    for buckets, target in zip(feature_rows, targets):
        doc_freqs[target][buckets] += 1 / class_sizes[target]
    smoothing = 1 / min(class_sizes.values())
    return np.log((doc_freqs[1.0] + smoothing) / (doc_freqs[-1.0] + smoothing)).astype(
        np.float32
    )


def _dual_coordinate_descent(
    feature_rows: list[np.ndarray], targets: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit the SVM weights and bias on feature vectors scaled to at most unit length.

    The bias is learned as the weight of a constant feature with value 1.
    """
    weights = np.zeros(_BUCKETS, np.float32)
    bias = 0.0
    duals = np.zeros(len(feature_rows))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(feature_rows)):
            buckets, target = feature_rows[i], targets[i]
            values = ratios.take(buckets)
            values /= max(np.sqrt(values @ values), 1)
            gradient = target * (weights.take(buckets) @ values + bias) - 1
            new_dual = min(max(duals[i] - gradient / (values @ values + 1), 0.0), cost)
            if new_dual != duals[i]:
                delta = float((new_dual - duals[i]) * target)
                weights[buckets] += delta * values
                bias += delta
                duals[i] = new_dual
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _GRADIENT_TOLERANCE:
            break
    return weights, bias
