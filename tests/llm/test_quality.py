from __future__ import annotations

import numpy as np

from assayhouse.llm import quality, queries
from assayhouse.llm.quality import fit_quality_model, score_quality
from assayhouse.llm.training import SampleLimits, labelled_sample
from tests.compare import assert_rows_equal, records_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    create_labels_df,
    generate_text,
    read_stored_rows,
)


def generate_corrupted_text(seed: int, num_words: int) -> str:
    """Generate low-quality text in uppercase with excessive punctuation."""
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.random((80, 12)) < 0.4
    labels = np.where(features[:, 0] ^ (rng.random(80) < 0.1), 1.0, -1.0)
    feature_indices = list(map(np.flatnonzero, features))
    ratios = quality._log_count_ratios(feature_indices, labels)
    weights, bias = quality._dual_coordinate_descent(
        feature_indices, labels, ratios, cost=1.0
    )

    scaled = features * ratios[:12]
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)

    def compute_loss(params: np.ndarray) -> float:
        margins = labels * (scaled @ params[:-1] + params[-1])
        return params @ params / 2 + np.maximum(1 - margins, 0).sum()

    fitted_params = np.append(weights[:12], bias)
    assert ratios[:12].argmax() == 0
    assert compute_loss(fitted_params) < 1.01 * min(
        map(compute_loss, fitted_params + rng.normal(0, 0.05, (500, 13)))
    )


def test_scores_unseen_edge_case_and_long_texts(spark):
    rows = [
        (n, generate_text(n, 80) if n % 3 else generate_corrupted_text(n, 80))
        for n in range(60)
    ] + [(60, None)]
    labels = create_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(61)])
    model = fit_quality_model(create_corpus_df(spark, rows), labels)
    refitted_model = fit_quality_model(
        create_corpus_df(spark, rows[::-1], partitions=5), labels
    )
    assert np.array_equal(model.weights, refitted_model.weights)

    texts = [
        generate_text(100, 80),
        generate_corrupted_text(101, 80),
        generate_text(102, 150_000),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_quality(create_corpus_df(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    scores = [row.score for row in scored_df.select("score").collect()]
    assert scores[0] > 0.7 and scores[1] < 0.3
    assert all(0 <= score <= 1 for score in scores)


def test_score_defaults_to_half_without_labels(spark):
    docs = create_corpus_df(spark, [(1, "text")])
    model = fit_quality_model(docs, create_labels_df(spark, [(1, None)]))
    assert score_quality(docs, model).first().score == 0.5


def test_labelled_sample_deduplicates_texts_and_respects_limits(spark):
    docs = create_corpus_df(
        spark, [(1, "copy"), (2, "copy"), (3, "copy"), (4, "other"), (5, "x" * 99)]
    )
    labels = create_labels_df(
        spark, [(1, 0), (2, 0), (3, 1), (4, 1), (4, 7), (5, 1), (6, 1)]
    )
    sample_df = labelled_sample(docs, labels, SampleLimits(text_bytes=9))
    assert_rows_equal(
        sample_df.select("text", "label"), [("copy", False), ("other", True)]
    )
    assert labelled_sample(docs, labels, SampleLimits(text_bytes=8)).count() == 1
    assert labelled_sample(docs, labels, SampleLimits(rows=1)).count() == 1


def test_held_out_accuracy_per_class(spark, large_dir):
    labels = dict(read_stored_rows(large_dir, "labels", "doc_id", "quality"))
    rows = records_of(queries.quality_scores(spark, large_dir).filter("held_out"))
    for label in (0, 1):
        predictions = [
            row["predicted"] for row in rows if labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) / len(predictions) > 0.95
