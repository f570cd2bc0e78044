from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayhouse.llm import mixing, queries
from assayhouse.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from tests.compare import assert_rows_equal, assert_tables_equal, records_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    read_stored_rows,
    split_words,
)


def compute_expected_targets(sizes: dict) -> dict:
    """Allocate the total word count across sources using cyclic weights 1, 2, 3.

    Each target is capped at three times the source's size, and the excess is redistributed.
    """
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: 1 + i % 3 for i, name in enumerate(names)}
    capped = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name in weights
            if words_per_weight * weights[name] > 3 * sizes[name]
        ]
        if not over_cap:
            return capped | {
                name: words_per_weight * weight for name, weight in weights.items()
            }
        for name in over_cap:
            capped[name] = 3 * sizes[name]
            del weights[name]


def assert_valid_plan(plan: list[dict], rows: list[tuple], tolerance: float) -> None:
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    expected_targets = compute_expected_targets(source_sizes)
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for row in plan:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(expected_targets[row["source"]])
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    assert sampled_sizes == pytest.approx(expected_targets, rel=tolerance)


def test_source_mix_meets_targets_within_tolerance(spark, medium_dir):
    rows = read_stored_rows(medium_dir, "documents", "doc_id", "text", "lang", "source")
    assert_valid_plan(
        records_of(queries.source_mix(spark, medium_dir)), rows, tolerance=0.02
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_source_is_balanced_in_blocks_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["hot"] * 900 + [None] * 150 + ["é"] * 100 + ["Z"] * 100 + ["", "tiny"]
    rows = [
        (n, "w " * rng.randint(1, 200), None, source)
        for n, source in enumerate(sources)
    ]
    rows += [(None, text, None, "hot") for text in EDGE_CASE_TEXTS]
    rows += [rows[0], rows[0], (-1, "", None, "blank"), (-2, "w " * 500, None, "hot")]
    config = MixConfig(cyclic_weights([1, 2, 3]), block_size=60)

    plan = plan_mix(create_corpus_df(spark, rows), config).toArrow()
    assert_valid_plan(records_of(plan), rows, tolerance=0.002)
    assert_tables_equal(
        plan_mix(create_corpus_df(spark, rows[::-1], partitions=5), config), plan
    )

    hot_rows = [
        row for row in records_of(plan) if row["source"] == "hot" and row["size"]
    ]
    sampling_rate = hot_rows[0]["target"] / hot_rows[0]["source_size"]
    assert sum(row["copies"] for row in hot_rows) == pytest.approx(
        sampling_rate * len(hot_rows), abs=5
    )


def test_flight_phase_preserves_totals_and_expected_inclusion_probabilities():
    sizes = np.random.default_rng(0).lognormal(4, 1.2, 60).round()
    trials = np.full((600, len(sizes)), 0.3)
    for seed, probabilities in enumerate(trials):
        rng = np.random.default_rng(seed)
        mixing._resolve_longest_docs(probabilities, sizes, rng)
        mixing._run_flight_phase(probabilities, sizes, rng)
        assert len(mixing._undecided_indices(probabilities)) <= mixing._LANDING_SIZE
    assert trials.sum(axis=1) == pytest.approx(0.3 * len(sizes))
    assert trials @ sizes == pytest.approx(0.3 * sizes.sum())
    assert trials.mean(axis=0) == pytest.approx(0.3, abs=0.07)


@pytest.mark.parametrize(("others", "most_missed"), [(900, 20), (59, 9000 / 2)])
def test_compensates_for_outlier_document_when_block_has_enough_words(
    others, most_missed
):
    for seed in range(20):
        rng = np.random.default_rng(seed)
        sizes = np.append(rng.integers(1, 200, others), 9000.0)
        probabilities = np.full(len(sizes), 0.4)
        mixing._resolve_longest_docs(probabilities, sizes, rng)
        mixing._run_flight_phase(probabilities, sizes, rng)
        mixing._run_landing_phase(probabilities, sizes)
        assert abs((probabilities - 0.4) @ sizes) <= most_missed


def test_mix_sources_upsamples_and_drops_whole_rows(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (2, "c d e f", None, "unwanted"),
    ]
    docs_df = create_corpus_df(spark, rows).withColumns(
        {"copy": F.lit("theirs"), "size": F.lit("large")}
    )
    mixed_df = mix_sources(docs_df, MixConfig(named_weights({None: 1.0})))
    assert_rows_equal(
        mixed_df.select("doc_id", "size", "copy"),
        [(1, "large", n) for n in range(1, 5)],
    )


@pytest.mark.parametrize("texts", [1, 600], ids=["equal rows", "one id"])
def test_skewed_doc_id_is_split_across_blocks_and_fully_counted(spark, texts):
    rows = [(1, generate_text(i % texts, 5), None, "a") for i in range(600)]
    docs_df = create_corpus_df(spark, rows)
    config = MixConfig(named_weights({"a": 1}), share=0.4, block_size=24)
    draw_counts_df = (
        mixing._group_identical_rows(docs_df, config).groupBy("draw").sum("rows")
    )
    assert max(size for _, size in draw_counts_df.collect()) <= config.block_size

    plan = records_of(plan_mix(docs_df, config))
    assert len(plan) == 600 and {row["source_size"] for row in plan} == {3000}
    assert sum(row["taken"] for row in plan) == 1200
