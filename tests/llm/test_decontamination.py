from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from assayhouse.crosscheck import crosscheck_sql
from assayhouse.llm import decontamination, queries
from assayhouse.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from assayhouse.llm.tables import BENCHMARK
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_corpus_df,
    generate_text,
    sha256,
    read_stored_rows,
)
from tests.rows import create_df


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def compute_expected_overlaps(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return each document's id, word count, matched word count and matching benchmark item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def test_benchmark_overlap_matches_brute_force_and_reference_sql(spark, medium_dir):
    overlaps = compute_expected_overlaps(
        read_stored_rows(medium_dir, "documents", "doc_id", "text"),
        read_stored_rows(medium_dir, "benchmark", "item_id", "text"),
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in overlaps
    ]
    assert any(row[-1] for row in expected)
    result = queries.benchmark_overlap(spark, medium_dir).toArrow()
    assert_rows_equal(result, expected)
    assert_tables_equal(
        result, run_sql(crosscheck_sql("benchmark_overlap"), medium_dir)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_cases_match_brute_force_with_saturated_bitmap(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_BITS", 64)
    question = generate_text(1, 30)
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, question),
        (9, question.upper()),
        (9, generate_text(2, 10)),
        (None, generate_text(3, 12)),
        (11, generate_text(4, 60, vocabulary=2)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "two, WORDS; but not école alone",
        generate_text(1, 9),
        generate_text(3, 11),
        f"{generate_text(5, 30_000)} {generate_text(2, 10)}",
        *(
            f"{generate_text(seed, seed % 4)} {generate_text(1, 14).replace(' ', ', ')}"
            for seed in range(10, 70)
        ),
        *(generate_text(seed, 200, vocabulary=2) for seed in range(5)),
    ]
    rows = [*enumerate(texts), (None, question), (3, "one"), (3, "another")]
    overlaps_df = find_contamination(
        create_corpus_df(spark, rows), create_df(spark, BENCHMARK, items)
    )
    assert_rows_equal(
        overlaps_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        compute_expected_overlaps(rows, items),
    )


def test_handles_long_text_with_many_disjoint_matches(spark):
    n_spans = 100_000
    docs_df = create_corpus_df(spark, [(1, "yes no filler " * n_spans)])
    result = find_contamination(
        docs_df, create_df(spark, BENCHMARK, [(1, "yes"), (2, "no")])
    ).first()
    assert (result.n_hit, result.item_ids) == (2 * n_spans, [1, 2])
    assert result.hit_spans == [(3 * i, 3 * i + 2) for i in range(n_spans)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_ngram_matches_brute_force(spark):
    preamble = generate_text(1, 10)
    items = [
        (item_id, f"{preamble} {generate_text(100 + item_id, 3)}")
        for item_id in range(30)
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, doc_id % 7)} {preamble} " * 3)
        for doc_id in range(200)
    ]
    rows += [(None, preamble)] * 150
    overlaps_df = find_contamination(
        create_corpus_df(spark, rows), create_df(spark, BENCHMARK, items)
    )
    assert_rows_equal(
        overlaps_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        compute_expected_overlaps(rows, items),
    )


def test_lower_containment_threshold_allows_word_substitutions(spark):
    benchmark_df = create_df(spark, BENCHMARK, [(1, "a b c d e f g h i j")])
    rows = [
        (1, "so a b c d X f g h i j"),
        (2, "a b X d e f X h i j"),
        (3, "c d e f g h i j"),
    ]
    overlaps_df = find_contamination(
        create_corpus_df(spark, rows), benchmark_df, OverlapConfig(containment=0.6)
    )
    spans = {row.doc_id: row.hit_spans for row in overlaps_df.collect()}
    assert spans == {1: [(1, 11)], 2: [], 3: []}


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = [
        (1, "a leaked answer"),
        (1, "clean"),
        (2, None),
        (2, None),
        (None, "Leaked answer!"),
    ]
    docs_df = create_corpus_df(spark, rows).withColumns(
        {"doc": F.lit(1), "window": F.lit(2)}
    )
    clean_df = drop_contaminated(
        docs_df, create_df(spark, BENCHMARK, [(1, "leaked answer")])
    )
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), rows[1:4])


def test_empty_benchmark_produces_no_matches(spark):
    overlaps_df = find_contamination(
        create_corpus_df(spark, [(1, "some words")]), create_df(spark, BENCHMARK, [])
    )
    assert_rows_equal(overlaps_df, [(1, 2, [], 0, [], False)])
