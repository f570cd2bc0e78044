from __future__ import annotations

import random

import pytest

from assayhouse.crosscheck import crosscheck_sql
from assayhouse.llm import queries
from assayhouse.llm.substrings import SubstringDedupConfig, remove_repeats
from tests.compare import assert_rows_equal, assert_tables_equal, records_of, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    sha256,
    read_stored_rows,
    split_words,
)


def compute_retained_words(
    rows: list[tuple], ngram_size: int
) -> dict[tuple, list[str]]:
    seen, retained_words = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = split_words(row[1]), set()
        for i in range(len(words) - ngram_size + 1):
            ngram = tuple(words[i : i + ngram_size])
            if ngram in seen:
                removed_positions.update(range(i, i + ngram_size))
            seen.add(ngram)
        retained_words[row] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return retained_words


def test_query_matches_brute_force_and_reference_sql(spark, medium_dir):
    retained_words = compute_retained_words(
        read_stored_rows(medium_dir, "documents", "doc_id", "text"), 20
    )
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(words),
            sha256(" ".join(words)),
        )
        for (doc_id, text), words in retained_words.items()
    ]
    result = queries.deduplicated_passages(spark, medium_dir).toArrow()
    assert_rows_equal(result, expected)
    assert_tables_equal(
        result, run_sql(crosscheck_sql("deduplicated_passages"), medium_dir)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "repeats", [SubstringDedupConfig(), SubstringDedupConfig(9, 2)], ids=str
)
def test_overlapping_and_edge_case_texts_match_brute_force(spark, repeats):
    rng = random.Random(0)
    base_words = generate_text(0, 300).split()

    def generate_overlapping_text() -> str:
        starts = [rng.randrange(300) for _ in range(4)]
        return "\n".join(
            " ".join(base_words[start : start + rng.randint(5, 45)]) for start in starts
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_overlapping_text() for _ in range(60)),
        *(
            f"{generate_text(seed, 9)} {generate_text(99, 25)} é{seed % 3} {generate_text(98, 7)}"
            for seed in range(60)
        ),
        *(generate_text(seed, 400, vocabulary=2) for seed in range(5)),
        "again " * 500,
        "to and fro " * 100,
        f"{generate_text(7, 120_000)} {generate_text(99, 20)}",
    ]
    rows = [*zip(rng.sample(range(-50, 500), len(texts)), texts), (None, texts[20])]
    rows.append(rows[30])
    expected = compute_retained_words(rows, repeats.window_words)

    results = records_of(remove_repeats(create_corpus_df(spark, rows), repeats))
    assert len(results) == len(rows)
    for row in results:
        expected_words = expected[row["doc_id"], row["text"]]
        assert split_words(row["kept_text"]) == expected_words
        assert row["n_words"] - row["n_removed"] == len(expected_words)
        assert (
            sum(span["end"] - span["start"] for span in row["removed_spans"])
            == row["n_removed"]
        )


def test_merges_overlapping_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d e"), (2, " x\ty\na b\n\nc d  e z\n")]
    result = (
        remove_repeats(create_corpus_df(spark, rows), SubstringDedupConfig(3, 3))
        .filter("doc_id = 2")
        .first()
    )
    assert (result.removed_spans, result.kept_text) == ([(2, 7)], " x\ty\nz\n")
