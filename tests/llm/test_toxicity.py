"""Tests for toxicity scoring. All insults and their obfuscated variants are synthetic test data."""

from __future__ import annotations

import pytest

from assayhouse.llm import queries
from assayhouse.llm.toxicity import ENGLISH, Lexicon, learn_lexicon, score_toxicity
from tests.compare import records_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    create_labels_df,
    generate_text,
    read_stored_rows,
)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOTS!", {"idiot*"}),
        ("1d10t, $tup1d and p@thetic", {"idiot*", "stupid", "pathetic"}),
        (
            "m\u043er\u03bfn ｓｔｕｐｉｄ sc\u200bum trásh",
            {"moron*", "stupid", "scum", "trash"},
        ),
        ("stupid$$$ kill\n  yourself", {"stupid", "kill yourself"}),
        ("1oser, k111 yourse1f, dis9ustin9", {"loser*", "kill yourself", "disgusting"}),
        ("an ioser, a stupld c1rcus c1own", set()),
        ("an oxymoron about a dumbbell", set()),
        ("an idiot-proof trash can, free of soap scum", set()),
        ("take out the trash, you trash", {"trash"}),
    ],
)
def test_matches_obfuscated_terms_and_ignores_benign_phrases(text, terms):
    assert set(ENGLISH.rates(text.encode())) == terms


def test_score_normalizes_term_weights_by_full_text_length(spark):
    texts = [
        f"{generate_text(1, 99)} bad",
        f"{generate_text(1, 298)} bad bad",
        f"{generate_text(1, 150_000)} bad",
    ]
    docs = create_corpus_df(spark, enumerate([*texts, *EDGE_CASE_TEXTS]))
    rows = records_of(score_toxicity(docs, Lexicon({"bad": 2.0})).orderBy("doc_id"))
    assert [row["score"] for row in rows[:2]] == pytest.approx([0.5, 0.5])
    assert 0 < rows[2]["score"] < 0.001 and rows[2]["terms"] == ["bad"]
    assert [row["score"] for row in rows[3:]] == [0.0] * len(EDGE_CASE_TEXTS)


def test_learn_lexicon_adds_toxic_stem_and_removes_benign_term(spark):
    def make_text(doc_id: int) -> str:
        return f"{generate_text(doc_id, 60, 50)} clown " + f"zork{doc_id} " * 2 * (
            doc_id % 5 == 0
        )

    labels = [(n, int(n % 5 == 0)) for n in range(100)] + [
        (None, 1),
        (1, None),
        (999, 1),
    ]
    docs = create_corpus_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(100)]
    )
    lexicon = learn_lexicon(docs, create_labels_df(spark, labels))
    assert set(lexicon.weights) ^ set(ENGLISH.weights) == {"zork*", "clown"}


def test_lexicon_is_unchanged_without_labels(spark):
    assert (
        learn_lexicon(
            create_corpus_df(spark, [(1, "text")]), create_labels_df(spark, [])
        )
        == ENGLISH
    )


def test_held_out_precision_and_recall(spark, large_dir):
    labels = dict(read_stored_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = records_of(queries.toxicity_scores(spark, large_dir).filter("held_out"))
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["doc_id"] in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.9
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.9
