from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from assayhouse.llm import language, queries
from assayhouse.llm.language import (
    fit_profiles,
    identify_language,
    keep_known_languages,
)
from tests.compare import assert_rows_equal, records_of
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus_df, read_stored_rows

# Synthetic training sentences.
SAMPLES = [
    (
        1,
        "the weather is nice and the children are playing in the garden with their friends",
        "en",
    ),
    (
        2,
        "das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten",
        "de",
    ),
    (3, "погода хорошая и дети играют в саду со своими друзьями", "ru"),
    (4, "this row names no language", None),
    (5, None, "xx"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_profiles(create_corpus_df(spark, SAMPLES))


def test_profile_equals_weighted_sum_of_trigram_hypervectors():
    def encode_letter(character: str, position: int) -> np.ndarray:
        bits = np.unpackbits(language._letter_bits(np.array([ord(character)]), 128))
        return np.roll(1 - 2 * bits.astype(int), 8 * position)

    def compute_expected_profile(text: str) -> np.ndarray:
        normalized = re.sub(
            " +", " ", "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
        )
        total = np.zeros(128)
        for trigram, count in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items():
            total += count.bit_length() * np.prod(
                list(map(encode_letter, trigram, range(3))), axis=0
            )
        return total

    cjk_text = "".join(map(chr, range(0x4E00, 0x4E00 + 2500)))
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["la la la la land", cjk_text]
    actual = language._sum_profiles_by_group(
        pa.array(texts).cast(pa.binary()), np.arange(len(texts)), 128
    )
    assert np.array_equal(actual, list(map(compute_expected_profile, texts)))


def test_predicts_trained_language_unless_text_has_no_letters(spark, profiles):
    cases = [
        ("THEIR CHILDREN PLAY", "en"),
        ("die Freunde sind schön", "de"),
        ("1 2 3 " * 100_000 + "дети в саду", "ru"),
        *((text, "und") for text in (None, "", " \n", "12 + ½ = 😀")),
    ]
    predictions_df = identify_language(
        create_corpus_df(spark, [(None, text) for text, _ in cases]), profiles
    )
    assert profiles.languages == ("de", "en", "ru")
    assert_rows_equal(predictions_df.select("text", "lang_pred"), cases)
    assert predictions_df.filter(
        "NOT score BETWEEN 0 AND 1 OR (lang_pred = 'und') != (score = 0)"
    ).isEmpty()


def test_filters_to_known_languages_without_modifying_rows(spark, profiles):
    rows = [
        (1, "the garden"),
        (1, "the garden"),
        (2, "今日は天気がいいので庭で遊ぶ"),
        (3, None),
    ]
    docs_df = create_corpus_df(spark, rows).withColumns(
        {"score": F.lit("mine"), "odd.name": F.lit(1)}
    )
    filtered_df = keep_known_languages(docs_df, profiles)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "score"), [(1, "mine"), (1, "mine")])


def test_predicts_undetermined_without_training_data(spark):
    docs_df = create_corpus_df(spark, [(1, "some text")])
    assert identify_language(docs_df, fit_profiles(docs_df)).first().lang_pred == "und"


def test_filter_without_training_data_drops_only_texts_with_no_letters(spark):
    docs_df = create_corpus_df(
        spark, enumerate(["some text", "日本語", "12 + ½", "", None])
    )
    assert_rows_equal(
        keep_known_languages(docs_df, fit_profiles(docs_df)).select("doc_id"),
        [(0,), (1,)],
    )


def test_held_out_accuracy(spark, medium_dir):
    languages = dict(read_stored_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = records_of(
        queries.language_predictions(spark, medium_dir).filter("held_out")
    )
    assert (
        np.mean([row["lang_pred"] == languages[row["doc_id"]] for row in rows]) > 0.98
    )
