from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from assayhouse.llm import queries
from assayhouse.llm.repetition import (
    RepetitionRules,
    _longest_repeats,
    check_repetition,
)
from assayhouse.llm.words import TokenizedTexts
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    read_stored_rows,
    split_words,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=4))
def test_suffix_array_finds_longest_repeat_at_each_position(texts):
    def longest_repeat_length(text: str, start: int) -> int:
        substrings = (text[start:end] for end in range(start, len(text) + 1))
        return max(
            len(substring)
            for substring in substrings
            if text.find(substring) != text.rfind(substring)
        )

    actual = _longest_repeats(
        TokenizedTexts.of(pa.array([" ".join(text) for text in texts]))
    )
    assert actual.tolist() == [
        longest_repeat_length(text, start)
        for text in texts
        for start in range(len(text))
    ]


def test_edge_case_and_long_texts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n \na b\n \na b\r\n#* <é>",
        "again " * 150_000,
        f"{generate_text(1, 100_000)} {generate_text(1, 9)}",
        *(generate_text(seed, 20 * seed, vocabulary=2) for seed in range(8)),
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (3, texts[3])]
    result_df = check_repetition(create_corpus_df(spark, rows)).select(
        "doc_id", *BASE_METRIC_COLUMNS
    )
    assert_rows_equal(
        result_df, [(doc_id, *compute_base_metrics(text)) for doc_id, text in rows]
    )


def test_enforces_repeat_fraction_and_longest_repeat_limits(spark):
    def make_text_with_repeat(passage: str, num_filler_words: int) -> str:
        return f"{passage} {generate_text(2, num_filler_words)} {passage}"

    texts = [
        make_text_with_repeat(generate_text(1, 30), 1000),
        make_text_with_repeat(generate_text(1, 31), 1000),
        make_text_with_repeat(" ".join(letter * 40 for letter in "abcdefgh"), 100),
    ]
    rules = RepetitionRules(max_longest_repeat=30)
    result_df = check_repetition(create_corpus_df(spark, enumerate(texts)), rules)
    assert collect_sorted_rows(
        result_df.select("doc_id", "longest_repeat", "base_failed", "kept")
    ) == [
        (0, 30, False, True),
        (1, 31, False, False),
        (2, 8, False, False),
    ]
    assert result_df.filter("doc_id = 2").first().repeat_spans == [(0, 8), (108, 116)]


def test_query_matches_brute_force(spark, medium_dir):
    rows = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    result_df = queries.repetition_verdicts(spark, medium_dir).select(
        "doc_id", *BASE_METRIC_COLUMNS
    )
    assert_rows_equal(
        result_df, [(doc_id, *compute_base_metrics(text)) for doc_id, text in rows]
    )
