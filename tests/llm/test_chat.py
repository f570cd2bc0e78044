"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import json
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from assayhouse.llm import chat
from assayhouse.llm.queries import chat_digests
from assayhouse.llm.tables import CONVERSATIONS, read_table
from tests.compare import assert_rows_equal
from tests.llm.corpora import sha256, read_stored_rows
from tests.rows import create_df

EXPECTED_MESSAGES = [("user", "Q"), ("assistant", "A")]
RECORD_CASES = [
    (
        {"prompt": "Q", "completion": "A", "meta": {"tags": [1]}},
        "prompt_completion",
        EXPECTED_MESSAGES,
    ),
    (
        {"response": "A", "prompt": "Q", "system": None},
        "prompt_response",
        EXPECTED_MESSAGES,
    ),
    (
        {"question": "Q", "answer": 4},
        "question_answer",
        [("user", "Q"), ("assistant", "4")],
    ),
    (
        {"instruction": "Q", "input": "", "output": "A"},
        "instruction_output",
        EXPECTED_MESSAGES,
    ),
    (
        {"system": "S", "instruction": "Q", "context": "C", "response": "A"},
        "instruction_response",
        [("system", "S"), ("user", "Q\n\nC"), ("assistant", "A")],
    ),
    (
        {
            "messages": [
                {"role": "tool", "content": None},
                {"content": "A", "weight": 1},
            ]
        },
        "messages",
        [("tool", ""), ("", "A")],
    ),
    (
        {"messages": [{"author": {"role": "model"}, "content": {"text": "A"}}]},
        "authored_messages",
        [("assistant", "A")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "from_value",
        EXPECTED_MESSAGES,
    ),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "C"}, {"image": 1}, {"text": "Q"}],
                }
            ]
        },
        "message_pieces",
        [("user", "C\n\nQ")],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"type": "text", "text": "Q"}]},
                {"role": "assistant", "content": "A"},
            ]
        },
        "message_pieces",
        EXPECTED_MESSAGES,
    ),
    ({"prompt": "Q"}, None, [(None, None)]),
    ({"prompt": {"nested": "Q"}, "completion": "A"}, None, [(None, None)]),
    (["prompt", "completion"], None, [(None, None)]),
]


def create_records_df(spark, texts: list[str | None]):
    rows = [(conv_id, 0, None, text) for conv_id, text in enumerate(texts)]
    return create_df(spark, CONVERSATIONS, rows).toDF(
        "conv_id", "part", "layout", "record"
    )


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    filled_rows.sort(
        key=lambda row: (str(row[0]), row[1] is None, row[1] or 0, *row[2:])
    )
    expected = []
    for conv_id, group in groupby(filled_rows, lambda row: row[0]):
        turns = [row[2:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return expected


def test_detects_layout_by_fingerprint_and_reports_unknown_records(spark):
    texts = [*(json.dumps(record) for record, _, _ in RECORD_CASES), "{broken", None]
    cases = [*RECORD_CASES, *[RECORD_CASES[-1]] * 2]
    expected = [
        (conv_id, layout, position if layout else None, *turn)
        for conv_id, (_, layout, turns) in enumerate(cases)
        for position, turn in enumerate(turns)
    ]
    assert_rows_equal(
        chat.canonical_turns(create_records_df(spark, texts)).drop("part"), expected
    )


def test_format_chats_applies_template_and_loss_mask(spark):
    texts = [json.dumps({"prompt": "é</s>", "completion": "a\\b"}), "{}"]
    rows = (
        chat.format_chats(create_records_df(spark, texts)).orderBy("conv_id").collect()
    )
    assert rows == [
        (0, 0, "<|user|>\né<\\/s></s>\n<|assistant|>\na\\\\b</s>\n", [(35, 39)], 0),
        (1, 0, "", [], 1),
    ]


@pytest.mark.parametrize(
    "template", [chat.ROLE_TAGS, chat.CHATML], ids=["role_tags", "chatml"]
)
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(0)
    markers = [template.turn_start, template.role_end, template.turn_end]
    fragments = [
        *template.controls,
        *markers,
        *"\\<|>/s[$\n\r\x00é😀",
        "assistant",
        "$0",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["assistant", generate_fuzz_text()]), generate_fuzz_text())
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    texts = [
        json.dumps(
            {"messages": [{"role": role, "content": text} for role, text in turns]}
        )
        for turns in chats
    ]
    formatted = F.col("formatted")
    parsed_df = chat.format_chats(create_records_df(spark, texts), template).select(
        "conv_id",
        chat.parse_turns(formatted, template),
        chat.loss_texts(formatted, F.col("loss_spans"), template),
    )
    assert sorted(parsed_df.collect()) == [
        (conv_id, turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in enumerate(chats)
    ]


def test_edge_case_turns_are_ordered_deterministically(spark):
    rows = [
        (1, 2, "assistant", "b"),
        (1, 2, "assistant", "a"),
        (1, 2, "assistant", "a"),
        (1, None, "user", None),
        (1, 10, None, "who?"),
        (2, 0, None, None),
        (None, 0, "assistant", "long 😀 " * 200_000),
        *(
            (3, turn, ("user", "assistant")[turn % 2], f"line {turn}")
            for turn in range(5000)
        ),
    ]
    turns_df = (
        create_df(spark, CONVERSATIONS, rows)
        .repartition(3)
        .withColumn("record", F.lit(1))
    )
    assert_rows_equal(
        chat_digests(turns_df).drop("formatted_chars"), compute_expected_digests(rows)
    )
    assert chat_digests(turns_df.limit(0)).isEmpty()


def test_long_conversation_splits_at_turn_boundaries_without_losing_turns(spark):
    turns = [(("user", "assistant")[turn % 2], f"é{turn}") for turn in range(600)]
    rows = [(None, turn, *message) for turn, message in enumerate(turns)]
    records_df = chat.turn_records(create_df(spark, CONVERSATIONS, rows).repartition(3))
    formatted = F.col("formatted")
    segments = chat.format_chats(records_df, segment_bytes=1000).select(
        "segment",
        F.octet_length(formatted).alias("size"),
        chat.parse_turns(formatted).alias("turns"),
        chat.loss_texts(formatted, F.col("loss_spans")).alias("loss"),
    )
    segments = sorted(segments.collect())
    assert len(segments) > 10 and all(row.size < 1030 for row in segments)
    assert [turn for row in segments for turn in row.turns] == turns
    assert [text for row in segments for text in row.loss] == [
        text for _, text in turns[1::2]
    ]


def test_stored_conversations_round_trip(spark, medium_dir):
    digests_df = chat_digests(read_table(spark, medium_dir, CONVERSATIONS)).drop(
        "formatted_chars"
    )
    assert_rows_equal(
        digests_df,
        compute_expected_digests(
            read_stored_rows(medium_dir, "conversations", *CONVERSATIONS.names)
        ),
    )


def test_rejects_ambiguous_layouts_and_templates_that_allow_injection(spark):
    with pytest.raises(ValueError, match="same fields"):
        chat.canonical_turns(create_records_df(spark, []), chat.LAYOUTS * 2)
    with pytest.raises(ValueError, match="forge"):
        chat.Template("<|", "\n", "</s>", ("<|", "</s>"))
