"""Tests for the LLM pipeline CLI. The toxic text, email address and secret are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from assayhouse.llm.cli import STEPS, main
from assayhouse.llm.tables import BENCHMARK, LABELS
from tests.compare import records_of
from tests.llm.corpora import create_corpus_df, generate_text
from tests.rows import write_table

SAMPLE_EMAIL = "jane.doe@example.org"


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("assayhouse.llm.cli.build_session", lambda name: spark)


def test_applies_all_steps_and_preserves_extra_columns(spark, tmp_path):
    spam_texts = {
        doc_id: generate_text(doc_id, 50).replace("w", "BUY!!").upper()
        for doc_id in range(50, 70)
    }
    texts = {
        **{doc_id: generate_text(doc_id, 50) for doc_id in range(20)},
        20: None,
        21: f"{generate_text(21, 10)} " * 5,
        22: f"{generate_text(22, 50)} stupid moron",
        23: generate_text(0, 50),
        24: f"{generate_text(24, 50)} {generate_text(1, 25)}",
        25: f"{generate_text(25, 50)} {generate_text(99, 12)}",
        26: f"{generate_text(26, 50)} {SAMPLE_EMAIL}",
        **spam_texts,
    }
    rows = [
        (doc_id, text, "en", "a" if doc_id < 20 else "b")
        for doc_id, text in texts.items()
    ]
    docs_df = create_corpus_df(spark, rows).withColumns(
        dict.fromkeys(["score", "kept_text"], F.lit("theirs"))
    )
    docs_df.write.parquet(f"{tmp_path}/in")
    write_table(tmp_path, BENCHMARK, [(1, generate_text(99, 20))])
    write_table(
        tmp_path,
        LABELS,
        [(n, int(n not in spam_texts), 0) for n in [*range(20), *spam_texts]],
    )
    (tmp_path / "secret").write_text("open sesame\n")
    options = [
        f"--{name}={tmp_path}/{name}.parquet" for name in ("labels", "benchmark")
    ]
    options += [f"--secret-file={tmp_path}/secret", "--weight=b=9"]

    main([f"{tmp_path}/in", f"{tmp_path}/out", *STEPS, *options])

    output_rows = records_of(spark.read.parquet(f"{tmp_path}/out"))
    assert list(output_rows[0]) == [*docs_df.columns, "copy"]
    assert {(row["score"], row["kept_text"]) for row in output_rows} == {
        ("theirs", "theirs")
    }
    assert Counter(row["doc_id"] for row in output_rows if row["source"] == "b") == {
        24: 3,
        26: 3,
    }
    output_texts = {row["doc_id"]: row["text"] for row in output_rows}
    assert output_texts[24] == f"{generate_text(24, 50)} "
    assert (
        len(output_texts[26]) == len(texts[26]) and SAMPLE_EMAIL not in output_texts[26]
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["language", "quality"], "quality needs --labels"),
        (["mix", "--weight=books"], "SOURCE=WEIGHT"),
        (["pseudonymize", "--secret-file=/no/such/file"], "missing or empty"),
        (["decontaminate", "--benchmark=/no/such/table"], "does not exist"),
        (["language"], "exists already"),
    ],
)
def test_rejects_invalid_arguments_before_running_steps(
    tmp_path, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        main([str(tmp_path), str(tmp_path), *arguments])
    assert complaint in capsys.readouterr().err
