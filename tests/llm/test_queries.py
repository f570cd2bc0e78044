"""Tests for behavior shared by all corpus operators and for the pipeline that chains them."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from assayhouse.llm import queries
from assayhouse.llm.pii import pseudonymize
from assayhouse.llm.repetition import check_repetition
from assayhouse.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    LABELS,
    document_key,
    join_by_document_key,
    read_table,
)
from assayhouse.sources.scratch import materialize
from tests.compare import assert_rows_equal, assert_tables_equal, records_of
from tests.llm.corpora import create_corpus_df, generate_text, sha256, read_stored_rows
from tests.rows import write_table

QUERIES = [
    queries.simhash_groups,
    queries.source_mix,
    queries.pseudonymized_texts,
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.language_predictions,
    queries.deduplicated_passages,
    queries.quality_scores,
    queries.repetition_verdicts,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    for spec in (DOCUMENTS, BENCHMARK, LABELS):
        write_table(tmp_path, spec, [])
    assert query(spark, str(tmp_path)).collect() == []


def test_output_overwrites_conflicting_columns_and_preserves_others(spark):
    extra_columns = {
        "N_WORDS": F.lit("theirs"),
        "kept": F.lit("theirs"),
        "a.b`c": F.lit("stays"),
    }
    result_df = check_repetition(
        create_corpus_df(spark, [(1, "two words")]).withColumns(extra_columns)
    )
    assert_rows_equal(
        result_df.select("n_words", "kept", "`a.b``c`"), [(2, False, "stays")]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_join_by_document_key_shuffles_each_side_once(spark, small_dir, capsys):
    docs = read_table(spark, small_dir, DOCUMENTS)
    join_by_document_key(
        docs, materialize(docs.select(document_key().alias("doc")).select("doc.*"))
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_pseudonymization_and_chat_plans_contain_no_python_udfs_or_secrets(
    spark, small_dir, capsys
):
    # Dummy secret for testing only.
    pseudonymize(read_table(spark, small_dir, DOCUMENTS), "open sesame").explain(
        "extended"
    )
    queries.chat_digests(read_table(spark, small_dir, CONVERSATIONS)).explain()
    plans = capsys.readouterr().out
    for forbidden in ("Python", "Arrow", "RDD", "open sesame", sha256("open sesame")):
        assert forbidden not in plans
    assert plans.count("Exchange") == 1


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [
        (queries.toxicity_scores, 4, 2),
        (queries.language_predictions, 4, 2),
        (queries.quality_scores, 5, 0),
    ],
)
def test_no_label_leakage_from_held_out_rows(
    spark, small_dir, tmp_path, query, folds, fold
):
    def is_held_out(row: tuple) -> bool:
        return zlib.crc32(str(row[0]).encode()) % folds == fold

    for spec, prefix_len, fake_values in (
        (DOCUMENTS, 2, ("xx", "elsewhere")),
        (LABELS, 1, (0, 1)),
    ):
        rows = read_stored_rows(small_dir, spec.name, *spec.names)
        write_table(
            tmp_path,
            spec,
            [r[:prefix_len] + fake_values if is_held_out(r) else r for r in rows],
        )
    baseline = query(spark, small_dir).toArrow()
    assert_tables_equal(query(spark, str(tmp_path)), baseline)
    assert all(
        row["held_out"] == is_held_out((row["doc_id"],)) for row in records_of(baseline)
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # Dummy email address for testing only.
    email = "jane.doe@example.org"
    texts = {
        **{i: generate_text(i, 50) for i in range(30)},
        30: None,
        31: "1234 5678",
        32: generate_text(0, 50).upper(),
        33: f"{generate_text(33, 50)} {generate_text(99, 12)}",
        34: f"{generate_text(34, 50)} {email}",
        None: generate_text(35, 50),
    }
    rows = [
        (doc_id, text, "en", "a" if doc_id else None) for doc_id, text in texts.items()
    ]
    write_table(tmp_path, BENCHMARK, [(1, generate_text(99, 20))])
    conflicting_columns = [
        "score",
        "fingerprint",
        "doc",
        "size",
        "copies",
        "kinds",
        "id",
    ]
    docs = create_corpus_df(spark, [*rows, rows[1]]).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("theirs"))
    )

    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    assert stage_dfs[-1].columns == [*docs.columns, "copy"]

    stage_records = list(map(records_of, stage_dfs))
    id_counts = [Counter(row["doc_id"] for row in records) for records in stage_records]
    dropped_ids = [
        set(before - after) for before, after in zip(id_counts[:4], id_counts[1:])
    ]
    assert dropped_ids == [{30, 31}, {1, 32}, {33}, set()]
    assert [
        row["doc_id"] for row in stage_records[4] if row["text"] != texts[row["doc_id"]]
    ] == [34]
    assert not any(email in row["text"] for row in stage_records[4])
    assert id_counts[5][None] == id_counts[5][0] == 3 and len(id_counts[5]) < len(
        id_counts[4]
    )
