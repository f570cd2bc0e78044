"""Tests for the producer-to-Gold workflow, its quality gate, and external sources and sinks."""

from __future__ import annotations

import json
from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest

from assayhouse.operators.gold import hourly_totals, totals_by_type
from assayhouse.operators.schema_checks import SchemaViolationError
from assayhouse.operators.silver import clean
from assayhouse.plans.publish import get_default_feed_path, publish_once
from assayhouse.plans.refresh import refresh, refresh_to_sink
from assayhouse.plans.workflow import run_workflow
from assayhouse.quality.gate import (
    GATE_FAILURES,
    GATE_RESULTS,
    QualityGateError,
    gated_refresh,
)
from assayhouse.quality.verification import verify
from assayhouse.schemas import BRONZE, GOLD_BY_TYPE, GOLD_HOURLY, LAYERS, SILVER
from assayhouse.sources.feeds import read_feed, stream_feed
from assayhouse.sources.inputs import scan_external_bronze
from assayhouse.sources.sinks import Sink
from assayhouse.sources.warehouse import Table
from tests.compare import assert_tables_equal, collect_sorted_rows
from tests.rows import create_bronze_df, make_bronze_row, payload
from tests.stops import INTERRUPT_MESSAGE, run_with_interruptions

ROWS = [
    make_bronze_row("t1", 1.0, "2024-01-01 10:00"),
    make_bronze_row("t2", 2.0, "2024-01-02 10:00", kind="FEE"),
    make_bronze_row("t3", -3.0, "2024-01-02 11:00"),
    make_bronze_row("t4", 4.0, "2024-01-03 10:00"),
]


@pytest.fixture
def workflow(spark, warehouse):
    feed_path = get_default_feed_path(warehouse)
    bronze_df = create_bronze_df(spark, *ROWS)
    produce = partial(publish_once, warehouse, bronze_df, "transaction_id", feed_path)
    return partial(run_workflow, warehouse, stream_feed(spark, feed_path), produce)


def read_transaction_ids(warehouse, spec) -> list[str]:
    return [
        row[0]
        for row in collect_sorted_rows(
            warehouse.table(spec).read().select("transaction_id")
        )
    ]


def test_rerun_after_interruption_in_any_stage_does_not_duplicate_bronze_rows(
    warehouse, workflow
):
    assert (
        run_with_interruptions(lambda: workflow(limits={"amount_positive": 0.25})) >= 6
    )
    assert read_transaction_ids(warehouse, BRONZE) == ["t1", "t2", "t3", "t4"]
    assert read_transaction_ids(warehouse, SILVER) == ["t1", "t2", "t4"]
    verify(warehouse)


def test_failure_between_publishing_and_recording_does_not_duplicate_messages(
    spark, warehouse
):
    def publish_rows(rows: list[tuple]) -> None:
        publish_once(
            warehouse, create_bronze_df(spark, *rows), "transaction_id", feed_path
        )

    feed_path = get_default_feed_path(warehouse)
    with patch.object(
        Table, "append", side_effect=RuntimeError(INTERRUPT_MESSAGE)
    ), pytest.raises(RuntimeError):
        publish_rows(ROWS[:3])
    publish_rows(ROWS)
    assert read_feed(spark, feed_path).count() == len(ROWS)


def test_blocked_run_preserves_last_good_tables_and_records_gate_failures(
    warehouse, workflow
):
    strict_limits = {"amount_positive": 0.0, "id_unique": 0.0}
    workflow(limits=strict_limits, days=(date(2024, 1, 1), date(2024, 1, 2)))
    with pytest.raises(QualityGateError, match="blocked by amount_positive$"):
        workflow(limits=strict_limits)
    assert read_transaction_ids(warehouse, SILVER) == ["t1"]
    assert read_transaction_ids(warehouse, GATE_FAILURES) == ["t2", "t3"]

    run_files = Path(urlparse(warehouse.location).path).glob("_runs/*.json")
    runs_by_status = {
        run["status"]: run
        for run in (json.loads(run_file.read_text()) for run_file in run_files)
    }
    assert (
        runs_by_status["SUCCEEDED"]["stage"],
        runs_by_status["FAILED"]["stage"],
    ) == ("backfill", "check_rules")
    failed_rules_df = warehouse.table(GATE_RESULTS).read().filter("outcome != 'pass'")
    assert collect_sorted_rows(failed_rules_df.select(*GATE_RESULTS.names)) == [
        (runs_by_status["FAILED"]["run_id"], "amount_positive", 4, 1, "block"),
        (runs_by_status["FAILED"]["run_id"], "type_known", 4, 1, "warn"),
    ]


def test_quality_gate_rejects_unknown_rule(spark, warehouse):
    with pytest.raises(ValueError, match="no such rule: typo"):
        gated_refresh(warehouse, create_bronze_df(spark), {"typo": 0.0})


def test_text_sources_are_parsed_strictly(spark, warehouse, tmp_path):
    # These test records are intentionally malformed.
    malformed_records = [
        ("csv", "t1,ACC-1000,40.00,FEE,10:00:00,"),
        ("csv", "t1,ACC-1000,40.00,FEE,2024,"),
        ("csv", "t1,ACC-1000,40.00d,FEE,2024-01-01 10:00:00,"),
        ("csv", ",ACC-1000,4.0E1,FEE,2024-01-01 10:00:00,"),
        ("json", payload(timestamp="10:00:00")),
        ("json", payload(amount="40.00d")),
    ]
    refresh(warehouse, create_bronze_df(spark, ROWS[3]))
    for i, (file_format, line) in enumerate(malformed_records):
        (tmp_path / str(i)).write_text(line)
        with pytest.raises(
            SchemaViolationError, match=r"silver: \w+ is null in 1 rows$"
        ):
            refresh(
                warehouse, scan_external_bronze(spark, f"{tmp_path}/{i}", file_format)
            )
    assert read_transaction_ids(warehouse, SILVER) == ["t4"]


@pytest.mark.parametrize("kind", ["orc", "json", "csv"])
def test_silver_and_gold_round_trip_through_sink(spark, tmp_path, kind):
    sink = Sink(kind, {spec.name: f"{tmp_path}/{spec.name}" for spec in LAYERS})
    edge_case_row = make_bronze_row(
        ' "a",\n b ', 0.1 + 0.2, "10:00:00.000001", kind="", account=" é "
    )
    bronze_df = create_bronze_df(spark, edge_case_row, *ROWS[1:])
    refresh_to_sink(sink, create_bronze_df(spark, *ROWS))
    refresh_to_sink(sink, bronze_df)
    with pytest.raises(SchemaViolationError):
        refresh_to_sink(
            sink, create_bronze_df(spark, make_bronze_row(None, 1.0, "10:00"))
        )

    silver_df = clean(bronze_df)
    assert_tables_equal(sink.read(spark, SILVER), silver_df)
    assert_tables_equal(sink.read(spark, GOLD_HOURLY), hourly_totals(silver_df))
    assert_tables_equal(sink.read(spark, GOLD_BY_TYPE), totals_by_type(silver_df))
