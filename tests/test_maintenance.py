"""Test the write scope and failure recovery of upserts, backfills, file loads and compaction."""

from __future__ import annotations

from datetime import date
from unittest.mock import patch

import pytest

from assayhouse.operators.uploads import parse_uploads
from assayhouse.plans import backfill as backfills
from assayhouse.plans.backfill import BACKFILL_LOG, backfill, process_backfill_requests
from assayhouse.plans.compaction import (
    compact,
    compact_and_profile_bronze,
    files_per_day,
)
from assayhouse.plans.derived import SLIDING_TOTALS
from assayhouse.plans.file_loads import (
    VALID_LOADS,
    UPLOAD_QUARANTINE,
    store_valid_loads,
    load_lines,
)
from assayhouse.plans.merge import merge_into_silver, upsert_silver
from assayhouse.plans.refresh import refresh
from assayhouse.quality.verification import verify
from assayhouse.schemas import BRONZE, GOLD_HOURLY, SILVER
from assayhouse.sources.inputs import BACKFILL_REQUESTS, UPLOAD_ROWS, read_bronze
from assayhouse.sources.warehouse import BUCKETS_SETTING, Warehouse
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    records_of,
    collect_sorted_rows,
)
from tests.rows import parse_timestamp, create_bronze_df, create_df, make_bronze_row
from tests.stops import (
    files_by_day,
    get_table_dir,
    run_with_interruptions,
    stopped_in_mid_commit,
    unreadable,
)

INITIAL_ROWS = [
    make_bronze_row("untouched", 1.0, "2024-01-01 10:00"),
    make_bronze_row("neighbour", 2.0, "2024-01-02 10:00"),
    make_bronze_row("corrected", 8.0, "2024-01-02 11:00"),
    make_bronze_row("moves", 3.0, "2024-01-03 10:00", "TRANSFER"),
    make_bronze_row("stays", 4.0, "2024-01-04 10:00"),
]
INCREMENTAL_ROWS = [
    make_bronze_row("moves", 30.0, "2024-01-02 09:00", "DEPOSIT"),
    make_bronze_row("corrected", 5.0, "2024-01-02 11:00"),
    make_bronze_row("stays", 40.0, "2024-01-05 10:00"),
    make_bronze_row("untouched", -1.0, "2023-12-31 10:00"),
    make_bronze_row("new", 6.0, "2024-01-06 10:00"),
]
AMOUNTS_BEFORE_MERGE = {row[0]: row[2] for row in INITIAL_ROWS}
AMOUNTS_AFTER_MERGE = {
    **AMOUNTS_BEFORE_MERGE,
    "corrected": 5.0,
    "moves": 30.0,
    "new": 6.0,
}


@pytest.fixture
def stale(spark, warehouse) -> Warehouse:
    refresh(warehouse, create_bronze_df(spark, *INITIAL_ROWS))
    return warehouse


def assert_silver_amounts(warehouse: Warehouse, expected: dict[str, float]) -> None:
    actual_df = warehouse.table(SILVER).read().select("transaction_id", "amount")
    assert_rows_equal(actual_df, list(expected.items()))


def test_upsert_reports_actions_and_is_idempotent(spark, stale):
    def run_upsert():
        report_df = upsert_silver(stale, create_bronze_df(spark, *INCREMENTAL_ROWS))
        return collect_sorted_rows(
            report_df.drop("account_id", "transaction_type", "timestamp")
        )

    assert run_upsert() == [
        ("corrected", 5.0, "replace", parse_timestamp("2024-01-02 11:00")),
        ("moves", 30.0, "replace", parse_timestamp("2024-01-03 10:00")),
        ("new", 6.0, "insert", None),
        ("stays", 4.0, "keep", parse_timestamp("2024-01-04 10:00")),
    ]
    assert {row[2] for row in run_upsert()} == {"keep"}
    assert_silver_amounts(stale, AMOUNTS_AFTER_MERGE)


@pytest.mark.parametrize("spec", [SILVER, GOLD_HOURLY], ids=lambda spec: spec.name)
def test_merge_rewrites_only_changed_partitions_and_drops_empty_ones(
    spark, stale, spec
):
    before = files_by_day(stale.table(spec))
    merge_into_silver(stale, create_bronze_df(spark, *INCREMENTAL_ROWS))
    after = files_by_day(stale.table(spec))

    assert {day for day in after if after[day] == before.get(day)} == {
        "2024-01-01",
        "2024-01-04",
    }
    assert set(after) == {"2024-01-01", "2024-01-02", "2024-01-04", "2024-01-06"}
    assert stale.table(spec).days() == set(after)
    assert not list(
        get_table_dir(stale.table(SILVER)).parent.glob("_staging/*/rewrite-*")
    )
    verify(stale)


def test_merge_retry_restores_partition_lost_mid_commit(spark, stale):
    batch_df = create_bronze_df(spark, *INCREMENTAL_ROWS)
    with stopped_in_mid_commit(stale.table(SILVER), "2024-01-02"):
        merge_into_silver(stale, batch_df)

    restarted = Warehouse(spark, stale.namespace)
    run_with_interruptions(lambda: merge_into_silver(restarted, batch_df))
    assert_silver_amounts(restarted, AMOUNTS_AFTER_MERGE)
    verify(restarted)


def test_insert_only_merge_keeps_existing_files_and_appends_exactly_once(spark, stale):
    before = files_by_day(stale.table(SILVER))["2024-01-01"]
    batch_df = create_bronze_df(spark, make_bronze_row("late", 7.0, "2024-01-01 10:30"))
    run_with_interruptions(lambda: merge_into_silver(stale, batch_df))

    assert before < files_by_day(stale.table(SILVER))["2024-01-01"]
    gold_df = stale.table(GOLD_HOURLY).read(["2024-01-01"])
    assert collect_sorted_rows(gold_df) == [
        ("PAYMENT", 2, 8.0, parse_timestamp("10:00"))
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_bucketed_merge_does_not_read_unaffected_buckets(spark, warehouse, settings):
    settings({BUCKETS_SETTING: "4"})
    history = [
        make_bronze_row(f"t{n}", 2.0, f"2024-01-0{1 + n % 2} 1{n % 3}:00")
        for n in range(60)
    ]
    refresh(warehouse, create_bronze_df(spark, *history))
    settings({BUCKETS_SETTING: "9"})
    reopened = Warehouse(spark, f"{warehouse.namespace}_reopened", warehouse.location)
    silver = reopened.table(SILVER)
    batch_df = create_bronze_df(spark, make_bronze_row("t1", 5.0, "09:00"))

    target_bucket = f"id_bucket={batch_df.select(silver.bucket_of_row()).first()[0]}"
    other_files = [
        file
        for file in get_table_dir(silver).glob("*/*/*.parquet")
        if file.parent.name != target_bucket
    ]
    assert len(other_files) == 6
    with unreadable(other_files), stopped_in_mid_commit(
        silver, f"2024-01-02/{target_bucket}"
    ):
        merge_into_silver(reopened, batch_df)
    run_with_interruptions(lambda: merge_into_silver(reopened, batch_df))
    assert_silver_amounts(reopened, {row[0]: 2.0 for row in history} | {"t1": 5.0})
    verify(reopened)

    refresh(reopened, batch_df)
    assert len(silver.partitions()) == silver.read().count() == 1


def test_upsert_and_refresh_keep_derived_tables_in_sync(spark, stale):
    def sum_window_counts() -> int:
        return sum(row[2] for row in collect_sorted_rows(sliding_totals.read()))

    sliding_totals = stale.table(SLIDING_TOTALS)
    upsert_silver(stale, create_bronze_df(spark, *INCREMENTAL_ROWS))
    assert sum_window_counts() == 4 * len(AMOUNTS_AFTER_MERGE)
    verify(stale)
    refresh(stale, create_bronze_df(spark, INITIAL_ROWS[0]))
    assert sum_window_counts() == 4


def test_compaction_raises_after_interrupted_merge(spark, stale):
    with stopped_in_mid_commit(stale.table(SILVER), "2024-01-02"):
        merge_into_silver(stale, create_bronze_df(spark, *INCREMENTAL_ROWS))
    with pytest.raises(RuntimeError, match="run that job again"):
        compact(stale.table(SILVER))


def test_full_refresh_supersedes_interrupted_merge(spark, stale):
    with stopped_in_mid_commit(stale.table(SILVER), "2024-01-02"):
        merge_into_silver(stale, create_bronze_df(spark, *INCREMENTAL_ROWS))
    refresh(stale, create_bronze_df(spark, INITIAL_ROWS[0]))
    merge_into_silver(stale, create_bronze_df(spark))
    assert_silver_amounts(stale, {"untouched": 1.0})


def test_backfill_does_not_restore_superseded_duplicate(spark, stale):
    before = files_by_day(stale.table(SILVER))
    backfill(
        stale,
        create_bronze_df(spark, *INITIAL_ROWS, *INCREMENTAL_ROWS),
        date(2024, 1, 5),
        date(2024, 1, 6),
    )
    assert files_by_day(stale.table(SILVER)) == before


def test_backfill_updates_row_moved_out_of_range_despite_interruptions(spark, stale):
    bronze_df = create_bronze_df(spark, *INITIAL_ROWS, *INCREMENTAL_ROWS)
    assert (
        run_with_interruptions(
            lambda: backfill(stale, bronze_df, date(2024, 1, 3), date(2024, 1, 4))
        )
        == 3
    )
    assert_silver_amounts(stale, {**AMOUNTS_BEFORE_MERGE, "moves": 30.0})
    verify(stale)


def test_backfill_replaces_row_no_longer_in_bronze(spark, stale):
    corrected_df = create_bronze_df(
        spark, make_bronze_row("stays", 9.0, "2024-01-04 23:00")
    )
    backfill(stale, corrected_df, date(2024, 1, 4), date(2024, 1, 5))
    assert_silver_amounts(stale, {**AMOUNTS_BEFORE_MERGE, "stays": 9.0})


def test_backfill_repairs_gold_when_silver_is_unchanged(spark, stale):
    incorrect_df = create_df(
        spark, GOLD_HOURLY, [("PAYMENT", 9, 9.0, parse_timestamp("10:00"))]
    )
    stale.table(GOLD_HOURLY).replace_days(incorrect_df, ["2024-01-01"])
    backfill(
        stale,
        create_bronze_df(spark, *INITIAL_ROWS),
        date(2024, 1, 1),
        date(2024, 1, 2),
    )
    verify(stale)


def test_backfill_rejects_empty_date_range(spark, warehouse):
    with pytest.raises(ValueError, match="no day"):
        backfill(warehouse, create_bronze_df(spark), date(2024, 1, 2), date(2024, 1, 2))


def test_backfill_queue_logs_each_request_once_and_resumes_after_interruptions(
    spark, stale
):
    ranges = [(2, 3), (7, 6), (6, 7), (None, 7), (2, 7)]
    rows = [
        (request_id, start and date(2024, 1, start), date(2024, 1, end), None)
        for request_id, (start, end) in enumerate(ranges)
    ]
    bronze_df = create_bronze_df(spark, *INITIAL_ROWS, *INCREMENTAL_ROWS)
    requests_df = create_df(spark, BACKFILL_REQUESTS, rows)
    run_with_interruptions(
        lambda: process_backfill_requests(
            stale, bronze_df, requests_df, requests_per_pass=2
        )
    )

    with patch.object(backfills, "merge") as mock_merge:
        process_backfill_requests(stale, bronze_df, requests_df)
    mock_merge.assert_not_called()
    log_rows = collect_sorted_rows(
        stale.table(BACKFILL_LOG).read().select("request_id", "status")
    )
    assert log_rows == list(enumerate(["done", "refused", "done", "refused", "done"]))
    assert_silver_amounts(stale, AMOUNTS_AFTER_MERGE)
    verify(stale)


def create_uploads_df(spark, *lines):
    """Create uploads from (load_id, amount string) pairs; amounts may be intentionally invalid."""
    rows = [
        (
            row_id,
            load_id,
            parse_timestamp("12:00"),
            f"t{row_id}",
            "",
            amount,
            "FEE",
            "2024-01-01T10:00:00",
        )
        for row_id, (load_id, amount) in enumerate(lines)
    ]
    return create_df(spark, UPLOAD_ROWS, rows)


def test_one_invalid_line_rejects_entire_file(spark, warehouse):
    report_df = store_valid_loads(
        warehouse, create_uploads_df(spark, (1, " -5 "), (2, "5"), (2, "5,00"))
    )
    assert collect_sorted_rows(report_df.select("load_id", "conforms")) == [
        (1, True),
        (2, False),
    ]
    stored_df = warehouse.table(VALID_LOADS).scan()
    assert collect_sorted_rows(stored_df) == [
        ("t0", "", -5.0, "FEE", parse_timestamp("10:00"))
    ]


def test_each_line_is_loaded_or_quarantined_once(spark, warehouse):
    lines = [(1, "5"), (1, "n/a"), (2, "6"), (2, None), (1, "7")]
    for batch in (lines[:2], lines):
        parsed_df = parse_uploads(create_uploads_df(spark, *batch))
        assert (
            run_with_interruptions(lambda df=parsed_df: load_lines(warehouse, df)) == 2
        )

    loaded_df = warehouse.table(BRONZE).read().select("row_id", "amount")
    assert collect_sorted_rows(loaded_df) == [(0, 5.0), (2, 6.0), (4, 7.0)]
    quarantined_df = (
        warehouse.table(UPLOAD_QUARANTINE).read().select("row_id", "amount", "reason")
    )
    assert collect_sorted_rows(quarantined_df) == [
        (1, "n/a", "mistyped_amount"),
        (3, None, "missing_value"),
    ]


@pytest.fixture
def fragmented(spark, warehouse, awkward_dir):
    bronze = warehouse.table(BRONZE)
    for _ in range(4):
        bronze.append(read_bronze(spark, awkward_dir))
    return bronze


def test_compaction_reduces_file_count_and_preserves_rows(warehouse, fragmented):
    snapshot = fragmented.read().toArrow()
    profile = records_of(
        compact_and_profile_bronze(warehouse, before=date(2024, 3, 16))
    )

    assert_tables_equal(fragmented.read(), snapshot)
    assert sum(stats["total_rows"] for stats in profile) == snapshot.num_rows
    for stats in profile:
        partition_rows = [
            row
            for row in records_of(snapshot)
            if row["landed_at"].date() == stats["landed_date"]
        ]
        assert stats == {
            "landed_date": stats["landed_date"],
            "total_rows": len(partition_rows),
            "distinct_ids": len({row["transaction_id"] for row in partition_rows}),
            "data_bytes": sum(
                len((row["data"] or "").encode()) for row in partition_rows
            ),
            "first_timestamp": min(row["timestamp"] for row in partition_rows),
            "last_timestamp": max(row["timestamp"] for row in partition_rows),
            "files_before": 4,
            "files_after": 1 if stats["landed_date"] < date(2024, 3, 16) else 4,
        }


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(fragmented):
    snapshot = fragmented.read().toArrow()
    with stopped_in_mid_commit(fragmented, "2024-03-14"):
        compact(fragmented)
    run_with_interruptions(lambda: compact(fragmented))
    assert_tables_equal(fragmented.read(), snapshot)

    compacted_files = files_by_day(fragmented)
    compact(fragmented)
    assert files_by_day(fragmented) == compacted_files


def test_compaction_skips_partitions_at_target_file_size(fragmented):
    largest_partition = max(
        records_of(files_per_day(fragmented)), key=lambda stats: stats["bytes"]
    )
    before = files_by_day(fragmented)
    compact(fragmented, file_bytes=largest_partition["bytes"] // 4)
    after = files_by_day(fragmented)
    assert after != before
    assert after[str(largest_partition["day"])] == before[str(largest_partition["day"])]
