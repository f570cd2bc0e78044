"""Tests that streaming results match batch results across micro-batch splits and restarts."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from functools import partial
from operator import itemgetter
from unittest.mock import patch

import pytest

from assayhouse.crosscheck import crosscheck_sql
from assayhouse.functions.times import DAY
from assayhouse.plans.compaction import compact
from assayhouse.plans.evolution import promote_field
from assayhouse.plans.file_loads import UPLOAD_QUARANTINE
from assayhouse.plans.quarantine import MESSAGE_QUARANTINE
from assayhouse.plans.refresh import read_gold, refresh_silver
from assayhouse.quality.verification import verify
from assayhouse.schemas import BRONZE, GOLD_HOURLY, SILVER
from assayhouse.sources import feeds
from assayhouse.sources.files import DurableStateFile
from assayhouse.sources.inputs import (
    BRONZE_TRANSACTIONS,
    LEDGER_CHANGES,
    LOAD_EVENTS,
    TOPIC_MESSAGES,
    UPLOAD_ROWS,
    read_input,
    stream_input,
)
from assayhouse.sources.warehouse import Warehouse
from assayhouse.streaming import incremental, ledger, live_tables
from assayhouse.streaming.closed_hours import (
    CLOSED_HOURS,
    LATE_MESSAGES,
    publish_closed_hours,
)
from assayhouse.streaming.dedup_horizon import FORWARDED, forward_without_repeats
from assayhouse.streaming.in_order import run_in_order
from assayhouse.streaming.ingest import ingest
from assayhouse.streaming.reject_rate import REJECT_RATES, watch_reject_rate
from assayhouse.streaming.runner import MicroBatch, run_stream
from assayhouse.streaming.unpublished import SIGHTINGS, UNPUBLISHED, watch_publishes
from assayhouse.streaming.watermark import (
    DROPPED_MESSAGES,
    WATERMARKED_HOURS,
    report_batches,
    total_under_watermark,
)
from tests.awkward import get_edge_case_rows
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.rows import (
    parse_timestamp,
    create_bronze_df,
    make_bronze_row,
    payload,
    write_table,
)
from tests.stops import (
    INTERRUPT_MESSAGE,
    files_by_day,
    get_table_dir,
    run_with_interruptions,
    stopped_in_mid_commit,
    unreadable,
)

PUBLISH_ORDER_KEY = itemgetter(1, 0)


def split_into_two_batches(spec, sort_key=None) -> list[list[tuple]]:
    """Split the edge-case rows in half. If unsorted, both batches have duplicates and old rows."""
    rows = (
        sorted(get_edge_case_rows(spec), key=sort_key)
        if sort_key
        else get_edge_case_rows(spec)
    )
    return [rows[: len(rows) // 2], rows[len(rows) // 2 :]]


def make_message_row(
    message_id: int, publish_time: str, transaction_id: str, event_time: str
) -> tuple:
    payload_json = payload(
        transaction_id=transaction_id,
        amount=1,
        timestamp=parse_timestamp(event_time).isoformat(),
    )
    return message_id, parse_timestamp(publish_time), payload_json


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Write each input batch and run a job on it, by default interrupting at each table write."""

    def run_batches(job, spec, batches, interrupt=True) -> None:
        def run_job():
            job(
                Warehouse(spark, warehouse.namespace),
                stream_input(spark, str(tmp_path), spec),
            )

        for batch in batches:
            write_table(tmp_path, spec, batch)
            if interrupt:
                assert run_with_interruptions(run_job) > 0
            else:
                run_job()

    return run_batches


@pytest.fixture
def expected(awkward_dir):
    return lambda name: run_sql(crosscheck_sql(name), awkward_dir)


def declared(warehouse, spec):
    return warehouse.table(spec).read().select(*spec.names)


def carried(warehouse, stream_name: str, batch_id: int):
    return warehouse.spark.read.parquet(
        f"{warehouse.location}/_streams/{stream_name}/carried/{batch_id % 2}/rows"
    )


def test_ingest_loads_or_quarantines_each_delivery_exactly_once(
    warehouse, feed, expected
):
    feed(ingest, TOPIC_MESSAGES, split_into_two_batches(TOPIC_MESSAGES))
    bronze_df = warehouse.table(BRONZE).read()
    assert_tables_equal(
        bronze_df.select("message_id", *BRONZE.names), expected("bronze_from_messages")
    )
    quarantine_df = warehouse.table(MESSAGE_QUARANTINE).read()
    assert bronze_df.count() + quarantine_df.count() == len(
        get_edge_case_rows(TOPIC_MESSAGES)
    )


def test_backlog_is_processed_in_bounded_batches(
    spark, warehouse, awkward_dir, monkeypatch
):
    monkeypatch.setattr(feeds, "_BATCH_BYTES", 1)
    ingest(warehouse, stream_input(spark, awkward_dir, TOPIC_MESSAGES))
    batch_keys_df = warehouse.table(BRONZE).read().select("batch_key").distinct()
    assert collect_sorted_rows(batch_keys_df) == [("ingest-0",), ("ingest-1",)]


def test_ingest_reads_new_file_with_old_modification_time(spark, warehouse, tmp_path):
    for name, mtime in (("new", time.time()), ("old", 1_000_000_000)):
        (tmp_path / name).write_text(payload(transaction_id=name))
        os.utime(tmp_path / name, (mtime, mtime))
        ingest(warehouse, feeds.stream_feed(spark, str(tmp_path)))
    assert collect_sorted_rows(
        warehouse.table(BRONZE).read().select("transaction_id")
    ) == [("new",), ("old",)]


def test_replay_delivers_all_rows_in_order(spark, warehouse, small_dir):
    topic_df = read_input(spark, small_dir, TOPIC_MESSAGES).select(
        "publish_time", "message_id"
    )
    batches = []
    for stream in feeds.replay(topic_df.repartition(3), "publish_time", increments=3):
        run_stream(
            warehouse,
            "replay",
            stream,
            lambda batch: batches.append(collect_sorted_rows(batch.rows)),
        )
    assert len(batches) == 3
    assert [row for batch in batches for row in batch] == collect_sorted_rows(topic_df)


def test_retry_completes_partial_append_without_reading_older_partitions(
    spark, warehouse
):
    bronze = warehouse.table(BRONZE)
    row = make_bronze_row("t1", 1.0, "10:00")
    bronze.append(create_bronze_df(spark, row))
    with unreadable(get_table_dir(bronze).glob("*/*.parquet")):
        for num_copies in (1, 3):
            batch_df = create_bronze_df(spark, *[row] * num_copies)
            MicroBatch.start(warehouse, "ingest", 0, batch_df).append_once(
                bronze, batch_df
            )
    assert bronze.read().filter("batch_key = 'ingest-0'").count() == 3


def test_incremental_load_matches_full_refresh_and_duplicates_write_nothing(
    warehouse, feed, expected
):
    batches = split_into_two_batches(BRONZE_TRANSACTIONS)
    feed(incremental.follow_bronze, BRONZE_TRANSACTIONS, batches)
    assert_tables_equal(declared(warehouse, SILVER), expected("silver"))
    assert_tables_equal(read_gold(warehouse), expected("gold_tables"))

    tables = [warehouse.table(SILVER), warehouse.table(GOLD_HOURLY)]
    files_before = list(map(files_by_day, tables))
    feed(
        incremental.follow_bronze,
        BRONZE_TRANSACTIONS,
        [batches[0], []],
        interrupt=False,
    )
    assert list(map(files_by_day, tables)) == files_before


def test_bronze_stream_counts_rows_once_across_compaction(spark, warehouse):
    bronze = warehouse.table(BRONZE)
    for i in range(2):
        bronze.append(create_bronze_df(spark, make_bronze_row(f"t{i}", 1.0, "10:00")))
        compact(bronze)
        incremental.follow_bronze(warehouse, bronze.stream())
    assert collect_sorted_rows(declared(warehouse, GOLD_HOURLY)) == [
        ("PAYMENT", 2, 2.0, parse_timestamp("10:00"))
    ]


def test_released_loads_are_processed_exactly_once(
    warehouse, feed, expected, awkward_dir
):
    def process_events(restarted_warehouse, event_stream):
        incremental.process_load_events(restarted_warehouse, event_stream, awkward_dir)

    batches = split_into_two_batches(LOAD_EVENTS)
    feed(process_events, LOAD_EVENTS, batches)
    assert_tables_equal(
        declared(warehouse, GOLD_HOURLY), expected("hourly_totals_of_released_loads")
    )
    verify(warehouse)

    released_loads = {
        row[1]
        for row in get_edge_case_rows(LOAD_EVENTS)
        if row[2:4] == ("bronze", "DONE")
    }
    loaded_df, quarantine_df = (
        warehouse.table(spec).read() for spec in (BRONZE, UPLOAD_QUARANTINE)
    )
    assert_rows_equal(
        loaded_df.select("row_id").union(quarantine_df.select("row_id")),
        [
            row[:1]
            for row in get_edge_case_rows(UPLOAD_ROWS)
            if row[1] in released_loads
        ],
    )

    files_before = files_by_day(warehouse.table(GOLD_HOURLY))
    feed(process_events, LOAD_EVENTS, batches[:1], interrupt=False)
    assert files_by_day(warehouse.table(GOLD_HOURLY)) == files_before


def test_sliding_totals_match_batch_result(warehouse, feed, expected):
    feed(
        live_tables.keep_sliding_totals_current,
        TOPIC_MESSAGES,
        split_into_two_batches(TOPIC_MESSAGES),
    )
    assert_tables_equal(
        declared(warehouse, live_tables.SLIDING_TOTALS), expected("sliding_totals")
    )


def test_superseded_row_is_retracted_from_windows_across_midnight(warehouse, feed):
    batches = [
        [make_message_row(1, "12:00", "t1", "2024-01-05 00:10")],
        [make_message_row(2, "12:00", "t1", "10:00")],
    ]
    feed(
        live_tables.keep_sliding_totals_current,
        TOPIC_MESSAGES,
        batches,
        interrupt=False,
    )
    window_starts = collect_sorted_rows(
        warehouse.table(live_tables.SLIDING_TOTALS).read().select("window_start")
    )
    assert window_starts == [
        (parse_timestamp(start),) for start in ("09:15", "09:30", "09:45", "10:00")
    ]


def test_ledger_replica_and_totals_match_batch_result(warehouse, feed, expected):
    feed(
        ledger.keep_ledger_totals_current,
        LEDGER_CHANGES,
        split_into_two_batches(LEDGER_CHANGES),
    )
    assert_tables_equal(
        ledger.live_transactions(warehouse), expected("live_ledger_transactions")
    )
    assert_tables_equal(
        declared(warehouse, ledger.LEDGER_HOURLY), expected("ledger_hourly_totals")
    )


def test_out_of_order_update_does_not_restore_deleted_row(warehouse, feed):
    values = ("ACC-1000", Decimal("5.00"), "FEE", parse_timestamp("2023-05-05 10:00"))
    batches = [
        [(1, "I", parse_timestamp("10:00"), "t1", *values)],
        [(3, "D", parse_timestamp("09:00"), "t1", None, None, None, None)],
        [(2, "U", parse_timestamp("11:00"), "t1", *values)],
    ]
    feed(ledger.keep_ledger_totals_current, LEDGER_CHANGES, batches, interrupt=False)
    assert ledger.live_transactions(warehouse).isEmpty()
    assert warehouse.table(ledger.LEDGER_HOURLY).read().isEmpty()


def test_reject_rates_count_each_message_once(warehouse, feed, expected):
    feed(watch_reject_rate, TOPIC_MESSAGES, split_into_two_batches(TOPIC_MESSAGES))
    assert_tables_equal(declared(warehouse, REJECT_RATES), expected("reject_rates"))


def test_each_closed_hour_is_published_once(warehouse, feed, expected):
    feed(
        publish_closed_hours,
        TOPIC_MESSAGES,
        split_into_two_batches(TOPIC_MESSAGES, PUBLISH_ORDER_KEY),
    )
    assert_tables_equal(declared(warehouse, CLOSED_HOURS), expected("closed_hours"))


def test_closed_hour_evicts_state_and_rejects_late_messages(warehouse, feed):
    batches = [
        [
            make_message_row(1, "10:05", "a", "10:05"),
            make_message_row(2, "11:59:59.999999", "b", "10:50"),
        ],
        [
            make_message_row(3, "11:59", "open", "11:30"),
            (4, parse_timestamp("12:00"), "a reject also moves the clock"),
        ],
        [
            make_message_row(5, "12:00", "late", "10:20"),
            make_message_row(6, "10:30", "held up on the way", "10:30"),
        ],
    ]
    feed(publish_closed_hours, TOPIC_MESSAGES, batches, interrupt=False)
    assert collect_sorted_rows(declared(warehouse, CLOSED_HOURS)) == [
        ("PAYMENT", 2, 2.0, parse_timestamp("10:00"))
    ]
    assert collect_sorted_rows(
        declared(warehouse, LATE_MESSAGES).select("message_id")
    ) == [(5,), (6,)]
    assert collect_sorted_rows(
        carried(warehouse, "closed_hours", 2).select("transaction_id")
    ) == [("open",)]


def test_forwarding_is_independent_of_batching_and_interruptions(
    warehouse, feed, expected
):
    feed(
        forward_without_repeats,
        TOPIC_MESSAGES,
        split_into_two_batches(TOPIC_MESSAGES, PUBLISH_ORDER_KEY),
    )
    assert_tables_equal(declared(warehouse, FORWARDED), expected("forwarded_messages"))


def test_dropped_duplicate_resets_dedup_ttl_and_idle_id_expires(warehouse, feed):
    batches = [
        [
            make_message_row(1, "10:00", "a", "09:00"),
            make_message_row(2, "10:00", "b", "09:00"),
        ],
        [
            make_message_row(1, "10:00", "a", "09:00"),
            make_message_row(3, "11:00", "a", "09:00"),
        ],
        [make_message_row(4, "12:00", "a", "09:00")],
    ]
    feed(forward_without_repeats, TOPIC_MESSAGES, batches, interrupt=False)
    assert collect_sorted_rows(
        carried(warehouse, "dedup_horizon", 2).select("transaction_id")
    ) == [("a",)]

    feed(
        forward_without_repeats,
        TOPIC_MESSAGES,
        [[make_message_row(5, "13:00:00.000001", "a", "09:00")]],
    )
    assert collect_sorted_rows(declared(warehouse, FORWARDED).select("message_id")) == [
        (1,),
        (2,),
        (5,),
    ]


@pytest.mark.parametrize("ledger_runs", ["ahead", "behind"])
def test_unpublished_inserts_alert_once(
    spark, warehouse, tmp_path, expected, ledger_runs
):
    change_batches = [
        (LEDGER_CHANGES, batch) for batch in split_into_two_batches(LEDGER_CHANGES)
    ]
    message_batches = [
        (TOPIC_MESSAGES, batch)
        for batch in split_into_two_batches(TOPIC_MESSAGES, PUBLISH_ORDER_KEY)
    ]
    input_dir = str(tmp_path)
    streams = [
        stream_input(spark, input_dir, spec)
        for spec in (LEDGER_CHANGES, TOPIC_MESSAGES)
    ]
    for spec, batch in (
        change_batches + message_batches
        if ledger_runs == "ahead"
        else message_batches + change_batches
    ):
        write_table(tmp_path, spec, batch)
        run_with_interruptions(lambda: watch_publishes(warehouse, *streams))
    assert_tables_equal(
        declared(warehouse, UNPUBLISHED), expected("unpublished_commits")
    )


def test_watermark_drops_and_reports_late_and_future_rows(warehouse, feed):
    batches = [
        [
            make_message_row(1, "10:05", "a", "10:05"),
            make_message_row(2, "10:50", "b", "10:50"),
        ],
        [
            make_message_row(3, "11:00", "a", "10:05"),
            make_message_row(4, "13:30", "c", "13:30"),
        ],
        [
            make_message_row(7, "13:39", "b", "10:50"),
            *[make_message_row(5, "14:00", "late", "10:20")] * 2,
            make_message_row(6, "14:00", "ahead", "2030-01-01 00:00"),
        ],
    ]
    feed(total_under_watermark, TOPIC_MESSAGES, batches, interrupt=False)

    assert collect_sorted_rows(declared(warehouse, WATERMARKED_HOURS)) == [
        ("PAYMENT", 2, 2.0, parse_timestamp("10:00"))
    ]
    dropped_df = declared(warehouse, DROPPED_MESSAGES).select("message_id", "reason")
    assert collect_sorted_rows(dropped_df) == [(5, "late"), (5, "late"), (6, "future")]
    assert collect_sorted_rows(report_batches(warehouse)) == [
        (parse_timestamp("10:00"), None, 1, 1, 0, 0),
        (parse_timestamp("10:50"), parse_timestamp("09:05"), 1, 1, 0, 0),
        (parse_timestamp("11:00"), parse_timestamp("09:50"), 1, 1, 0, 0),
        (parse_timestamp("13:30"), parse_timestamp("09:50"), 2, 2, 0, 0),
        (parse_timestamp("14:00"), parse_timestamp("12:30"), 3, 3, 1, 2),
    ]


def test_watermarked_hour_is_published_once_despite_interruptions(warehouse, feed):
    rows = [
        make_message_row(1, "10:05", "a", "10:05"),
        make_message_row(2, "13:30", "b", "13:30"),
        (3, parse_timestamp("13:40"), None),
    ]
    feed(total_under_watermark, TOPIC_MESSAGES, [rows])
    assert collect_sorted_rows(declared(warehouse, WATERMARKED_HOURS)) == [
        ("PAYMENT", 1, 1.0, parse_timestamp("10:00"))
    ]
    assert (
        collect_sorted_rows(report_batches(warehouse).select("input_rows"))
        == [(1,)] * 3
    )


@pytest.mark.parametrize(
    ("job", "result", "statement"),
    [
        (publish_closed_hours, partial(declared, spec=CLOSED_HOURS), "closed_hours"),
        (
            forward_without_repeats,
            partial(declared, spec=FORWARDED),
            "forwarded_messages",
        ),
        (watch_publishes, partial(declared, spec=UNPUBLISHED), "unpublished_commits"),
        (total_under_watermark, report_batches, "watermark_batches"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_order_sensitive_jobs_handle_unordered_backlog_in_small_batches(
    spark, warehouse, small_dir, tmp_path, monkeypatch, job, result, statement
):
    monkeypatch.setattr(feeds, "_BATCH_BYTES", 1)
    topic_df = read_input(spark, small_dir, TOPIC_MESSAGES).repartition(3)
    topic_df.write.parquet(f"{tmp_path}/{TOPIC_MESSAGES.name}.parquet")
    change_streams = (
        [stream_input(spark, small_dir, LEDGER_CHANGES)]
        if job is watch_publishes
        else []
    )
    job(warehouse, *change_streams, stream_input(spark, str(tmp_path), TOPIC_MESSAGES))
    assert_tables_equal(
        result(warehouse), run_sql(crosscheck_sql(statement), small_dir)
    )


def test_interrupted_spooling_does_not_emit_rows_early(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "_BATCH_BYTES", 1)
    for i in (3, 2, 1):
        write_table(
            tmp_path, TOPIC_MESSAGES, [(i, parse_timestamp(f"2024-0{i}-01"), None)]
        )
    message_stream = stream_input(spark, str(tmp_path), TOPIC_MESSAGES)
    processed_batches = []
    original_write = DurableStateFile.write

    def write_then_fail(state_file, value):
        original_write(state_file, value)
        raise RuntimeError(INTERRUPT_MESSAGE)

    def record_batch(batch):
        processed_batches.append(collect_sorted_rows(batch.rows.select("message_id")))

    run_job = partial(
        run_in_order, warehouse, "ordered", message_stream, "publish_time", record_batch
    )
    with patch.object(DurableStateFile, "write", write_then_fail), pytest.raises(
        Exception, match=INTERRUPT_MESSAGE
    ):
        run_job()
    with patch(
        "time.sleep", side_effect=RuntimeError(INTERRUPT_MESSAGE)
    ), pytest.raises(Exception, match=INTERRUPT_MESSAGE):
        run_job(every="1 minute")
    assert processed_batches == [[(1,)], [(2,)], [(3,)]]


def test_publish_records_expire_only_after_ledger_advances_past_them(
    spark, warehouse, tmp_path
):
    def make_insert_row(change_id: int, commit_time: str, transaction_id: str) -> tuple:
        return (
            change_id,
            "I",
            parse_timestamp(commit_time),
            transaction_id,
            None,
            None,
            None,
            None,
        )

    streams = [
        stream_input(spark, str(tmp_path), spec)
        for spec in (LEDGER_CHANGES, TOPIC_MESSAGES)
    ]
    messages = [
        make_message_row(1, "10:00", "a", "10:00"),
        make_message_row(2, "2024-06-01 10:00", "b", "10:00"),
    ]
    write_table(tmp_path, TOPIC_MESSAGES, messages)
    watch_publishes(warehouse, *streams, ledger_disorder=DAY)
    assert warehouse.table(SIGHTINGS).days() == {"2024-01-01", "2024-06-01"}

    write_table(
        tmp_path,
        LEDGER_CHANGES,
        [make_insert_row(1, "10:05", "a"), make_insert_row(2, "2024-06-01", "c")],
    )
    watch_publishes(warehouse, *streams, ledger_disorder=DAY)
    assert warehouse.table(SIGHTINGS).days() == {"2024-06-01"}
    assert collect_sorted_rows(
        declared(warehouse, UNPUBLISHED).select("change_id")
    ) == [(2,)]


def test_cutover_seeds_once_and_deduplicates_overlap(spark, warehouse, feed):
    history_df = create_bronze_df(
        spark,
        make_bronze_row("old", 5.0, "09:00"),
        make_bronze_row("both", 1.0, "10:00"),
    )
    first_batch = [make_message_row(1, "12:00", "both", "10:00")]
    second_batch = [make_message_row(2, "12:00", "new", "10:30")]

    def make_cutover_job(read_bronze):
        return lambda restarted_warehouse, stream: live_tables.cut_over(
            restarted_warehouse, read_bronze, stream
        )

    feed(make_cutover_job(lambda: history_df), TOPIC_MESSAGES, [first_batch])
    feed(
        make_cutover_job(lambda: pytest.fail("seeded again")),
        TOPIC_MESSAGES,
        [second_batch],
        False,
    )
    assert collect_sorted_rows(declared(warehouse, GOLD_HOURLY)) == [
        ("PAYMENT", 1, 5.0, parse_timestamp("09:00")),
        ("PAYMENT", 2, 2.0, parse_timestamp("10:00")),
    ]


def test_promoted_field_is_backfilled_and_populated_for_new_rows(
    spark, warehouse, feed
):
    channel_values = ["web", "", 7, None, ...]
    initial_rows = [
        (i, parse_timestamp("10:00"), payload(channel=value))
        for i, value in enumerate(channel_values)
    ]
    escaped_payload = payload(channel="app", Channel="other").replace(
        "channel", "\\u0063hannel"
    )
    feed(
        ingest,
        TOPIC_MESSAGES,
        [
            [
                *initial_rows,
                initial_rows[0],
                (5, parse_timestamp("10:00"), escaped_payload),
            ]
        ],
        False,
    )

    (day,) = warehouse.table(BRONZE).days()
    with stopped_in_mid_commit(warehouse.table(BRONZE), day):
        promote_field(warehouse, "channel")
    promote_field(Warehouse(spark, warehouse.namespace), "channel")
    feed(
        ingest,
        TOPIC_MESSAGES,
        [[(6, parse_timestamp("11:00"), payload(channel="atm"))]],
        False,
    )

    reopened = Warehouse(spark, f"{warehouse.namespace}_reopened", warehouse.location)
    bronze = reopened.table(BRONZE)
    files_before = files_by_day(bronze)
    promote_field(reopened, "channel")
    assert files_by_day(bronze) == files_before
    expected_rows = [
        (0, "web"),
        *enumerate(["web", "", None, None, None, "app", "atm"]),
    ]
    assert_rows_equal(bronze.read().select("message_id", "channel"), expected_rows)
    assert refresh_silver(reopened, bronze.read()).columns == SILVER.names
    with pytest.raises(ValueError, match="cannot be a new column"):
        promote_field(reopened, "Amount")


def test_job_with_trigger_interval_runs_until_stopped(spark, warehouse, tmp_path):
    bronze = warehouse.table(BRONZE)
    message_stream = stream_input(spark, str(tmp_path), TOPIC_MESSAGES)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(ingest, warehouse, message_stream, "200 milliseconds")
        try:
            for i in (1, 2):
                write_table(
                    tmp_path,
                    TOPIC_MESSAGES,
                    [make_message_row(i, "10:00", "t1", "10:00")],
                )
                deadline = time.monotonic() + 120
                while bronze.read().count() < i:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        future.result()
