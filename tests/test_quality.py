"""Test data quality rules and monitors on small datasets that can be verified by hand."""

from __future__ import annotations

import math
from datetime import timedelta
from decimal import Decimal

from assayhouse.quality.arrivals import landing_gaps, volume_drops
from assayhouse.quality.cleaning_audit import conflicts, restatements
from assayhouse.quality.expectations import FAILED_ROWS, check_sources
from assayhouse.quality.reconciliation import ledger_differences
from assayhouse.sources.inputs import LEDGER_CHANGES, UPLOAD_ROWS
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.rows import parse_timestamp, create_bronze_df, create_df, make_bronze_row


def test_failed_rows_are_stored_with_violated_rules(spark, warehouse):
    duplicate_row = make_bronze_row("twice", 5.0, "10:00")
    bronze_df = create_bronze_df(
        spark,
        make_bronze_row("sound", 5.0, "10:00"),
        duplicate_row,
        duplicate_row,
        make_bronze_row("", math.nan, "10:00", "fee"),
    )
    upload_rows = [
        (1, 1, parse_timestamp("12:00"), "sound", "", " +5.00 ", "PAYMENT", None),
        (2, 1, parse_timestamp("12:00"), None, None, "1e3", "PAYMENT", None),
    ]
    check_sources(warehouse, bronze_df, create_df(spark, UPLOAD_ROWS, upload_rows))
    assert_rows_equal(
        warehouse.table(FAILED_ROWS)
        .read()
        .select("source_name", "amount", "broken_rules"),
        [
            ("bronze", "5.0", ["id_unique"]),
            ("bronze", "5.0", ["id_unique"]),
            ("bronze", "NaN", ["amount_positive", "type_known"]),
            (
                "upload",
                "1e3",
                ["id_not_null", "id_unique", "account_not_null", "amount_positive"],
            ),
        ],
    )


def test_volume_drop_alerts_on_empty_hour_but_not_at_half_baseline(spark):
    counts = [4] * 168 + [2, 1, 0, 4]
    rows = [
        make_bronze_row(
            "t1", 1.0, (parse_timestamp("00:30") + timedelta(hours=hour)).isoformat()
        )
        for hour, count in enumerate(counts)
        for _ in range(count)
    ]
    alerts_df = (
        volume_drops(create_bronze_df(spark, *rows)).filter("alert").drop("alert")
    )
    assert collect_sorted_rows(alerts_df) == [
        (parse_timestamp("2024-01-08 01:00"), 1, 4.0),
        (parse_timestamp("2024-01-08 02:00"), 0, 4.0),
    ]


def test_reports_ingestion_gaps_over_30_minutes_with_delayed_row_count(spark):
    rows = [
        make_bronze_row("t1", 1.0, "23:00"),
        make_bronze_row("t2", 1.0, "23:30"),
        make_bronze_row("on the edge", 1.0, "23:30", landed_at="2024-01-03 00:00"),
        make_bronze_row(
            "inside", -1.0, "2024-01-02 12:00", landed_at="2024-01-03 00:30"
        ),
        make_bronze_row(
            "ahead of its time", 1.0, "2024-01-02 12:00", landed_at="23:10"
        ),
    ]
    gaps_df = landing_gaps(create_bronze_df(spark, *rows))
    assert collect_sorted_rows(gaps_df) == [
        (parse_timestamp("23:30"), parse_timestamp("2024-01-03"), 24.5 * 3600, 1)
    ]


def test_late_backdated_duplicate_restates_both_hours_but_redelivery_does_not(spark):
    rows = [
        make_bronze_row("moved", 5.0, "2024-01-02 10:00"),
        make_bronze_row("moved", 7.0, "09:00", landed_at="2024-01-03 00:00"),
        make_bronze_row("redelivered", 1.0, "12:00"),
        make_bronze_row("redelivered", 1.0, "12:00", landed_at="2024-01-05 00:00"),
    ]
    bronze_df = create_bronze_df(spark, *rows)
    assert collect_sorted_rows(restatements(bronze_df)) == [
        ("PAYMENT", parse_timestamp("09:00"), 0, 0.0, 1, 7.0),
        ("PAYMENT", parse_timestamp("2024-01-02 10:00"), 1, 5.0, 0, 0.0),
    ]
    assert collect_sorted_rows(conflicts(bronze_df)) == [
        ("moved", 2, 2, 5.0, 7.0, 7.0, "amount,timestamp")
    ]


def test_ledger_reconciliation_rounds_amounts_to_cents(spark):
    amounts = [
        ("half up", 1.005, "1.01"),
        ("widened", 4999.990234375, "4999.99"),
        ("off", 1.004, "1.01"),
    ]
    silver_df = create_bronze_df(
        spark,
        *(
            make_bronze_row(id_, silver_amount, "10:00")
            for id_, silver_amount, _ in amounts
        ),
    )
    changes = [
        (
            i,
            "I",
            parse_timestamp("10:00"),
            id_,
            "ACC-1000",
            Decimal(ledger_amount),
            "PAYMENT",
            parse_timestamp("10:00"),
        )
        for i, (id_, _, ledger_amount) in enumerate(amounts)
    ]
    differences_df = ledger_differences(
        create_df(spark, LEDGER_CHANGES, changes), silver_df
    )
    assert collect_sorted_rows(differences_df) == [
        ("off", "different", Decimal("1.01"), 1.004)
    ]
