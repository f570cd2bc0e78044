"""Test that sketches and samples match exact results within their error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from assayhouse.analytics import sketches
from assayhouse.analytics.sampling import audit_sample, sample_by_type
from assayhouse.crosscheck import crosscheck_sql
from assayhouse.operators.silver import read_clean
from tests.compare import assert_tables_equal, records_of, collect_sorted_rows, run_sql
from tests.rows import parse_timestamp, create_bronze_df, make_bronze_row


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def bronze(data_dir) -> list[dict]:
    return records_of(run_sql(crosscheck_sql("bronze_rows"), data_dir))


@pytest.fixture(scope="module")
def silver_by_type(data_dir) -> dict[str, list[dict]]:
    rows_by_type = defaultdict(list)
    for row in records_of(run_sql(crosscheck_sql("silver"), data_dir)):
        rows_by_type[row["transaction_type"]].append(row)
    return rows_by_type


def test_active_accounts(spark, data_dir, silver_by_type):
    accounts = defaultdict(list)
    for txn_type, rows in silver_by_type.items():
        for row in rows:
            day = row["timestamp"].date()
            week_start = day - timedelta(day.weekday())
            for grain, start in {
                "day": day,
                "week": week_start,
                "month": day.replace(day=1),
            }.items():
                accounts[grain, start, txn_type].append(row["account_id"])

    estimates = collect_sorted_rows(sketches.approx_active_accounts(spark, data_dir))
    assert len(estimates) == len(accounts)
    for *key, count, estimate in estimates:
        account_ids = accounts[tuple(key)]
        assert count == len(account_ids)
        assert estimate >= 1
        assert estimate == pytest.approx(len(set(account_ids)), rel=0.03)


def test_amount_quantiles(spark, data_dir, silver_by_type):
    amounts = {
        txn_type: sorted(row["amount"] for row in rows)
        for txn_type, rows in silver_by_type.items()
    }
    estimates = collect_sorted_rows(sketches.approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == len(amounts) * len(sketches.AMOUNT_PERCENTILES)
    for txn_type, percentile, count, amount in estimates:
        min_rank = bisect_left(amounts[txn_type], amount) + 1
        max_rank = bisect_right(amounts[txn_type], amount)
        tolerance = count / 1000 + 1
        assert count == len(amounts[txn_type])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_hot_keys(spark, data_dir, bronze):
    counts = Counter(
        (column, row[column]) for row in bronze for column in sketches.HOT_KEY_COLUMNS
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(sketches.approx_hot_keys(spark, data_dir))
    }
    assert {
        key for key, count in counts.items() if count >= len(bronze) / 500
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert counts[key] >= len(bronze) / 1000
        assert abs(estimate - counts[key]) <= len(bronze) / 1000


def test_detects_hot_key_at_threshold_across_partitions(spark):
    offset = F.col("id") % 5000
    key = (
        F.when(offset < 10, "at")
        .when(offset < 14, "below")
        .otherwise(F.col("id").cast("string"))
    )
    bronze_df = spark.range(500_000, numPartitions=20).withColumns(
        dict.fromkeys(sketches.HOT_KEY_COLUMNS, key)
    )
    assert [row[1] for row in collect_sorted_rows(sketches.hot_keys(bronze_df))] == [
        "at",
        "at",
    ]


def test_seen_ids(spark, data_dir, bronze):
    valid_rows = [row for row in bronze if 0 < row["amount"] < math.inf]
    historical_ids = {
        row["transaction_id"]
        for row in valid_rows
        if row["landed_at"] < parse_timestamp("2024-03-18")
    }
    batch_counts = Counter(
        row["transaction_id"]
        for row in valid_rows
        if row["landed_at"] >= parse_timestamp("2024-03-18")
    )

    results = collect_sorted_rows(sketches.seen_id_screen(spark, data_dir))
    flagged_ids = {id_ for id_, _, maybe_seen in results if maybe_seen}
    assert {id_: count for id_, count, _ in results} == batch_counts
    assert historical_ids & batch_counts.keys() <= flagged_ids
    assert (
        len(flagged_ids - historical_ids)
        <= len(batch_counts.keys() - historical_ids) / 200 + 2
    )


def test_empty_history_flags_no_ids_as_seen(spark, warehouse):
    sketches.store_seen_ids(warehouse, create_bronze_df(spark))
    batch_df = create_bronze_df(spark, make_bronze_row("", 1.0, "10:00"))
    assert collect_sorted_rows(sketches.screen_batch(warehouse, batch_df)) == [
        ("", 1, False)
    ]


def test_audit_sample_has_exact_size_and_is_unbiased(spark, data_dir, silver_by_type):
    samples = defaultdict(list)
    for row in records_of(audit_sample(spark, data_dir)):
        assert row.pop("type_rows") == len(silver_by_type[row["transaction_type"]])
        samples[row["transaction_type"]].append(row)

    for txn_type, rows in silver_by_type.items():
        sampled_rows = {tuple(row.values()) for row in samples[txn_type]}
        assert len(sampled_rows) == len(samples[txn_type]) == math.ceil(len(rows) / 100)
        assert sampled_rows <= {tuple(row.values()) for row in rows}
        for column in ("timestamp", "amount", "transaction_id"):
            population, sample = (
                sorted(row[column] for row in group)
                for group in (rows, samples[txn_type])
            )
            for value in sample:
                cdf_diff = bisect_left(population, value) / len(
                    population
                ) - bisect_left(sample, value) / len(sample)
                assert abs(cdf_diff) <= 2.5 / math.sqrt(len(sample))


def test_sample_depends_on_seed_but_not_partitioning(spark, small_dir):
    silver_df = read_clean(spark, small_dir)
    sample_df = sample_by_type(silver_df, one_in=10, seed=1)
    assert_tables_equal(
        sample_by_type(silver_df.repartition(5), one_in=10, seed=1), sample_df
    )
    assert collect_sorted_rows(
        sample_by_type(silver_df, one_in=10, seed=2)
    ) != collect_sorted_rows(sample_df)
