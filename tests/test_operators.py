"""Test the generic operators against brute-force reference results on skewed data."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from assayhouse.functions.times import DAY, HOUR, MINUTE
from assayhouse.operators.bloom import bloom_filter_by_keys, bloom_split_by_keys
from assayhouse.operators.calendar import fill_missing_periods
from assayhouse.operators.components import find_connected_components
from assayhouse.operators.ordered import ordered_groups
from assayhouse.operators.percentiles import exact_percentiles
from assayhouse.operators.skew import find_hot_keys, skew_join
from assayhouse.operators.trailing import with_trailing_totals
from tests.compare import assert_rows_equal, assert_tables_equal, collect_sorted_rows
from tests.rows import parse_timestamp, create_bronze_df, make_bronze_row

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

NUM_ROWS = 6000


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half of the rows have the key "hot"."""
    key = F.when(F.col("id") % 2 == 0, "hot").otherwise(
        (F.col("id") % 997).cast("string")
    )
    return spark.range(NUM_ROWS).select(
        "id", key.alias("key"), (F.hash("id") % 1000).alias("value")
    )


def get_max_partition_size(df) -> int:
    sizes = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].value_counts()
    )
    return max(sizes.field("counts").to_pylist())


def test_find_hot_keys_detects_only_skewed_key(lopsided):
    hot_df = lopsided.filter(find_hot_keys(lopsided, ["key"]).test)
    assert collect_sorted_rows(hot_df.select("key").distinct()) == [("hot",)]
    assert find_hot_keys(hot_df, ["key"]) is not None
    assert find_hot_keys(lopsided, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(lopsided, how):
    lookup_df = lopsided.filter("id < 500").groupBy("key").count()
    assert_tables_equal(
        skew_join(lopsided, lookup_df, ["key"], how),
        lopsided.join(lookup_df, "key", how),
    )


def test_skew_join_distributes_hot_key_across_partitions(lopsided):
    lookup_df = lopsided.groupBy("key").count()
    assert get_max_partition_size(lopsided.join(lookup_df, "key")) > NUM_ROWS / 2
    assert (
        get_max_partition_size(skew_join(lopsided, lookup_df, ["key"])) < NUM_ROWS / 4
    )


def test_skew_join_distributes_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(NUM_ROWS, numPartitions=64).select(
        (F.col("id") * 0).alias("key")
    )
    assert (
        get_max_partition_size(
            skew_join(duplicates_df, spark.range(9).toDF("key"), ["key"])
        )
        < NUM_ROWS / 3
    )


def test_skew_join_skips_salting_for_broadcast_lookup(lopsided, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1MB"})
    skew_join(lopsided, lopsided.groupBy("key").count(), ["key"]).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_ordered_groups_match_window_functions_and_reduce_skew(lopsided):
    groups = (
        ordered_groups(lopsided, ["key"], ["value", "id"])
        .with_running_sums(so_far=F.col("value"))
        .with_previous("before", "id")
        .with_next("after", "id")
        .reversed()
        .with_running_sums(to_come=F.col("value"))
    )
    asc_window = Window.partitionBy("key").orderBy("value", "id")
    desc_window = Window.partitionBy("key").orderBy(F.desc("value"), F.desc("id"))
    expected_df = lopsided.select(
        "*",
        F.sum("value").over(asc_window).alias("so_far"),
        F.lag(F.struct("id")).over(asc_window).alias("before"),
        F.lead(F.struct("id")).over(asc_window).alias("after"),
        F.sum("value").over(desc_window).alias("to_come"),
    )
    assert sorted(groups.rows.collect()) == sorted(expected_df.collect())
    assert get_max_partition_size(groups.rows) < NUM_ROWS / 4


@pytest.mark.parametrize("rows_per_account", [30, 1500], ids=["quiet", "busy"])
def test_trailing_totals_match_brute_force(spark, rows_per_account):
    rng = Random(3)
    windows = {"short": 7 * MINUTE, "hour": HOUR, "day": DAY}
    rows = []
    for i in range(rows_per_account + 20):
        offset = timedelta(
            minutes=rng.choice([0, 7 * rng.randrange(20), 60 * rng.randrange(50)])
        )
        ts = (
            parse_timestamp("1969-12-31 12:00")
            + offset
            + timedelta(microseconds=rng.randrange(-1, 2))
        )
        # A huge first amount exposes catastrophic cancellation if running sums are ever subtracted.
        amount = 1e18 if i == 0 else rng.choice([0.001, 5.0])
        account_id = "ACC-1" if i < rows_per_account else f"ACC-{i % 3 + 2}"
        rows.append(
            make_bronze_row(f"t{i}", amount, ts.isoformat(), account=account_id)
        )

    def compute_expected_totals(row):
        account_rows = [other for other in rows if other[1] == row[1]]
        for duration in windows.values():
            start = row[4] - timedelta(microseconds=duration)
            amounts = [other[2] for other in account_rows if start < other[4] <= row[4]]
            yield from (len(amounts), math.fsum(amounts))

    source_df = create_bronze_df(spark, *rows)
    totals_df = with_trailing_totals(source_df, "account_id", windows)
    assert ("Generate" in totals_df._jdf.queryExecution().toString()) == (
        rows_per_account > 100
    )
    assert_rows_equal(
        totals_df.drop(*source_df.columns[1:]),
        [(row[0], *compute_expected_totals(row)) for row in rows],
    )


def test_connected_components_match_union_find(spark):
    rng = Random(5)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += list(pairwise(range(1000, 1100)))
    edges += [(2300, leaf) for leaf in range(2000, 2600)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]

    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["one", "other"]))
    assert_rows_equal(
        find_connected_components(edges_df),
        [(node, find_root(node)) for node in parents],
    )


def test_percentiles_are_exact_when_input_exceeds_sketch_size(spark):
    value_ranges = {"wide": 2**62, "narrow": 10**7, "repeating": 3}
    df = spark.range(240_000, numPartitions=16).select(
        F.element_at(
            F.lit(list(value_ranges)), (F.col("id") % 3 + 1).cast("int")
        ).alias("key"),
        F.expr(
            f"xxhash64(id) % array{tuple(value_ranges.values())}[int(id % 3)]"
        ).alias("value"),
    )
    groups = defaultdict(list)
    for key, value in zip(*df.toArrow().to_pydict().values()):
        groups[key].append(value)
    percentiles = (1, 50, 99, 100)
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(percentile * len(values) / 100) - 1]
                for percentile in percentiles
            ),
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(exact_percentiles(df, "key", "value", percentiles), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    keys_df = spark.range(20_000)
    filtered_df = bloom_filter_by_keys(df, keys_df, "id")
    assert filtered_df.filter("id < 20000").count() == 20_000
    assert filtered_df.count() < 20_050
    assert (
        sum(split_df.count() for split_df in bloom_split_by_keys(df, keys_df, "id"))
        == 200_000
    )


def test_bloom_filter_is_skipped_above_key_limit(spark, monkeypatch):
    monkeypatch.setattr("assayhouse.operators.bloom._MOST_KEYS", 9)
    df = spark.range(100)
    assert bloom_filter_by_keys(df, spark.range(10), "id") is df


def test_fills_missing_hours_across_years(spark):
    hourly_df = spark.sql("VALUES (-5L, 2L), (25000L, 3L) AS hourly (hour, rows)")
    filled_df = fill_missing_periods(hourly_df, "hour")
    stats_df = filled_df.agg(
        F.count("*"), F.count_distinct("hour"), F.sum("rows"), F.min("rows")
    )
    assert collect_sorted_rows(stats_df) == [(25_006, 25_006, 5, 0)]
