"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from assayhouse.analytics.accounts import top_accounts
from assayhouse.functions.privacy import hmac_token
from assayhouse.learning.limits import amount_limits
from assayhouse.operators.bloom import bloom_filter_by_keys
from assayhouse.operators.gold import hourly_totals, latest_rows
from assayhouse.operators.messages import decode_messages
from assayhouse.operators.silver import filter_valid_amounts, read_clean
from assayhouse.plans.merge import merge_into_silver
from assayhouse.plans.refresh import refresh, refresh_silver
from assayhouse.quality.cleaning_audit import conflicts, restatements, row_fates
from assayhouse.schemas import SILVER
from assayhouse.sources.inputs import read_bronze
from assayhouse.sources.scratch import materialize, scratch_root
from assayhouse.sources.warehouse import Table
from tests.rows import create_bronze_df, make_bronze_row


@pytest.fixture
def plan(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df, mode="simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_pushes_down_filters_and_preaggregates_before_single_shuffle(
    spark, small_dir, plan
):
    plan_text = plan(read_clean(spark, small_dir))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(amount,0.0\)", plan_text)
    assert "data:string" not in plan_text and "landed_at" not in plan_text
    assert plan_text.count("Exchange") == 1
    assert plan_text.index("Exchange") < plan_text.index("partial_min")


def test_gold_scan_prunes_partitions_and_columns(spark, small_dir, warehouse, plan):
    refresh_silver(warehouse, read_bronze(spark, small_dir))
    plan_text = plan(hourly_totals(warehouse.table(SILVER).read(["2024-03-01"])))
    assert "InMemoryFileIndex(1 paths)" in plan_text
    assert (
        "struct<amount:double,transaction_type:string,timestamp:timestamp>" in plan_text
    )


@pytest.mark.parametrize(
    ("report", "shuffles"), [(conflicts, 1), (restatements, 2), (row_fates, 2)]
)
def test_audits_shuffle_bronze_once_without_key_skew(
    spark, small_dir, plan, report, shuffles
):
    plan_text = plan(report(read_bronze(spark, small_dir)))
    assert plan_text.count("Exchange") == shuffles
    assert plan_text.count("Exchange hashpartitioning(transaction_id") == 1


def test_top_n_queries_avoid_full_sort(spark, small_dir, plan):
    silver_df = read_clean(spark, small_dir)
    assert "TakeOrderedAndProject" in plan(latest_rows(hourly_totals(silver_df)))
    assert re.search(r"WindowGroupLimit.*Partial", plan(top_accounts(silver_df)))


def test_payload_is_parsed_once_with_python_udf_only_as_fallback(
    spark, small_dir, plan
):
    plan_text = plan(filter_valid_amounts(decode_messages(spark, small_dir)))
    assert plan_text.count("parseJson(concat") == 1
    assert "Exchange" not in plan_text
    assert (
        plan_text.count("Python")
        == plan_text.count("ArrowEvalPython [read_batch(CASE WHEN")
        == 1
    )


def test_incremental_totals_scan_only_changed_hours(spark, warehouse, plan):
    refresh(warehouse, create_bronze_df(spark, make_bronze_row("t1", 1.0, "10:00")))
    with patch.object(Table, "replace_days") as mock_replace_days:
        merge_into_silver(
            warehouse, create_bronze_df(spark, make_bronze_row("t2", 1.0, "15:30"))
        )
    plan_text = plan(mock_replace_days.call_args.args[0])
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp,.*LessThan\(timestamp,",
        plan_text,
    )


def test_iterative_query_cleans_up_intermediate_results(spark, small_dir):
    scratch_dir = Path(urlparse(scratch_root(spark)).path)
    dirs_before = set(scratch_dir.iterdir())
    limits_df = amount_limits(spark, small_dir)
    (result_dir,) = set(scratch_dir.iterdir()) - dirs_before
    assert all(result_dir.name in path for path in limits_df.inputFiles())


@pytest.mark.usefixtures("as_on_a_cluster")
def test_bloom_filter_does_not_shuffle_filtered_table(spark, small_dir, plan):
    bronze_df = read_bronze(spark, small_dir)
    plan_text = plan(
        bloom_filter_by_keys(
            bronze_df, bronze_df.filter("amount > 1000"), "transaction_id"
        )
    )
    assert "BroadcastHashJoin" in plan_text
    assert plan_text.index("FileScan") < plan_text.index("Exchange")


def test_hmac_token_plan_is_independent_of_secret(spark, plan):
    # These secrets are dummy test values.
    def get_normalized_plan(secret: str) -> str:
        token = hmac_token(spark, F.col("id").cast("string"), secret)
        return re.sub(r"(#|id=)\d+", "", plan(spark.range(1).select(token), "extended"))

    assert get_normalized_plan("one secret") == get_normalized_plan("another secret")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
