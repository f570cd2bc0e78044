from __future__ import annotations

import math
import shutil

import pytest
from pyspark.sql import functions as F

from assayhouse.operators.gold import hourly_totals, latest_rows
from assayhouse.operators.schema_checks import SchemaViolationError
from assayhouse.operators.silver import clean
from assayhouse.plans.provision import describe_tables, import_bronze, set_up_warehouse
from assayhouse.plans.refresh import medallion_refresh, read_gold, refresh
from assayhouse.plans.sql_models import (
    BUILT_IN_MODELS,
    ModelValidationError,
    build_models,
)
from assayhouse.quality.verification import VerificationError, verify
from assayhouse.schemas import GOLD_BY_TYPE, GOLD_HOURLY, SILVER
from assayhouse.sources.inputs import read_bronze, scan_bronze
from assayhouse.sources.warehouse import MissingTableError, Warehouse
from tests.compare import assert_rows_equal, assert_tables_equal, collect_sorted_rows
from tests.rows import parse_timestamp, create_bronze_df, make_bronze_row
from tests.stops import run_with_interruptions

BRONZE_ROWS = [
    make_bronze_row("t1", 100.10, "10:00", "DEPOSIT"),
    make_bronze_row("t1", 100.10, "10:00", "DEPOSIT"),
    make_bronze_row("t2", 0.20, "10:59:59.999999", "DEPOSIT"),
    make_bronze_row("t3", 50.00, "11:00", "DEPOSIT"),
    make_bronze_row("t4", 0.00, "10:10"),
    make_bronze_row("t5", -25.00, "10:20"),
    make_bronze_row("t5", 25.00, "10:25"),
    make_bronze_row("t6", 4999.99, "23:30", "WITHDRAWAL"),
    make_bronze_row("t6", 10.00, "2024-01-02 01:00", "TRANSFER"),
    make_bronze_row("t7", math.nan, "10:00"),
    make_bronze_row("t8", math.inf, "10:00"),
]
GOLD_ROWS = [
    ("DEPOSIT", 2, 100.30, parse_timestamp("10:00"), 3, 150.30),
    ("DEPOSIT", 1, 50.00, parse_timestamp("11:00"), 3, 150.30),
    ("PAYMENT", 1, 25.00, parse_timestamp("10:00"), 1, 25.00),
    ("WITHDRAWAL", 1, 4999.99, parse_timestamp("23:00"), 1, 4999.99),
]


@pytest.fixture
def refreshed(spark, warehouse) -> Warehouse:
    refresh(warehouse, create_bronze_df(spark, *BRONZE_ROWS))
    return warehouse


def test_refresh_produces_expected_totals(refreshed):
    assert_rows_equal(read_gold(refreshed), GOLD_ROWS)
    assert refreshed.table(SILVER).read().columns == SILVER.names


def test_interrupted_refresh_completes_on_rerun_and_drops_stale_partitions(
    spark, warehouse
):
    refresh(
        warehouse,
        create_bronze_df(spark, make_bronze_row("old", 1.0, "2023-06-01 10:00", "FEE")),
    )
    assert (
        run_with_interruptions(
            lambda: refresh(warehouse, create_bronze_df(spark, *BRONZE_ROWS))
        )
        == 3
    )
    assert_rows_equal(read_gold(warehouse), GOLD_ROWS)
    verify(warehouse)


def test_refresh_with_empty_bronze_clears_silver_and_gold(spark, refreshed):
    refresh(refreshed, create_bronze_df(spark))
    assert {row[1] for row in collect_sorted_rows(verify(refreshed))} == {0}


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            lambda df: df.drop("account_id"),
            "account_id should be string but is missing",
        ),
        (lambda df: df.withColumn("amount", F.lit("5")), "amount should be double"),
        (lambda df: df.replace("t3", None), "transaction_id is null in 1 rows"),
        (lambda df: df.withColumn("timestamp", F.lit("2024")), "timestamp is null"),
    ],
)
def test_schema_violation_leaves_existing_tables_unchanged(
    spark, refreshed, damage, complaint
):
    with pytest.raises(SchemaViolationError, match=complaint):
        refresh(refreshed, damage(create_bronze_df(spark, *BRONZE_ROWS[:4])))
    assert_rows_equal(read_gold(refreshed), GOLD_ROWS)
    verify(refreshed)


def test_scan_rejects_column_type_mismatch_before_reading_data(spark, tmp_path):
    mistyped_df = create_bronze_df(spark, *BRONZE_ROWS).withColumn("amount", F.lit(5))
    mistyped_df.write.parquet(f"{tmp_path}/bronze_transactions.parquet")
    with pytest.raises(
        SchemaViolationError, match="amount should be double but is int"
    ):
        scan_bronze(spark, str(tmp_path))


def test_medallion_refresh_populates_namespace_and_prints_gold(
    spark, small_dir, capsys
):
    gold_df = medallion_refresh(spark, small_dir, "given_name")
    assert spark.table("given_name.gold_hourly").count() == gold_df.count()
    stdout = capsys.readouterr().out
    assert (
        stdout.count("total_transactions") == 2 and "only showing top 20 rows" in stdout
    )


def test_clean_ignores_order_and_duplicates_and_is_idempotent(spark, awkward_dir):
    bronze_df = read_bronze(spark, awkward_dir)
    assert_tables_equal(
        clean(bronze_df.union(bronze_df).repartition(7)), clean(bronze_df)
    )
    assert_tables_equal(clean(clean(bronze_df)), clean(bronze_df))


def test_totals_support_custom_window_duration(spark):
    daily_df = hourly_totals(clean(create_bronze_df(spark, *BRONZE_ROWS[:4])), "1 day")
    assert_rows_equal(daily_df, [("DEPOSIT", 3, 150.30, parse_timestamp("00:00"))])


def test_latest_rows_limit_can_split_hourly_window(refreshed):
    latest_df = latest_rows(refreshed.table(GOLD_HOURLY).read(), 3)
    assert collect_sorted_rows(
        latest_df.select("row_position", "transaction_type", "hour_window")
    ) == [
        (1, "WITHDRAWAL", parse_timestamp("23:00")),
        (2, "DEPOSIT", parse_timestamp("11:00")),
        (3, "DEPOSIT", parse_timestamp("10:00")),
    ]


@pytest.mark.parametrize("measure", ["total_transactions", "total_amount"])
def test_verification_fails_on_gold_totals_mismatch(refreshed, measure):
    hourly_df = hourly_totals(refreshed.table(SILVER).read())
    refreshed.table(GOLD_HOURLY).overwrite(
        hourly_df.withColumn(measure, F.col(measure) + 1)
    )
    with pytest.raises(VerificationError, match="gold_hourly"):
        verify(refreshed)


def test_verification_fails_on_missing_table(warehouse):
    warehouse.table(SILVER)
    with pytest.raises(MissingTableError, match="gold_by_type"):
        verify(warehouse)


def test_setup_recovers_tables_after_catalog_loss(spark, refreshed):
    import_bronze(refreshed, create_bronze_df(spark, *BRONZE_ROWS))
    spark.sql(f"DROP TABLE {refreshed.table(SILVER).name}")

    reopened = Warehouse(spark, "reopened", refreshed.location)
    set_up_warehouse(reopened)
    row_counts = dict(
        collect_sorted_rows(describe_tables(reopened).select("table_name", "row_count"))
    )
    assert row_counts == {
        "bronze": 11,
        "silver": 5,
        "gold_by_type": 0,
        "gold_hourly": 4,
    }


def create_modified_models(tmp_path, old: str, new: str):
    models_dir = shutil.copytree(BUILT_IN_MODELS, tmp_path / "models")
    model_path = models_dir / "gold_by_type.sql"
    model_path.write_text(model_path.read_text().replace(old, new))
    return models_dir


def test_build_models_supports_custom_sql(refreshed, tmp_path):
    build_models(
        refreshed,
        create_modified_models(tmp_path, "GROUP BY", "WHERE amount > 1000 GROUP BY"),
    )
    assert_rows_equal(
        refreshed.table(GOLD_BY_TYPE).read(), [("WITHDRAWAL", 1, 4999.99)]
    )


@pytest.mark.parametrize(
    ("old", "new"),
    [("GROUP BY", "GROUP BY amount,"), ("sum(amount)", "CAST(NULL AS DOUBLE)")],
)
def test_model_with_duplicate_keys_or_nulls_is_not_published(
    refreshed, tmp_path, old, new
):
    with pytest.raises(ModelValidationError):
        build_models(refreshed, create_modified_models(tmp_path, old, new))
    assert_rows_equal(read_gold(refreshed), GOLD_ROWS)
