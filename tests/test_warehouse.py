from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from assayhouse.operators.schema_checks import SchemaViolationError
from assayhouse.plans.merge import merge_into_silver
from assayhouse.plans.provision import set_up_warehouse
from assayhouse.plans.refresh import refresh
from assayhouse.quality.verification import verify
from assayhouse.schemas import BRONZE, GOLD_BY_TYPE, GOLD_HOURLY, LAYERS, SILVER
from assayhouse.sources.warehouse import BUCKETS_SETTING, Warehouse
from tests.compare import assert_rows_equal
from tests.rows import parse_timestamp, create_bronze_df, create_df, make_bronze_row
from tests.stops import get_table_dir, unreadable

ROW = make_bronze_row("t1", 1.0, "10:00")


def test_rejects_invalid_namespace_name(spark):
    with pytest.raises(ValueError, match="letters"):
        Warehouse(spark, "one`; two")


def test_rejects_existing_namespace_with_different_location(spark, warehouse, tmp_path):
    Warehouse(spark, warehouse.namespace, warehouse.location)
    with pytest.raises(ValueError, match="exists already"):
        Warehouse(spark, warehouse.namespace, str(tmp_path))


def test_write_enforces_declared_column_types(spark, warehouse):
    with pytest.raises(SchemaViolationError, match="amount"):
        warehouse.table(BRONZE).append(
            create_bronze_df(spark, ROW).withColumn("amount", F.lit(1))
        )


@pytest.mark.parametrize("spec", [SILVER, GOLD_BY_TYPE], ids=lambda spec: spec.name)
def test_null_in_required_column_fails_entire_write(spark, warehouse, spec):
    valid_row = ROW if spec is SILVER else ("FEE", 1, 1.0)
    table = warehouse.table(spec)
    table.append(create_df(spark, spec, [valid_row]))
    invalid_df = create_df(
        spark, spec, [*[valid_row] * 20, (None, valid_row[1], None, *valid_row[3:])]
    ).repartition(4)
    expected_error = f"{spec.name}: {spec.names[0]} is null in 1 rows; {spec.names[2]} is null in 1 rows"
    for write in (table.append, table.overwrite):
        with pytest.raises(SchemaViolationError, match=expected_error):
            write(invalid_df)
        assert spark.read.parquet(table.path).count() == 1


def test_rows_with_null_partition_date_are_stored_and_overwritten(spark, warehouse):
    for hour in (None, None, parse_timestamp("10:00")):
        rows = [("FEE", 1, 1.0, hour)]
        assert_rows_equal(
            warehouse.store(GOLD_HOURLY, create_df(spark, GOLD_HOURLY, rows)), rows
        )
    assert spark.read.parquet(warehouse.table(GOLD_HOURLY).path).count() == 1


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_dropping_bucket_partitions_uses_one_write_per_day(
    spark, warehouse, settings, mode
):
    settings({BUCKETS_SETTING: "4", "spark.sql.sources.partitionOverwriteMode": mode})
    first_day_df = create_bronze_df(
        spark, *(make_bronze_row(f"t{i}", 1.0, "10:00") for i in range(40))
    )
    next_day_df = first_day_df.withColumn(
        "timestamp", F.expr("timestamp + INTERVAL 24 HOURS")
    )
    silver = warehouse.table(SILVER)
    silver.overwrite(first_day_df.union(next_day_df))
    partitions = sorted(silver.partitions())
    assert len(partitions) == 8
    retained_count = silver.read(partitions[5:]).count()

    with patch.object(silver, "_insert", wraps=silver._insert) as mock_insert:
        silver.drop_partitions(partitions[:5])

    assert mock_insert.call_count == 2
    assert silver.partitions() == set(partitions[5:])
    assert spark.read.parquet(silver.path).count() == retained_count


def test_views_have_exactly_the_declared_columns(spark, warehouse):
    set_up_warehouse(warehouse)
    for spec in LAYERS:
        assert (
            spark.table(warehouse.qualified(f"{spec.name}_declared")).columns
            == spec.names
        )


def test_append_does_not_commit_orphan_files_from_killed_write(spark, warehouse):
    bronze = warehouse.table(BRONZE)
    bronze.append(create_bronze_df(spark, ROW))
    committed_file = next(get_table_dir(bronze).glob("*/*.parquet"))
    orphan_dir = (
        get_table_dir(bronze)
        / "_temporary/0/task_1_0001_m_000000"
        / committed_file.parent.name
    )
    orphan_dir.mkdir(parents=True)
    (orphan_dir / "part-left.parquet").write_bytes(committed_file.read_bytes())

    bronze.append(create_bronze_df(spark, ROW))
    assert bronze.read().count() == 2


def test_concurrent_appends_do_not_lose_rows(spark, warehouse):
    bronze = warehouse.table(BRONZE)
    df = create_bronze_df(spark, *[ROW] * 50)
    bronze.append(df)
    with ThreadPoolExecutor(4) as pool:
        assert sum(pool.map(bronze.append, [df] * 12)) == 600
    assert bronze.read().count() == 650
    assert not list((get_table_dir(bronze) / "_temporary").iterdir())


def test_partitions_outside_four_digit_years_are_stored_and_dropped(spark, warehouse):
    def create_df_with_timestamp(epoch_seconds: int):
        return create_bronze_df(spark, ROW).withColumn(
            "timestamp", F.timestamp_seconds(F.lit(epoch_seconds))
        )

    refresh(warehouse, create_df_with_timestamp(1_710_000_000_000))
    for epoch_seconds in (-70_000_000_000, -80_000_000_000):
        merge_into_silver(warehouse, create_df_with_timestamp(epoch_seconds))
        stored_df = warehouse.table(SILVER).read().select(F.unix_seconds("timestamp"))
        assert stored_df.collect() == [(epoch_seconds,)]
        assert len(warehouse.table(SILVER).days()) == 1
        verify(
            Warehouse(
                spark, f"{warehouse.namespace}_{-epoch_seconds}", warehouse.location
            )
        )


def create_df_with_row_ids(spark, *row_ids: int, landed_at: str | None = None):
    """Return one copy of a row per row ID. If omitted, ``landed_at`` defaults to the write time."""
    base_df = create_bronze_df(
        spark, make_bronze_row("t1", 1.0, "10:00", landed_at=landed_at)
    )
    df = base_df.withColumn(
        "row_id", F.explode(F.lit(list(row_ids)).cast("array<long>"))
    )
    return df if landed_at else df.drop("landed_at")


def test_existing_key_lookup_skips_partitions_outside_key_range(spark, warehouse):
    bronze = warehouse.table(BRONZE)
    bronze.append(create_bronze_df(spark, ROW))
    bronze.append(create_df_with_row_ids(spark, 1, 2, landed_at="2024-01-02 10:00"))
    bronze.append(create_df_with_row_ids(spark, 5, 7, landed_at="2024-01-03 10:00"))
    assert bronze.append_new(create_df_with_row_ids(spark, 2, 8), "row_id") == 1

    reopened = Warehouse(spark, warehouse.namespace).table(BRONZE)
    with unreadable(get_table_dir(bronze).glob("landed_date=2024-01-0[12]/*.parquet")):
        assert (
            reopened.append_new(create_df_with_row_ids(spark, 6, 7, 8, 9), "row_id")
            == 2
        )
        assert reopened.append_new(create_df_with_row_ids(spark, 9), "row_id") == 0


def test_existing_key_lookup_finds_keys_added_to_old_partition_since_last_lookup(
    spark, warehouse
):
    bronze = warehouse.table(BRONZE)
    bronze.append(create_df_with_row_ids(spark, 1, landed_at="10:00"))
    assert bronze.append_new(create_df_with_row_ids(spark, 1), "row_id") == 0
    bronze.append(create_df_with_row_ids(spark, 2, landed_at="10:00"))
    assert bronze.append_new(create_df_with_row_ids(spark, 2), "row_id") == 0
    bronze.replace_days(
        create_df_with_row_ids(spark, 3, landed_at="10:00"), ["2024-01-01"]
    )
    assert bronze.append_new(create_df_with_row_ids(spark, 3), "row_id") == 0
    assert bronze.append_new(create_df_with_row_ids(spark), "row_id") == 0
