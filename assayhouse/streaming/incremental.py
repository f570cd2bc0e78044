"""Incremental refreshes triggered by new Bronze rows or completed file loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.operators.schema_checks import check_rows
from assayhouse.operators.skew import skew_join
from assayhouse.operators.uploads import filter_valid_lines, parse_uploads
from assayhouse.plans.derived import backfill_derived_tables, create_gold
from assayhouse.plans.file_loads import load_lines
from assayhouse.plans.merge import merge_into_silver
from assayhouse.plans.provision import create_tables
from assayhouse.plans.refresh import read_gold
from assayhouse.schemas import (
    BIGINT,
    BRONZE,
    GOLD_HOURLY,
    SILVER,
    TRANSACTION_FIELD_NAMES,
    landing_table,
    required_field,
)
from assayhouse.sources.feeds import replay
from assayhouse.sources.inputs import (
    LOAD_EVENTS,
    UPLOAD_ROWS,
    read_bronze,
    read_input,
    stream_input,
)
from assayhouse.sources.scratch import temporary_copy
from assayhouse.sources.warehouse import Warehouse
from assayhouse.streaming.runner import MicroBatch, run_stream

RELEASED_LOADS = landing_table("released_loads", (required_field("load_id", BIGINT),))


def follow_bronze(
    warehouse: Warehouse, landings: DataFrame, every: str | None = None
) -> None:
    """Incrementally update Silver and Gold to match a full refresh, reading each Bronze row once.

    The stream's checkpoint tracks processed files. Nothing is written if there are no new files.
    """
    create_gold(warehouse)
    backfill_derived_tables(warehouse)

    def merge_batch(batch: MicroBatch) -> None:
        check_rows(batch.rows, SILVER)
        merge_into_silver(warehouse, batch.rows)

    run_stream(
        warehouse,
        "follow_bronze",
        landings.select(*TRANSACTION_FIELD_NAMES),
        merge_batch,
        every,
    )


def process_load_events(
    warehouse: Warehouse, events: DataFrame, data_dir: str, every: str | None = None
) -> None:
    """Load a file from ``data_dir`` and refresh downstream tables on each load completion event.

    Events for tables other than Bronze are ignored, so the refresh cannot retrigger itself.
    A load is marked as released last; the preceding steps are idempotent.
    """
    create_tables(warehouse)
    backfill_derived_tables(warehouse)
    released_table = warehouse.table(RELEASED_LOADS)

    def process_batch(batch: MicroBatch) -> None:
        new_loads_df = batch.rows.distinct().join(
            released_table.read(), "load_id", "left_anti"
        )
        min_load_id, max_load_id = new_loads_df.agg(
            F.min("load_id"), F.max("load_id")
        ).first()
        if min_load_id is None:
            return
        # The range predicate is pushed down to the scan, which skips files from older loads.
        uploads_df = read_input(warehouse.spark, data_dir, UPLOAD_ROWS)
        in_range_df = uploads_df.filter(
            F.col("load_id").between(min_load_id, max_load_id)
        )
        lines_df = skew_join(in_range_df, new_loads_df, ["load_id"], "left_semi")
        with temporary_copy(parse_uploads(lines_df)) as parsed_df:
            load_lines(warehouse, parsed_df)
            merge_into_silver(warehouse, filter_valid_lines(parsed_df))
        released_table.append(new_loads_df)

    is_bronze_load_done = (F.col("target_table") == BRONZE.name) & (
        F.col("load_state") == "DONE"
    )
    completed_loads_df = events.filter(is_bronze_load_done).select("load_id")
    run_stream(warehouse, "follow_loads", completed_loads_df, process_batch, every)


def incremental_refresh(
    spark: SparkSession, data_dir: str, increments: int = 3
) -> DataFrame:
    """Replay Bronze in ingestion order, refreshing after each increment, and return Gold."""
    warehouse = Warehouse.open(spark)
    for bronze_df in replay(
        read_bronze(spark, data_dir).drop("data"), "landed_at", increments
    ):
        follow_bronze(warehouse, bronze_df)
    return read_gold(warehouse)


def load_triggered_refresh(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Process all available load events and return the hourly Gold table."""
    warehouse = Warehouse.open(spark, namespace)
    process_load_events(warehouse, stream_input(spark, data_dir, LOAD_EVENTS), data_dir)
    return warehouse.table(GOLD_HOURLY).read()
