"""Hourly aggregation with an event-time watermark, plus metrics on dropped rows.

This is the cheapest streaming aggregation: it keeps state only for open windows and reads no
tables. The trade-off is that late transactions are excluded; the batch report counts them.

The semantics match ``withWatermark``, with two differences. A batch is a fixed publish-time
interval rather than whatever was available at trigger time, so the totals are deterministic.
Dropped rows are also written to a side table, whereas Spark only counts them after aggregation.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayhouse.functions.amounts import is_valid_amount
from assayhouse.functions.times import HOUR, MINUTE, micros_between, period_start
from assayhouse.operators.messages import ACCEPTED, parse_messages
from assayhouse.operators.skew import skew_join
from assayhouse.schemas import (
    BIGINT,
    DECODED_MESSAGE_COLUMNS,
    GOLD_HOURLY,
    STRING,
    TIMESTAMP,
    landing_table,
    optional,
    required_field,
)
from assayhouse.sources.inputs import TOPIC_MESSAGES, stream_input
from assayhouse.sources.scratch import temporary_copy
from assayhouse.sources.warehouse import Warehouse
from assayhouse.streaming.closed_hours import close_hours, hour_end
from assayhouse.streaming.in_order import run_in_order
from assayhouse.streaming.runner import MIN_TIMESTAMP_SENTINEL, MicroBatch

log = logging.getLogger(__name__)

_COUNT_COLUMNS = (
    "input_rows",
    "usable_rows",
    "future_rows_dropped",
    "late_rows_dropped",
)

WATERMARKED_HOURS = landing_table("gold_watermarked_hours", GOLD_HOURLY.columns)
DROPPED_MESSAGES = landing_table(
    "watermark_drops", (*DECODED_MESSAGE_COLUMNS, required_field("reason", STRING))
)
WATERMARK_BATCHES = landing_table(
    "watermark_batches",
    (
        required_field("batch_start", TIMESTAMP),
        optional("watermark", TIMESTAMP),
        *(required_field(name, BIGINT) for name in _COUNT_COLUMNS),
    ),
)


def total_under_watermark(
    warehouse: Warehouse,
    deliveries: DataFrame,
    every: str | None = None,
    delay: int = HOUR,
    batch_span: int = 10 * MINUTE,
) -> None:
    """Append each hour's totals once the watermark reaches the end of that hour.

    A batch's watermark is the maximum event time of all earlier batches minus ``delay``. A row is
    late if the watermark has reached the end of its hour. Messages with an event time more than
    ``delay`` after their publish time are also dropped, since one skewed producer clock could
    otherwise make every valid message late.
    """
    hourly_table = warehouse.table(WATERMARKED_HOURS)
    dropped_table = warehouse.table(DROPPED_MESSAGES)
    metrics_table = warehouse.table(WATERMARK_BATCHES)
    is_valid = (F.col("verdict") == ACCEPTED) & is_valid_amount(F.col("amount"))
    is_future = micros_between("publish_time", "timestamp") > delay
    drop_reason = F.when(is_future, "future").when(
        hour_end() <= F.col("watermark"), "late"
    )

    def aggregate_batch(batch: MicroBatch) -> None:
        batch_df = batch.rows.withColumn(
            "batch_start", period_start("publish_time", batch_span)
        )
        candidate_watermark = F.when(
            is_valid & ~is_future, F.unix_micros("timestamp") - delay
        )
        with temporary_copy(
            _compute_watermarks(
                batch_df,
                candidate_watermark,
                *batch.recall("marks", [MIN_TIMESTAMP_SENTINEL] * 3),
            )
        ) as watermarks_df:
            latest_df = watermarks_df.agg(
                *map(F.max, [F.unix_micros("batch_start"), "watermark", "next"])
            )
            _, watermark, _ = state = latest_df.first()
            batch.remember("marks", state)

            classified_df = skew_join(batch_df, watermarks_df, ["batch_start"])
            classified_df = classified_df.withColumn(
                "reason", F.when(is_valid, drop_reason)
            )
            dropped_count = batch.append_once(
                dropped_table, classified_df.filter(F.col("reason").isNotNull())
            )
            batch.append_once(metrics_table, _count_rows(classified_df, is_valid))
            on_time_df = classified_df.filter(is_valid & F.col("reason").isNull())
            published_count = close_hours(batch, hourly_table, on_time_df, watermark)
        log.info("%d totals published, %d rows dropped", published_count, dropped_count)

    parsed_df = parse_messages(deliveries).drop("payload")
    run_in_order(
        warehouse,
        "watermarked_hours",
        parsed_df,
        "publish_time",
        aggregate_batch,
        every,
    )


def report_batches(warehouse: Warehouse) -> DataFrame:
    """Return each batch's row counts and watermark, which is null until one is established."""
    metrics_by_batch = warehouse.table(WATERMARK_BATCHES).read().groupBy("batch_start")
    sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return metrics_by_batch.agg(F.min("watermark").alias("watermark"), *sum_exprs)


def stream_watermark_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process available messages with a one-hour watermark; return metrics per ten-minute batch."""
    warehouse = Warehouse.open(spark)
    total_under_watermark(warehouse, stream_input(spark, data_dir, TOPIC_MESSAGES))
    return report_batches(warehouse)


def _compute_watermarks(
    df: DataFrame,
    candidate_watermark: Column,
    prev_batch_start: int,
    prev_watermark: int,
    next_watermark: int,
) -> DataFrame:
    """Compute each batch's current ``watermark`` and the ``next`` one, in microseconds.

    The last three arguments are the saved state of the previous batch, which may still get rows.
    """
    preceding_batches = Window.orderBy("batch_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_new_batch = F.unix_micros("batch_start") > prev_batch_start
    inherited_watermark = F.when(is_new_batch, next_watermark).otherwise(prev_watermark)
    return (
        df.groupBy("batch_start")
        .agg(F.max(candidate_watermark).alias("mark"))
        .select(
            "batch_start",
            F.greatest(
                F.max("mark").over(preceding_batches), inherited_watermark
            ).alias("watermark"),
            F.greatest("mark", F.lit(next_watermark)).alias("next"),
        )
    )


def _count_rows(classified_df: DataFrame, is_valid: Column) -> DataFrame:
    watermark = F.timestamp_micros(
        F.nullif("watermark", F.lit(MIN_TIMESTAMP_SENTINEL))
    ).alias("watermark")
    conditions = (
        F.lit(True),
        is_valid,
        F.col("reason") == "future",
        F.col("reason") == "late",
    )
    count_exprs = (
        F.count_if(condition).alias(name)
        for name, condition in zip(_COUNT_COLUMNS, conditions)
    )
    return classified_df.groupBy("batch_start", watermark).agg(*count_exprs)
