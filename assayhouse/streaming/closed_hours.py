"""Publish final totals exactly once for each hourly window.

The watermark follows the topic's publish time rather than the producers' event time, so producer
clock skew cannot close a window early, and lateness does not depend on micro-batch boundaries.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.times import HOUR, period_start
from assayhouse.operators.dedup import min_row_per_key
from assayhouse.operators.gold import hourly_totals
from assayhouse.operators.messages import filter_accepted, parse_messages
from assayhouse.operators.silver import DEDUP_ORDER, filter_valid_amounts
from assayhouse.schemas import (
    DECODED_MESSAGE_COLUMNS,
    GOLD_HOURLY,
    TRANSACTION_FIELD_NAMES,
    landing_table,
)
from assayhouse.sources.inputs import TOPIC_MESSAGES, stream_input
from assayhouse.sources.warehouse import Table, Warehouse
from assayhouse.streaming.in_order import run_in_order
from assayhouse.streaming.runner import MicroBatch

log = logging.getLogger(__name__)

CLOSED_HOURS = landing_table("gold_closed_hours", GOLD_HOURLY.columns)
LATE_MESSAGES = landing_table("late_messages", DECODED_MESSAGE_COLUMNS)


def hour_end() -> Column:
    """Return the end of a transaction's hourly window, in epoch microseconds."""
    return F.unix_micros(period_start("timestamp", HOUR)) + HOUR


def close_hours(
    batch: MicroBatch, totals_table: Table, on_time_df: DataFrame, watermark: int
) -> int:
    """Add rows to the open windows and publish totals for those ending at or before ``watermark``.

    Returns the number of rows published.
    """

    def deduplicate_per_hour(df: DataFrame) -> DataFrame:
        hourly_df = df.withColumn("hour", hour_end())
        return min_row_per_key(hourly_df, ["hour", "transaction_id"], DEDUP_ORDER).drop(
            "hour"
        )

    pending_df = batch.with_carried(on_time_df.select(*TRANSACTION_FIELD_NAMES))
    batch.carry(deduplicate_per_hour(pending_df.filter(hour_end() > watermark)))
    totals_df = hourly_totals(
        deduplicate_per_hour(pending_df.filter(hour_end() <= watermark))
    )
    return batch.append_once(
        totals_table, totals_df, ["transaction_type", "hour_window"]
    )


def publish_closed_hours(
    warehouse: Warehouse,
    deliveries: DataFrame,
    every: str | None = None,
    grace: int = HOUR,
) -> None:
    """Append a window's totals once any message's publish time reaches its end plus ``grace``.

    Messages published from then on, or arriving after their window has closed, are routed to the
    late messages table. Only transactions in open windows are kept as state between batches.
    """
    totals_table = warehouse.table(CLOSED_HOURS)
    late_table = warehouse.table(LATE_MESSAGES)

    def process_batch(batch: MicroBatch) -> None:
        previous_time, current_time = batch.advance_clock("publish_time")
        is_late = hour_end() + grace <= F.greatest(
            F.unix_micros("publish_time"), F.lit(previous_time)
        )
        valid_df = filter_valid_amounts(filter_accepted(batch.rows))
        late_count = batch.append_once(late_table, valid_df.filter(is_late).distinct())
        published_count = close_hours(
            batch, totals_table, valid_df.filter(~is_late), current_time - grace
        )
        log.info(
            "batch %d: %d totals published, %d late messages",
            batch.number,
            published_count,
            late_count,
        )

    parsed_df = parse_messages(deliveries).drop("payload")
    run_in_order(
        warehouse, "closed_hours", parsed_df, "publish_time", process_batch, every
    )


def stream_gold_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available messages in publish order and return the totals of closed windows."""
    warehouse = Warehouse.open(spark)
    publish_closed_hours(warehouse, stream_input(spark, data_dir, TOPIC_MESSAGES))
    return warehouse.table(CLOSED_HOURS).read().select(*CLOSED_HOURS.names)
