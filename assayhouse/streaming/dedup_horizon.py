"""Streaming deduplication within a time horizon, with append-only output and bounded state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayhouse.functions.times import HOUR, period_number
from assayhouse.operators.dedup import min_row_per_key
from assayhouse.operators.messages import filter_accepted, parse_messages
from assayhouse.operators.silver import DEDUP_ORDER, filter_valid_amounts
from assayhouse.schemas import DECODED_MESSAGE_COLUMNS, landing_table
from assayhouse.sources.inputs import TOPIC_MESSAGES, stream_input
from assayhouse.sources.warehouse import Warehouse
from assayhouse.streaming.in_order import run_in_order
from assayhouse.streaming.runner import MicroBatch

FORWARDED = landing_table("forwarded_transactions", DECODED_MESSAGE_COLUMNS)


def forward_without_repeats(
    warehouse: Warehouse,
    deliveries: DataFrame,
    every: str | None = None,
    horizon: int = HOUR,
) -> None:
    """Forward a message unless its transaction ID was published within the preceding ``horizon``.

    Unlike ``dropDuplicatesWithinWatermark``, a dropped duplicate also resets the ID's expiry. IDs
    that have been inactive for longer than ``horizon`` are evicted from state.
    """
    forwarded_table = warehouse.table(FORWARDED)

    def deduplicate_batch(batch: MicroBatch) -> None:
        _, max_publish_micros = batch.advance_clock("publish_time")
        publish_micros = F.unix_micros("publish_time")
        seen_df = batch.rows.select("transaction_id", publish_micros.alias("last_seen"))

        # Periods are one horizon long, so all but an ID's first message in a period are duplicates.
        # The window then sorts only one row per ID and period, even for hot keys.
        first_per_period_df = min_row_per_key(
            batch.rows.withColumn("period", period_number("publish_time", horizon)),
            ["transaction_id", "period"],
            ["publish_time", "message_id", *DEDUP_ORDER],
            F.max(publish_micros).alias("period_last"),
        )
        prev_seen = F.lag("period_last").over(
            Window.partitionBy("transaction_id").orderBy("period")
        )
        gaps_df = first_per_period_df.join(
            batch.carried(seen_df), "transaction_id", "left"
        ).withColumn("silence", publish_micros - F.greatest(prev_seen, "last_seen"))
        is_new = F.col("silence").isNull() | (F.col("silence") > horizon)
        batch.append_once(forwarded_table, gaps_df.filter(is_new))

        active_df = batch.with_carried(seen_df).filter(
            F.col("last_seen") >= max_publish_micros - horizon
        )
        batch.carry(
            active_df.groupBy("transaction_id").agg(
                F.max("last_seen").alias("last_seen")
            )
        )

    valid_df = filter_valid_amounts(filter_accepted(parse_messages(deliveries))).drop(
        "payload"
    )
    run_in_order(
        warehouse, "dedup_horizon", valid_df, "publish_time", deduplicate_batch, every
    )


def stream_dedup_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all available messages in publish order and return those forwarded."""
    warehouse = Warehouse.open(spark)
    forward_without_repeats(warehouse, stream_input(spark, data_dir, TOPIC_MESSAGES))
    return warehouse.table(FORWARDED).read().select(*FORWARDED.names)
