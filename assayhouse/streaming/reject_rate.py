"""Monitor the message stream for hours with a high validation failure rate."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.times import (
    HOUR,
    hour_range_filter,
    period_number,
    period_start,
)
from assayhouse.operators.messages import ACCEPTED, REJECT_REASONS, parse_messages
from assayhouse.plans.derived import recompute_totals
from assayhouse.schemas import (
    BIGINT,
    BOOLEAN,
    STRING,
    TIMESTAMP,
    TableSpec,
    required_field,
    summary_table,
)
from assayhouse.sources.inputs import TOPIC_MESSAGES, stream_input
from assayhouse.sources.rewrite import Changes
from assayhouse.sources.warehouse import Warehouse
from assayhouse.streaming.runner import MicroBatch, run_stream

MESSAGE_VERDICTS = TableSpec(
    "message_verdicts",
    (
        required_field("message_id", BIGINT),
        required_field("publish_time", TIMESTAMP),
        required_field("verdict", STRING),
    ),
    day_column="publish_date",
    day_of=("publish_time",),
)
REJECT_RATES = summary_table(
    "reject_rates",
    (
        required_field("publish_hour", TIMESTAMP),
        *(
            required_field(name, BIGINT)
            for name in ("messages", ACCEPTED, *REJECT_REASONS)
        ),
        required_field("alert", BOOLEAN),
    ),
    "publish_hour",
    day_column="publish_date",
)


def hourly_verdicts(verdicts: DataFrame, alert_share: float) -> DataFrame:
    """Count messages by publish hour and verdict, flagging reject rates above ``alert_share``."""
    counts_df = verdicts.groupBy(
        period_start("publish_time", HOUR).alias("publish_hour")
    ).agg(
        F.count("*").alias("messages"),
        *(
            F.count_if(F.col("verdict") == name).alias(name)
            for name in (ACCEPTED, *REJECT_REASONS)
        ),
    )
    reject_rate = (F.col("messages") - F.col(ACCEPTED)) / F.col("messages")
    return counts_df.withColumn("alert", reject_rate > alert_share)


def watch_reject_rate(
    warehouse: Warehouse,
    deliveries: DataFrame,
    every: str | None = None,
    alert_share: float = 0.1,
) -> None:
    """Track hourly reject rates, counting each message once however late it is redelivered.

    A redelivery keeps the original ``publish_time``, so each batch needs only the stored verdicts
    for its own hours, both to deduplicate and to recompute the counts.
    """
    verdicts_table = warehouse.table(MESSAGE_VERDICTS)
    rates_table = warehouse.table(REJECT_RATES)
    aggregate = partial(hourly_verdicts, alert_share=alert_share)

    def update_counts(batch: MicroBatch) -> None:
        day_hour_cols = (
            verdicts_table.partition_of_row(),
            period_number("publish_time", HOUR),
        )
        days, hours = batch.rows.agg(*map(F.collect_set, day_hour_cols)).first()
        existing_df = verdicts_table.read(days).filter(
            hour_range_filter("publish_time", hours)
        )
        verdicts_table.append(
            batch.rows.distinct().join(existing_df, "message_id", "left_anti")
        )
        # A failed attempt may have lost other hours of these days, so a retry recomputes full days.
        recompute_totals(
            rates_table,
            verdicts_table,
            aggregate,
            Changes(days, None if batch.first_tried else hours),
        )

    verdicts_df = parse_messages(deliveries).select(*MESSAGE_VERDICTS.names)
    run_stream(warehouse, "reject_rate", verdicts_df, update_counts, every)


def stream_reject_rate(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Process all available messages and return the verdict counts per hour."""
    warehouse = Warehouse.open(spark, namespace)
    watch_reject_rate(warehouse, stream_input(spark, data_dir, TOPIC_MESSAGES))
    return warehouse.table(REJECT_RATES).read()
