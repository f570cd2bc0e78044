"""Quarantine rejected messages, and replay those with known, repairable errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.operators.messages import (
    ACCEPTED,
    filter_accepted,
    parse_messages,
    repair_and_parse_messages,
    filter_rejected,
)
from assayhouse.operators.skew import skew_join
from assayhouse.plans.evolution import with_promoted_fields
from assayhouse.schemas import (
    BRONZE,
    STRING,
    TRANSACTION_FIELD_NAMES,
    landing_table,
    required_field,
)
from assayhouse.sources.inputs import TOPIC_MESSAGES, read_input
from assayhouse.sources.rewrite import DayRewrite
from assayhouse.sources.scratch import materialize
from assayhouse.sources.warehouse import Warehouse, distinct_days

MESSAGE_QUARANTINE = landing_table(
    "message_quarantine", (*TOPIC_MESSAGES.columns, required_field("reason", STRING))
)


def validate_and_quarantine(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Quarantine rejected messages, and return each message's verdict and delivery count."""
    # Only rejected messages need their payload after parsing, so avoid shuffling other payloads.
    payload = F.when(F.col("verdict") != ACCEPTED, F.col("payload")).alias("payload")
    messages = materialize(
        parse_messages(deliveries)
        .groupBy("message_id", "publish_time", "verdict", payload)
        .agg(F.count("*").alias("deliveries"))
    )
    warehouse.table(MESSAGE_QUARANTINE).append_new(
        filter_rejected(messages), "message_id"
    )
    return messages.select("message_id", "verdict", "deliveries")


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Move quarantined messages that are valid after repair to Bronze, and return them.

    Each message is written once, with its original payload, regardless of redeliveries. Bronze is
    written first, so an interruption loses no data and the rerun only cleans up the quarantine.
    """
    bronze = warehouse.table(BRONZE)
    quarantine = warehouse.table(MESSAGE_QUARANTINE)
    with DayRewrite(quarantine) as rewrite:
        quarantined = quarantine.read()
        messages = quarantined.filter(F.col("reason") != "malformed").select(
            *TOPIC_MESSAGES.names
        )
        recovered = materialize(
            filter_accepted(repair_and_parse_messages(messages.distinct()))
        )
        bronze_rows = with_promoted_fields(
            recovered.withColumnRenamed("payload", "data"), bronze
        )
        bronze.append_new(bronze_rows, "message_id")

        ids = recovered.select("message_id")
        rows_to_delete = skew_join(
            quarantined.drop("payload"), ids, ["message_id"], "left_semi"
        )
        if days := distinct_days(rows_to_delete, quarantine.day_of_row()):
            rewrite.stage(
                skew_join(quarantine.read(days), ids, ["message_id"], "left_anti")
            )
            rewrite.publish(days)
    return recovered.select(
        "message_id", *TRANSACTION_FIELD_NAMES, "amount_repaired", "timestamp_repaired"
    )


def validate_messages(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Validate every topic message against the message schema, and report rejection reasons."""
    return validate_and_quarantine(
        Warehouse.open(spark, namespace), read_input(spark, data_dir, TOPIC_MESSAGES)
    )


def replay_rejected_messages(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Quarantine the topic's rejected messages, then replay the repairable ones into Bronze."""
    warehouse = Warehouse.open(spark, namespace)
    rejected = filter_rejected(
        parse_messages(read_input(spark, data_dir, TOPIC_MESSAGES))
    )
    warehouse.table(MESSAGE_QUARANTINE).append_new(rejected.distinct(), "message_id")
    return replay_quarantine(warehouse)
