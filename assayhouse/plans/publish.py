"""Publish transactions in bulk as JSON lines to a feed directory that the ingest job can read."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from assayhouse.operators.ledger import filter_inserts
from assayhouse.operators.messages import filter_accepted, encode, parse_messages
from assayhouse.schemas import (
    STRING,
    TRANSACTION_FIELD_NAMES,
    landing_table,
    optional,
    required_field,
)
from assayhouse.sources.feeds import append_to_feed, read_feed
from assayhouse.sources.files import StateFile, qualify_path, make_folder
from assayhouse.sources.inputs import LEDGER_CHANGES, read_bronze, read_input
from assayhouse.sources.scratch import temporary_copy
from assayhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PUBLISH_SKIPS = landing_table(
    "publish_skips",
    (
        optional("transaction_id", STRING),
        required_field("row", STRING),
        required_field("reason", STRING),
    ),
)
PUBLISHED_KEYS = landing_table(
    "published_keys",
    (required_field("feed", STRING), required_field("source_key", STRING)),
)

# Maximum tolerated lag of the feed's file timestamps behind this job's clock.
_CLOCK_SKEW_SECONDS = 3600

_RAW_MESSAGE_SCHEMA = (
    "transaction_id string, account_id string, amount double, transaction_type string, "
    "timestamp string"
)


def get_default_feed_path(warehouse: Warehouse) -> str:
    return f"{warehouse.location}/feed"


def publish(
    warehouse: Warehouse,
    transactions: DataFrame,
    feed: str,
    already_sent: DataFrame | None = None,
) -> None:
    """Append one message per row to ``feed``. Rows that cannot be sent are logged and skipped.

    Each ``payload`` in ``already_sent`` is already on the feed and suppresses one matching row.
    """
    encoded = encode(transactions)
    observation = Observation()
    is_skipped = F.col("reason").isNotNull()
    observed = encoded.observe(observation, F.count_if(is_skipped).alias("skips"))
    if already_sent is None:
        append_to_feed(observed.filter(~is_skipped), feed)
    else:
        append_to_feed(
            encoded.filter(~is_skipped).select("payload").exceptAll(already_sent), feed
        )
    skips = warehouse.table(PUBLISH_SKIPS)
    if already_sent is None and not observation.get["skips"]:
        return
    row_json = F.to_json(F.struct(*transactions.columns), {"timeZone": "UTC"})
    if num_skipped := skips.append(
        encoded.filter(is_skipped).select("*", row_json.alias("row"))
    ):
        log.warning("skipped %d rows; %s has their reasons", num_skipped, skips.name)


def publish_once(
    warehouse: Warehouse, transactions: DataFrame, key: str, feed: str
) -> None:
    """Publish idempotently, skipping rows whose unique ``key`` was already sent to this feed.

    Keys are recorded after their messages are written. If a run fails between those steps, the
    next run reads the messages added to the feed since then and sends only the remainder.
    """
    spark = warehouse.spark
    published = warehouse.table(PUBLISHED_KEYS)
    make_folder(spark, feed)
    key_cols = {
        "feed": F.lit(qualify_path(spark, feed)),
        "source_key": F.col(key).cast("string"),
    }
    unsent = transactions.withColumns(key_cols).join(
        published.read(), list(key_cols), "left_anti"
    )

    in_progress_marker = StateFile(spark, f"{published.staging_path}/publishing.json")
    already_sent = None
    if since := in_progress_marker.read():
        recent = read_feed(spark, feed).filter(F.unix_seconds("publish_time") >= since)
        already_sent = recent.select("payload")
    else:
        in_progress_marker.write(time.time() - _CLOCK_SKEW_SECONDS)
    with temporary_copy(unsent) as batch:
        publish(warehouse, batch.drop(*key_cols), feed, already_sent)
        published.append(batch.select(*key_cols))
    in_progress_marker.clear()


def new_ledger_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated ledger inserts. Updates and deletes are not published."""
    return filter_inserts(read_input(spark, data_dir, LEDGER_CHANGES)).distinct()


def publish_transaction_feed(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish the ledger's inserts, and return the feed's messages with their raw field values."""
    warehouse = Warehouse.open(spark, namespace)
    feed = get_default_feed_path(warehouse)
    publish(warehouse, new_ledger_transactions(spark, data_dir), feed)
    parsed_payload = F.from_json("payload", _RAW_MESSAGE_SCHEMA).alias("sent")
    return (
        read_feed(spark, feed)
        .select("payload", parsed_payload)
        .select("payload", "sent.*")
    )


def export_messages(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish all of Bronze to seed another environment, and return the rows it would ingest."""
    warehouse = Warehouse.open(spark, namespace)
    feed = get_default_feed_path(warehouse)
    publish(
        warehouse, read_bronze(spark, data_dir).select(*TRANSACTION_FIELD_NAMES), feed
    )
    return filter_accepted(parse_messages(read_feed(spark, feed))).select(
        *TRANSACTION_FIELD_NAMES
    )
