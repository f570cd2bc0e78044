"""Reconcile the ledger and message streams to detect failed and delayed publishes.

A stream-stream join would pair every insert of a hot key with every message for that key. Instead,
messages are aggregated into sightings: the first and last publish time per ID and short period.
Each insert then looks up one row. Only pending inserts are kept in state between batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.times import DAY, MINUTE, period_number, utc_date
from assayhouse.operators.bloom import bloom_filter_by_keys
from assayhouse.operators.ledger import filter_inserts
from assayhouse.operators.messages import filter_accepted, parse_messages
from assayhouse.operators.skew import skew_join
from assayhouse.schemas import BIGINT, STRING, TIMESTAMP, TableSpec, required_field
from assayhouse.sources.inputs import LEDGER_CHANGES, TOPIC_MESSAGES, stream_input
from assayhouse.sources.warehouse import Warehouse, distinct_days
from assayhouse.streaming.in_order import run_in_order
from assayhouse.streaming.runner import MIN_TIMESTAMP_SENTINEL, MicroBatch

SIGHTINGS = TableSpec(
    "message_sightings",
    (
        required_field("transaction_id", STRING),
        required_field("first_seen", TIMESTAMP),
        required_field("last_seen", TIMESTAMP),
    ),
    day_column="publish_date",
    day_of=("first_seen",),
)
UNPUBLISHED = TableSpec(
    "unpublished_commits",
    (
        required_field("change_id", BIGINT),
        required_field("transaction_id", STRING),
        required_field("committed_at", TIMESTAMP),
    ),
    day_column="commit_date",
    day_of=("committed_at",),
)


def watch_publishes(
    warehouse: Warehouse,
    changes: DataFrame,
    deliveries: DataFrame,
    every: str | None = None,
    tolerance: int = 10 * MINUTE,
    ledger_disorder: int | None = None,
) -> None:
    """Write one alert per insert without an accepted message within ``tolerance`` of its commit.

    An insert is evaluated once any message is published more than ``tolerance`` after it. The
    ledger may lead or lag the message stream by any amount.

    Set ``ledger_disorder`` if no insert can arrive more than that far behind the latest commit;
    sightings that can no longer match are then dropped. Without this lateness bound, any sighting
    may be needed, so all are retained. A batch reads only those close in time to its inserts.
    """
    if not 0 < tolerance <= DAY:
        raise ValueError("the tolerance must be above zero and at most a day")
    sightings_table = warehouse.table(SIGHTINGS)
    alerts_table = warehouse.table(UNPUBLISHED)

    def reconcile_batch(batch: MicroBatch) -> None:
        _, max_publish_micros = batch.advance_clock("publish_time")
        # Duplicate sightings do not affect the result, so a plain append is safe to retry.
        sightings_table.append(
            _summarize_sightings(filter_accepted(batch.rows), tolerance)
        )

        new_commits_df = batch.rows.filter(F.col("change_id").isNotNull()).select(
            *UNPUBLISHED.names
        )
        pending_df = batch.with_carried(new_commits_df)
        commit_micros = F.unix_micros("committed_at")
        batch.carry(
            pending_df.filter(
                commit_micros + tolerance >= max_publish_micros
            ).distinct()
        )

        due_df = pending_df.filter(commit_micros + tolerance < max_publish_micros)
        lookup_times = (
            F.timestamp_micros(commit_micros + offset * tolerance)
            for offset in (-1, 0, 1)
        )
        if days := distinct_days(due_df, *map(utc_date, lookup_times)):
            bounds = due_df.agg(
                F.min(commit_micros) - 2 * tolerance, F.max(commit_micros) + tolerance
            ).first()
            is_in_range = F.col("first_seen").between(
                *map(F.timestamp_micros, map(F.lit, bounds))
            )
            candidates_df = bloom_filter_by_keys(
                sightings_table.read(days).filter(is_in_range), due_df, "transaction_id"
            )
            unmatched_df = _find_unmatched_commits(
                due_df, candidates_df, tolerance
            ).distinct()
            alerts_table.append(
                unmatched_df.join(alerts_table.read(days), "change_id", "left_anti")
            )

        if ledger_disorder is not None:
            (max_commit_micros,) = new_commits_df.agg(F.max(commit_micros)).first()
            commit_watermark = min(
                max_publish_micros - tolerance,
                (max_commit_micros or MIN_TIMESTAMP_SENTINEL) - ledger_disorder,
            )
            sightings_table.drop_days_before((commit_watermark - 2 * tolerance) // DAY)

    messages_df = parse_messages(deliveries).select(
        "transaction_id", "publish_time", "verdict"
    )
    commits_df = filter_inserts(changes).select(*UNPUBLISHED.names)
    combined_df = commits_df.unionByName(messages_df, allowMissingColumns=True)
    order_col = F.coalesce("publish_time", "committed_at")
    run_in_order(
        warehouse, "unpublished", combined_df, order_col, reconcile_batch, every
    )


def stream_unpublished_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all available changes and messages, and return the inserts that raised alerts."""
    warehouse = Warehouse.open(spark)
    streams = (
        stream_input(spark, data_dir, spec) for spec in (LEDGER_CHANGES, TOPIC_MESSAGES)
    )
    watch_publishes(warehouse, *streams)
    return warehouse.table(UNPUBLISHED).read()


def _summarize_sightings(messages_df: DataFrame, period_micros: int) -> DataFrame:
    return messages_df.groupBy(
        "transaction_id", period_number("publish_time", period_micros)
    ).agg(
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    )


def _find_unmatched_commits(
    commits_df: DataFrame, sightings_df: DataFrame, tolerance: int
) -> DataFrame:
    """Return commits with no matching message published within ``tolerance``.

    The period length equals the tolerance, so a sighting covers all of its own period, the start
    of the next and the end of the previous one.
    """

    def to_period(time_col: str) -> Column:
        return period_number(time_col, tolerance)

    offset = F.col("step")
    coverage_df = (
        sightings_df.withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy("transaction_id", (to_period("first_seen") + offset).alias("period"))
        .agg(
            F.max(F.when(offset >= 0, F.unix_micros("last_seen") + tolerance)).alias(
                "covered_until"
            ),
            F.min(F.when(offset < 0, F.unix_micros("first_seen") - tolerance)).alias(
                "covered_from"
            ),
        )
    )
    commit_micros = F.unix_micros("committed_at")
    is_covered = (commit_micros <= F.col("covered_until")) | (
        commit_micros >= F.col("covered_from")
    )
    keyed_commits_df = commits_df.withColumn("period", to_period("committed_at"))
    joined_df = skew_join(
        keyed_commits_df, coverage_df, ["transaction_id", "period"], "left"
    )
    return joined_df.filter(~is_covered.eqNullSafe(True)).select(*commits_df.columns)
