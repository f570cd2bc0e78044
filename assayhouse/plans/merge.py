"""Upsert rows into a day-partitioned table that has one row per transaction.

The existing row for an id can be in any day, but only in that id's bucket. The id column of the
batch's buckets is scanned first, and only partitions with a match are read in full. A partition is
rewritten only if one of its rows is replaced; insert-only partitions have new files appended.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.times import HOUR, period_number
from assayhouse.operators.bloom import bloom_filter_by_keys
from assayhouse.operators.schema_checks import check_rows
from assayhouse.operators.silver import DEDUP_ORDER, clean
from assayhouse.plans.derived import refresh_derived
from assayhouse.schemas import (
    SILVER,
    STRING,
    TIMESTAMP,
    TRANSACTION_COLUMNS,
    TableSpec,
    optional,
    required_field,
)
from assayhouse.session import fits_broadcast
from assayhouse.sources.rewrite import DayRewrite, PostCommitHook
from assayhouse.sources.scratch import cached
from assayhouse.sources.warehouse import Table, Warehouse

MERGE_KEY = "transaction_id"

MERGE_REPORT = TableSpec(
    "silver_merge_report",
    (
        *TRANSACTION_COLUMNS,
        required_field("merge_action", STRING),
        optional("previous_timestamp", TIMESTAMP),
    ),
)


def merge(
    table: Table,
    batch: DataFrame,
    should_replace: Column,
    post_commit_hook: PostCommitHook,
    choose: Callable[[DataFrame], DataFrame] | None = None,
) -> bool:
    """Insert rows with new ids, and replace matched rows where ``should_replace`` is true.

    ``choose`` deduplicates the batch to one row per id; omit it if ids are already unique.
    ``should_replace`` compares the incoming row's columns with the ``stored`` struct. Returns
    whether the table changed. The merge is idempotent.
    """
    candidates = choose(batch) if choose else batch
    with DayRewrite(table, post_commit_hook) as rewrite:
        if not table.days():
            rewrite.fill(candidates)
            return bool(table.days())
        with _prefilter_stored_rows(table, batch) as existing:
            changes = _stage_changes(
                rewrite, _with_merge_action(candidates, existing, should_replace)
            )
        return _publish(rewrite, table, changes)


def merge_into_silver(warehouse: Warehouse, batch: DataFrame) -> None:
    """Incrementally update Silver and its derived tables. The result matches a full refresh."""
    post_commit_hook = partial(refresh_derived, warehouse)
    merge(
        warehouse.table(SILVER),
        batch,
        _should_replace_stored(),
        post_commit_hook,
        choose=clean,
    )


def upsert_silver(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Validate and upsert new Bronze rows, then store and return a per-id merge report.

    The report contains the post-merge Silver values, the ``merge_action`` (insert, replace or
    keep) and the pre-merge timestamp as ``previous_timestamp``.
    """
    check_rows(batch, SILVER)
    silver = warehouse.table(SILVER)
    is_unchanged = F.col("merge_action") == "keep"
    report_columns = {
        name: F.when(is_unchanged, F.col("stored")[name]).otherwise(F.col(name))
        for name in DEDUP_ORDER
    }
    report_columns["previous_timestamp"] = F.col("stored.timestamp")
    with DayRewrite(silver, partial(refresh_derived, warehouse)) as rewrite:
        with _prefilter_stored_rows(silver, batch) as existing:
            actions_df = _with_merge_action(
                clean(batch), existing, _should_replace_stored()
            )
            report = warehouse.store(
                MERGE_REPORT, actions_df.withColumns(report_columns)
            )
        stored = F.struct(F.col("previous_timestamp").alias("timestamp"))
        _publish(
            rewrite,
            silver,
            _stage_changes(rewrite, report.withColumn("stored", stored)),
        )
    return report


def _should_replace_stored() -> Column:
    """Test whether the incoming row sorts first by ``DEDUP_ORDER``, regardless of arrival order."""
    stored = F.struct(*(F.col("stored")[name].alias(name) for name in DEDUP_ORDER))
    return F.struct(*DEDUP_ORDER) < stored


@contextmanager
def _prefilter_stored_rows(table: Table, batch: DataFrame) -> Iterator[DataFrame]:
    """Yield a superset of the stored rows whose ids appear in the batch.

    A Bloom filter avoids shuffling the whole table. If the batch is too large for the filter to be
    selective, the lookup still shuffles only an id hash and a partition name per row. The lookup
    is skipped when the candidate partitions are small enough to broadcast.
    """
    partitions = table.partitions()
    if table.buckets > 1:
        buckets = {
            str(row[0])
            for row in batch.select(table.bucket_of_row()).distinct().collect()
        }
        partitions = {name for name in partitions if name.partition("/")[2] in buckets}
    if fits_broadcast(table.read(partitions)):
        yield table.read(partitions)
        return
    id_hash = F.xxhash64(MERGE_KEY).alias("id_hash")
    batch_hashes = batch.select(id_hash)
    id_index = table.scan(partitions).select(
        id_hash, table.scanned_partition().alias("partition")
    )
    candidates = bloom_filter_by_keys(id_index, batch_hashes, "id_hash")
    with cached(
        candidates.join(batch_hashes.distinct(), "id_hash", "left_semi")
    ) as matches:
        matched_partitions = [
            row.partition for row in matches.select("partition").distinct().collect()
        ]
        existing = table.read(matched_partitions).select("*", id_hash)
        yield bloom_filter_by_keys(existing, matches, "id_hash").drop("id_hash")


def _with_merge_action(
    candidates: DataFrame, existing: DataFrame, should_replace: Column
) -> DataFrame:
    """Add each candidate's matching ``stored`` row, if any, and its ``merge_action``."""
    action = (
        F.when(F.col("stored").isNull(), "insert")
        .when(should_replace, "replace")
        .otherwise("keep")
    )
    values = F.struct(*(name for name in existing.columns if name != MERGE_KEY))
    joined = candidates.join(
        existing.select(MERGE_KEY, values.alias("stored")), MERGE_KEY, "left"
    )
    return joined.withColumn("merge_action", action)


def _stage_changes(rewrite: DayRewrite, actions_df: DataFrame) -> DataFrame:
    return rewrite.stage(actions_df.filter(F.col("merge_action") != "keep"))


def _publish(rewrite: DayRewrite, table: Table, changes: DataFrame) -> bool:
    """Stage the unchanged rows of rewritten partitions and publish. Return False for a no-op."""
    is_update = F.col("merge_action") == "replace"
    hours = (
        F.collect_set(period_number(table.time_of_row(prefix), HOUR))
        for prefix in ("", "stored.")
    )
    summary = changes.agg(
        F.collect_set(table.partition_of_row()),
        F.collect_set(F.when(is_update, table.partition_of_row("stored."))),
        F.array_union(*hours),
    )
    target_partitions, stale_partitions, changed_hours = map(set, summary.first())
    if stale_partitions:
        rewrite.stage(
            table.read(stale_partitions).join(
                changes.filter(is_update), MERGE_KEY, "left_anti"
            )
        )
    if target_partitions:
        rewrite.publish(
            replace=stale_partitions,
            extend=target_partitions - stale_partitions,
            hours=changed_hours,
        )
    return bool(target_partitions)
