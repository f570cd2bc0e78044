"""Compact small files from continuous appends into a few per day, leaving the data unchanged."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.schemas import BRONZE
from assayhouse.sources.rewrite import DayRewrite
from assayhouse.sources.scratch import materialize
from assayhouse.sources.warehouse import Table, Warehouse

TARGET_FILE_BYTES = 256 * 2**20


def files_per_day(table: Table) -> DataFrame:
    """Return the number of non-empty ``files`` and their total ``bytes`` per ``day`` partition."""
    day = F.col(table.spec.day_column).alias("day")
    files_df = (
        table.scan()
        .select(day, "_metadata.file_name", "_metadata.file_size")
        .distinct()
    )
    return files_df.groupBy("day").agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(
    table: Table, before: date | None = None, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact day partitions older than ``before`` with at least twice their target file count.

    ``before`` defaults to today, whose partition is still receiving appends. Returns the
    pre-compaction ``files_per_day`` statistics.
    """
    before = before or datetime.now(timezone.utc).date()
    with DayRewrite(table) as rewrite:
        stats_df = materialize(files_per_day(table))
        is_fragmented = F.col("files") >= 2 * table.buckets * F.col("needed")
        plan_df = (
            stats_df.withColumn(
                "needed", F.ceil(F.col("bytes") / (file_bytes * table.buckets))
            )
            .filter(is_fragmented & (F.col("day") < before.isoformat()))
            .select(F.col("day").alias(table.spec.day_column), "needed")
        )
        target_counts = dict(
            plan_df.select(
                F.col(table.spec.day_column).cast("string"), "needed"
            ).collect()
        )
        if target_counts:
            # Assign output files by source file split, not by row, so duplicates cannot cause skew.
            # The plan is safe to broadcast: it has one row per partition and was just collected.
            source_hash = F.xxhash64(
                "_metadata.file_name", "_metadata.file_block_start"
            )
            source_df = table.scan(target_counts).withColumn("source", source_hash)
            joined_df = source_df.join(F.broadcast(plan_df), table.spec.day_column)
            staged_df = rewrite.stage(
                joined_df.withColumn("new_file", F.pmod("source", "needed"))
            )
            compacted_df = staged_df.repartition(
                sum(target_counts.values()), table.spec.day_column, "new_file"
            )
            rewrite.publish(target_counts, arranged=compacted_df)
    return stats_df


def compact_and_profile_bronze(
    warehouse: Warehouse, before: date | None = None
) -> DataFrame:
    """Compact Bronze and return a profile per landing date, with file counts before and after."""
    bronze = warehouse.table(BRONZE)
    before_df = compact(bronze, before).select(
        "day", F.col("files").alias("files_before")
    )
    after_df = files_per_day(bronze).select("day", F.col("files").alias("files_after"))
    profile_df = (
        bronze.scan()
        .groupBy(F.col("landed_date").alias("day"))
        .agg(
            F.count("*").alias("total_rows"),
            F.count_distinct("transaction_id").alias("distinct_ids"),
            F.sum(F.coalesce(F.octet_length("data"), F.lit(0))).alias("data_bytes"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
    return (
        profile_df.join(before_df, "day")
        .join(after_df, "day")
        .withColumnRenamed("day", "landed_date")
    )
