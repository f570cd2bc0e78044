"""Audits of Bronze cleaning: dropped rows, conflicting duplicates, and Gold restatements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayhouse.functions.amounts import amount_where, is_valid_amount
from assayhouse.functions.times import DAY, HOUR, period_number, period_start, utc_date
from assayhouse.operators.silver import DEDUP_ORDER, clean, filter_valid_amounts
from assayhouse.operators.skew import find_hot_keys, reduce_per_key
from assayhouse.schemas import TRANSACTION_FIELD_NAMES
from assayhouse.sources.inputs import read_bronze


def row_fates(bronze: DataFrame) -> DataFrame:
    """Count invalid, duplicate and retained Bronze rows by each row's own event date and type.

    Rows are shuffled once, by ID. The duplicate amount is summed directly rather than derived by
    subtracting two large totals. Only hot keys take a slower path that avoids task skew.
    """
    transactions = bronze.select(*TRANSACTION_FIELD_NAMES)
    if hot_keys := find_hot_keys(transactions, ["transaction_id"]):
        flagged = _flag_kept_rows(transactions.filter(~hot_keys.test)).unionByName(
            _flag_kept_distinct_rows(transactions.filter(hot_keys.test))
        )
    else:
        flagged = _flag_kept_rows(transactions)
    row_count = F.col("copies")
    kept_count = F.col("kept")
    is_valid = is_valid_amount(F.col("amount"))
    duplicate_count = F.when(is_valid, row_count - kept_count).otherwise(0)
    return flagged.groupBy(
        utc_date("timestamp").alias("event_date"), "transaction_type"
    ).agg(
        F.sum(row_count).alias("bronze_rows"),
        F.sum(row_count - duplicate_count - kept_count).alias("invalid_rows"),
        F.sum(duplicate_count).alias("duplicate_rows"),
        F.sum(kept_count).alias("silver_rows"),
        F.sum(duplicate_count * amount_where(is_valid)).alias("duplicate_amount"),
        F.sum(kept_count * amount_where(is_valid)).alias("silver_amount"),
    )


def conflicts(bronze: DataFrame) -> DataFrame:
    """Return IDs with conflicting valid records, their differing fields and the retained amount."""
    valid_records = filter_valid_amounts(bronze).select(*TRANSACTION_FIELD_NAMES)
    return reduce_per_key(valid_records, "transaction_id", _compare_versions).filter(
        F.col("versions") > 1
    )


def restatements(bronze: DataFrame) -> DataFrame:
    """Return the Gold hours whose transactions changed after their first midnight publication.

    Historical Silver snapshots are not rebuilt. An ID was published for a day if, by midnight, it
    had a record for that day and none for an earlier day. This needs only one row per ID and day.
    """
    valid_records = filter_valid_amounts(bronze).select(
        "transaction_id",
        F.struct(*DEDUP_ORDER).alias("copy"),
        period_number("timestamp", DAY).alias("day"),
        period_number("landed_at", DAY).alias("landed_day"),
    )
    entries = reduce_per_key(valid_records, "transaction_id", _first_and_final_entries)
    snapshot_columns = ("first", "final")
    hourly_totals = (
        entries.withColumn("moved", ~F.col("first").eqNullSafe(F.col("final")))
        .unpivot("moved", snapshot_columns, "side", "entry")
        .filter(F.col("entry").isNotNull())
        .select("moved", "side", "entry.*")
        .groupBy("transaction_type", "hour_window")
        .agg(
            F.bool_or("moved").alias("moved"),
            *_side_totals("first"),
            *_side_totals("final"),
        )
    )
    return hourly_totals.filter("moved").drop("moved")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid, duplicate and retained Bronze row counts per day and type."""
    return row_fates(read_bronze(spark, data_dir))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions for which deduplication silently picks one of several versions."""
    return conflicts(read_bronze(spark, data_dir))


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly totals restated by late or superseding rows after their first publication."""
    return restatements(read_bronze(spark, data_dir))


def _flag_kept_rows(df: DataFrame) -> DataFrame:
    """Add ``copies`` (always 1) and ``kept`` (1 if cleaning retains the row, otherwise 0)."""
    is_valid = is_valid_amount(F.col("amount"))
    dedup_window = Window.partitionBy("transaction_id").orderBy(
        is_valid.desc(), *DEDUP_ORDER
    )
    is_kept = is_valid & (F.row_number().over(dedup_window) == 1)
    return df.withColumns({"copies": F.lit(1), "kept": is_kept.cast("int")})


def _flag_kept_distinct_rows(df: DataFrame) -> DataFrame:
    """Compute ``copies`` and ``kept`` per distinct row, matching on all fields, not just the ID."""
    input_rows = df.withColumns({"copies": F.lit(1), "kept": F.lit(0)})
    cleaned_rows = clean(df).withColumns({"copies": F.lit(0), "kept": F.lit(1)})
    aggregates = (F.sum(name).alias(name) for name in ("copies", "kept"))
    return (
        input_rows.unionByName(cleaned_rows)
        .groupBy(*TRANSACTION_FIELD_NAMES)
        .agg(*aggregates)
    )


def _compare_versions(copies: DataFrame) -> DataFrame:
    versions = copies.groupBy(*TRANSACTION_FIELD_NAMES).count()
    differing_fields = (
        F.when(F.min(name) != F.max(name), name) for name in sorted(DEDUP_ORDER)
    )
    return versions.groupBy("transaction_id").agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("versions"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.min(F.struct(*DEDUP_ORDER))["amount"].alias("kept_amount"),
        F.concat_ws(",", *differing_fields).alias("differing_fields"),
    )


def _first_and_final_entries(copies: DataFrame) -> DataFrame:
    """Return the ``first`` published and the ``final`` Gold contribution per ID and day."""
    daily_candidates = copies.groupBy("transaction_id", "day").agg(
        F.min("copy").alias("least"),
        F.min(F.when(F.col("landed_day") <= F.col("day"), F.col("copy"))).alias(
            "least_in_time"
        ),
        F.min("landed_day").alias("landed_day"),
    )
    id_window = Window.partitionBy("transaction_id").orderBy("day")
    prior_days_window = id_window.rowsBetween(Window.unboundedPreceding, -1)
    superseded_day = F.min("landed_day").over(prior_days_window)
    was_published = superseded_day.isNull() | (superseded_day > F.col("day"))
    return daily_candidates.select(
        F.when(was_published, _gold_entry(F.col("least_in_time"))).alias("first"),
        F.when(superseded_day.isNull(), _gold_entry(F.col("least"))).alias("final"),
    )


def _gold_entry(record: Column) -> Column:
    """Project a record to the fields used by Gold, or return null if the record is null."""
    entry = F.struct(
        record["transaction_type"].alias("transaction_type"),
        period_start(record["timestamp"], HOUR).alias("hour_window"),
        record["amount"].alias("amount"),
    )
    return F.when(record.isNotNull(), entry)


def _side_totals(snapshot: str) -> list[Column]:
    in_snapshot = F.col("side") == snapshot
    return [
        F.count_if(in_snapshot).alias(f"{snapshot}_transactions"),
        F.sum(amount_where(in_snapshot)).alias(f"{snapshot}_amount"),
    ]
