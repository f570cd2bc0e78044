"""Sketch-based approximations for queries whose exact results would require a full shuffle."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.times import calendar_periods, midnight, utc_date
from assayhouse.operators.bloom import BloomLayout
from assayhouse.operators.silver import filter_valid_amounts, read_clean
from assayhouse.schemas import BIGINT, BINARY, DATE, STRING, TableSpec, required_field
from assayhouse.sources.inputs import read_bronze
from assayhouse.sources.warehouse import Warehouse

ACCOUNT_SKETCHES = TableSpec(
    "active_account_sketches",
    (
        required_field("event_date", DATE),
        required_field("transaction_type", STRING),
        required_field("total_transactions", BIGINT),
        required_field("accounts", BINARY),
    ),
)
SEEN_IDS = TableSpec(
    "seen_id_filter",
    (
        required_field("words", BIGINT),
        required_field("word", BIGINT),
        required_field("bits", BIGINT),
    ),
)

AMOUNT_PERCENTILES = (1, 25, 50, 75, 95, 99)
HOT_KEY_COLUMNS = ("account_id", "transaction_id")

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error under 1%.
_HLL_LG_CONFIG_K = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4_000
# About 21 Bloom filter bits per id, for a false positive rate below 0.2%.
_IDS_PER_WORD = 3
_BITS_PER_ID = 7
# Frequent-items sketches are merged in this many groups first, so no task reads all of them.
_MERGE_GROUPS = 256


def store_account_sketches(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Store one HyperLogLog sketch of the active accounts per day and type."""
    # Hash the ids first: the sketch ignores empty strings, but an empty account id must count.
    account_sketch = F.hll_sketch_agg(F.xxhash64("account_id"), _HLL_LG_CONFIG_K)
    daily_df = silver.groupBy(
        utc_date("timestamp").alias("event_date"), "transaction_type"
    ).agg(F.count("*").alias("total_transactions"), account_sketch.alias("accounts"))
    return warehouse.store(ACCOUNT_SKETCHES, daily_df)


def active_accounts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct accounts per type by day, week and month from the daily sketches alone."""
    periods_df = sketches_df.select("*", calendar_periods(F.col("event_date")))
    return periods_df.groupBy("grain", "period_start", "transaction_type").agg(
        F.sum("total_transactions").alias("total_transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts"),
    )


def amount_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate amount percentiles per type. Results are observed amounts, never interpolated."""
    probabilities = [percentile / 100 for percentile in AMOUNT_PERCENTILES]
    quantiles_df = silver.groupBy("transaction_type").agg(
        F.count("*").alias("total_transactions"),
        F.lit(list(AMOUNT_PERCENTILES)).alias("percentile"),
        F.percentile_approx("amount", probabilities, _QUANTILE_ACCURACY).alias(
            "amount"
        ),
    )
    percentile_amounts = F.inline(F.arrays_zip("percentile", "amount"))
    return quantiles_df.select(
        "transaction_type", "total_transactions", percentile_amounts
    ).select("transaction_type", "percentile", "total_transactions", "amount")


def hot_keys(bronze: DataFrame, one_in: int = 500) -> DataFrame:
    """Find account and transaction ids that appear in at least 1 / ``one_in`` of the rows.

    Runs in a single pass without shuffling input rows. A frequent-items sketch of m values has an
    error of at most 3.5 / m of the row count. The sketch is sized to keep that under 25% of the
    threshold, so a cutoff at 75% finds every value at the threshold and none below half of it.
    """
    max_items_tracked = 16 * one_in
    merge_group = (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
    keys_df = bronze.select(*HOT_KEY_COLUMNS, merge_group)
    sketches_df = (
        keys_df.unpivot("group", HOT_KEY_COLUMNS, "column_name", "value")
        .groupBy("column_name", "group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "summary"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(summary, {max_items_tracked})").alias(
                "summary"
            ),
        )
    )
    frequent_items = F.inline(F.expr(f"approx_top_k_estimate(summary, {2 * one_in})"))
    return (
        sketches_df.select("column_name", "rows", frequent_items)
        .filter(F.col("count") * one_in >= 0.75 * F.col("rows"))
        .select(
            "column_name",
            F.col("item").alias("key_value"),
            F.col("count").alias("estimated_rows"),
        )
    )


def store_seen_ids(warehouse: Warehouse, history_df: DataFrame) -> None:
    """Store a Bloom filter of the transaction ids in ``history_df``, sized by its row count."""
    layout = BloomLayout(history_df.count() // _IDS_PER_WORD + 1, _BITS_PER_ID)
    bloom_df = layout.build(history_df, "transaction_id")
    warehouse.table(SEEN_IDS).overwrite(
        bloom_df.withColumn("words", F.lit(layout.words).cast(BIGINT))
    )


def screen_batch(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Count a batch's rows per id and check each id against the stored Bloom filter.

    An id is definitely new when ``maybe_seen`` is false.
    """
    bloom_df = warehouse.table(SEEN_IDS).read()
    first_row = bloom_df.first()
    layout = BloomLayout(first_row.words if first_row else 1, _BITS_PER_ID)
    id_counts_df = batch_df.groupBy("transaction_id").agg(
        F.count("*").alias("batch_rows")
    )
    maybe_seen = layout.may_hold(F.col("bits"), "transaction_id").eqNullSafe(True)
    joined_df = id_counts_df.withColumn("word", layout.word("transaction_id")).join(
        bloom_df, "word", "left"
    )
    return joined_df.select(*id_counts_df.columns, maybe_seen.alias("maybe_seen"))


def approx_active_accounts(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Store the daily account sketches and estimate active accounts from them."""
    warehouse = Warehouse.open(spark, namespace)
    return active_accounts(
        store_account_sketches(warehouse, read_clean(spark, data_dir))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the tails of each type's amount distribution."""
    return amount_quantiles(read_clean(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys in Bronze, such as those from a runaway producer or a placeholder id."""
    return hot_keys(read_bronze(spark, data_dir))


def seen_id_screen(
    spark: SparkSession,
    data_dir: str,
    batch_start: date = date(2024, 3, 18),
    namespace: str | None = None,
) -> DataFrame:
    """Check valid rows landed on or after ``batch_start`` against a Bloom filter of earlier ids."""
    warehouse = Warehouse.open(spark, namespace)
    valid_df = filter_valid_amounts(read_bronze(spark, data_dir))
    is_history = F.col("landed_at") < midnight(batch_start)
    store_seen_ids(warehouse, valid_df.filter(is_history))
    return screen_batch(warehouse, valid_df.filter(~is_history))
