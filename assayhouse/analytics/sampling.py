"""Reproducible, exact-size random sampling stratified by transaction type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayhouse.functions.times import floor_div
from assayhouse.operators.silver import read_clean
from assayhouse.sources.scratch import materialize

# Hashes are uniform over 2**16 range buckets, so even the largest type is split evenly.
_RANGE_BITS = 16


def sample_by_type(silver: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Sample ceil(n / ``one_in``) rows from each type with n rows, adding n as ``type_rows``.

    Selects the rows with the lowest hash of id and seed. To avoid sorting a whole type, a histogram
    of the hashes identifies the buckets that contribute to the sample, and only their rows are
    ranked, within each bucket.
    """
    sample_hash = F.xxhash64("transaction_id", F.lit(seed).cast("bigint"))
    hashed_df = silver.withColumns(
        {"lot": sample_hash, "range": F.shiftright(sample_hash, 64 - _RANGE_BITS)}
    )
    bucket_keys = ["transaction_type", "range"]

    type_window = Window.partitionBy("transaction_type")
    type_rows = F.sum("count").over(type_window)
    preceding_rows = F.sum("count").over(type_window.orderBy("range")) - F.col("count")
    remaining_quota = floor_div(type_rows + one_in - 1, one_in) - preceding_rows
    buckets_df = (
        hashed_df.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys, type_rows.alias("type_rows"), remaining_quota.alias("places")
        )
    )
    selected_buckets_df = materialize(buckets_df.filter(F.col("places") > 0))

    rank = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("lot", "transaction_id")
    )
    ranked_df = hashed_df.join(selected_buckets_df, bucket_keys).withColumn(
        "rank", rank
    )
    return ranked_df.filter(F.col("rank") <= F.col("places")).select(
        *silver.columns, "type_rows"
    )


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample 1% of each type's cleaned transactions for manual audit."""
    return sample_by_type(materialize(read_clean(spark, data_dir)), seed=seed)
