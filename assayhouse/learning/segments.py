"""Account clustering by transaction type mix and typical amount."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.operators.silver import read_clean
from assayhouse.schemas import KNOWN_TYPES
from assayhouse.sources.scratch import materialize


def account_profiles(silver: DataFrame) -> DataFrame:
    """Return the share of each known transaction type and the mean log10 amount per account."""
    txn_type = F.col("transaction_type")
    return silver.groupBy("account_id").agg(
        *(
            F.avg((txn_type == t).cast("int")).alias(f"{t.lower()}_share")
            for t in KNOWN_TYPES
        ),
        F.avg(F.log10("amount")).alias("mean_log_amount"),
    )


def segment_accounts(silver: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Cluster all accounts with k-means and return each account's profile and ``segment``.

    Features are not scaled: a 10x difference in amount contributes about as much distance as a
    completely different type mix.
    """
    profiles = materialize(account_profiles(silver))
    feature_cols = profiles.drop("account_id").columns
    # KMeans needs at least two distinct points.
    if not any(
        profiles.agg(*(F.min(name) < F.max(name) for name in feature_cols)).first()
    ):
        return profiles.withColumn("segment", F.lit(0))
    points = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        profiles
    )
    model = KMeans(
        k=segments, seed=seed, maxIter=30, tol=1e-3, predictionCol="segment"
    ).fit(points)
    return model.transform(points).drop("features")


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to one of five segments."""
    return segment_accounts(read_clean(spark, data_dir))
