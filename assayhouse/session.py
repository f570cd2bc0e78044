"""SparkSession setup for the CLI, and sizing helpers that work with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These settings improve performance and usability; they do not affect results.
SETTINGS = {
    # Display timestamps in UTC, matching how they are stored.
    "spark.sql.session.timeZone": "UTC",
    # The default encoding has no statistics, which prevents row group skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every micro-batch rebuilds the same plans. These settings let it reuse generated code and
    # avoid capturing a Python call site for each column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, used as a proxy for cluster parallelism."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def fits_one_partition(df: DataFrame) -> bool:
    """Return whether ``df`` fits one shuffle partition even at eight times its estimated size."""
    spark = df.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    max_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    return 8 * _estimated_bytes(df) <= max_bytes


def build_session(
    app_name: str = "assayhouse", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource settings are left to ``spark-submit``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
