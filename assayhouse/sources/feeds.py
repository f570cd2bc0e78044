"""File-based streaming sources: JSON Lines feeds and replays of stored tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from assayhouse.functions.times import floor_div
from assayhouse.session import shuffle_partitions
from assayhouse.sources import files
from assayhouse.sources.scratch import scratch_root

# Maximum bytes that one micro-batch reads from a backlog, per shuffle partition.
_BATCH_BYTES = 256 * 2**20

# An increment may have only a few files. Small row groups still let tasks read them in parallel.
_REPLAY_ROW_GROUP = 20_000


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader whose micro-batch size limit scales with cluster parallelism."""
    return spark.readStream.options(
        maxBytesPerTrigger=_BATCH_BYTES * shuffle_partitions(spark),
        # By default, Spark skips a newly added file that is over a week older than the newest one.
        maxFileAge="36500d",
    )


def append_to_feed(messages: DataFrame, feed: str) -> None:
    """Append one line per ``payload`` to a feed directory."""
    messages.select("payload").write.mode("append").text(feed)


def read_feed(spark: SparkSession, feed: str) -> DataFrame:
    return _as_deliveries(spark.read.text(feed))


def stream_feed(spark: SparkSession, feed: str) -> DataFrame:
    """Stream a feed's lines as message deliveries. The reader may start before the first write."""
    files.make_folder(spark, feed)
    return _as_deliveries(stream_reader(spark).text(feed))


def _as_deliveries(lines: DataFrame) -> DataFrame:
    """Convert text lines to topic messages with a synthetic message ID and publish time.

    A text file read in splits has no line numbers, so identical lines in one file are treated as
    redeliveries of one message: they share an ID, but each is still ingested.
    """
    return lines.select(
        F.xxhash64("_metadata.file_name", "value").alias("message_id"),
        F.col("_metadata.file_modification_time").alias("publish_time"),
        F.col("value").alias("payload"),
    )


def replay(
    rows: DataFrame, arrival_column: str, increments: int = 3
) -> Iterator[DataFrame]:
    """Replay stored rows as a stream, ordered by the timestamp in ``arrival_column``.

    Table files are unordered, so the rows are first partitioned into increments of equal duration.
    Each iteration moves the next increment into the source directory and yields the stream, which
    the caller drains.
    """
    spark = rows.sparkSession
    arrival_us = F.unix_micros(arrival_column)
    start_us, end_us = rows.agg(F.min(arrival_us), F.max(arrival_us)).first()
    if start_us is None:
        return
    increment = floor_div(arrival_us - start_us, (end_us - start_us) // increments + 1)

    replay_dir = files.ManagedFolder(spark, scratch_root(spark), "replay-")
    (
        rows.withColumn("increment", increment)
        .write.partitionBy("increment")
        .option("parquet.block.row.count.limit", _REPLAY_ROW_GROUP)
        .parquet(f"{replay_dir.path}/waiting")
    )
    files.make_folder(spark, f"{replay_dir.path}/arrived")
    reader = (
        stream_reader(spark).schema(rows.schema).option("recursiveFileLookup", "true")
    )
    stream = reader.parquet(f"{replay_dir.path}/arrived")
    for index in range(increments):
        staged_partition = f"waiting/increment={index}"
        if files.exists(spark, f"{replay_dir.path}/{staged_partition}"):
            replay_dir.move_inside(staged_partition, f"arrived/{index}")
            yield stream
