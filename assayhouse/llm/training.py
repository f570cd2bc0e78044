"""Training data sampling for the lightweight models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayhouse.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size in bytes for a labelled training sample."""

    rows: int = 16_000
    text_bytes: int = 64 << 20


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a deterministic sample of distinct, untruncated texts with a boolean ``label``.

    ``labels`` has ``doc_id`` and ``label`` columns; labels other than 0 and 1 are ignored.
    Conflicting labels for a document or for identical texts are resolved by majority vote, with
    ties going to 1, so duplicates count as one example. The added ``draw`` column is a sort key
    that is independent of partitioning.
    """
    label = F.col("label").cast("int")
    sampled_labels = (
        labels.filter(label.isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.avg(label).alias("vote"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(limits.rows)
    )
    texts = materialize(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg((F.avg("vote") >= 0.5).alias("label"), F.min("draw").alias("draw"))
        .withColumns(
            {"draw": F.xxhash64("draw", "text"), "size": F.octet_length("text")}
        )
    )
    sizes = texts.filter(F.col("size") <= limits.text_bytes).select("draw", "size")
    within_limits = (
        sizes.orderBy("draw")
        .limit(limits.rows)
        .withColumn("total", F.sum("size").over(Window.orderBy("draw")))
        .filter(F.col("total") <= limits.text_bytes)
    )
    return texts.join(F.broadcast(within_limits), "draw", "left_semi").drop("size")
