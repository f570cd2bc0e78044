"""Detect duplicates that deduplication misses because their transaction ids differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.times import MINUTE, micros_between
from assayhouse.operators.components import find_connected_components
from assayhouse.operators.ordered import ordered_groups
from assayhouse.operators.silver import DEDUP_ORDER, filter_valid_amounts, read_clean
from assayhouse.operators.skew import skew_join
from assayhouse.schemas import TRANSACTION_FIELD_NAMES
from assayhouse.sources.inputs import read_bronze
from assayhouse.sources.scratch import materialize


def repeat_charges(silver: DataFrame, within: int = MINUTE) -> DataFrame:
    """Return transactions that closely follow another with the same account, type and amount."""
    charge_groups = ordered_groups(
        silver,
        ["account_id", "transaction_type", "amount"],
        ["timestamp", "transaction_id"],
    )
    lagged_df = charge_groups.with_previous(
        "previous", "transaction_id", "timestamp"
    ).rows.select(
        *TRANSACTION_FIELD_NAMES,
        F.col("previous.transaction_id").alias("previous_id"),
        micros_between("previous.timestamp", "timestamp").alias("gap_us"),
    )
    return lagged_df.filter(F.col("gap_us") <= within)


def id_clusters(bronze: DataFrame) -> DataFrame:
    """Cluster transaction ids that are transitively linked by rows differing only in id.

    Each id in a cluster of two or more is labelled with the cluster's minimum id and size. Ids
    with identical content get an edge to their minimum id (the anchor) instead of pairwise edges.
    Only ids with multiple anchors link anchors together, so the iterative connected-components
    step processes only those transitive links.
    """
    content_columns = list(DEDUP_ORDER)
    valid_df = filter_valid_amounts(bronze).select(*TRANSACTION_FIELD_NAMES)
    anchors_df = materialize(
        valid_df.groupBy(*content_columns)
        .agg(
            F.min("transaction_id").alias("anchor"),
            F.max("transaction_id").alias("greatest"),
        )
        .filter(F.col("anchor") != F.col("greatest"))
        .drop("greatest")
    )
    edges_df = materialize(
        skew_join(valid_df, anchors_df, content_columns)
        .drop(*content_columns)
        .distinct()
    )
    members_df = materialize(
        edges_df.groupBy("transaction_id").agg(F.min("anchor").alias("node"))
    )
    components_df = find_connected_components(
        skew_join(edges_df, members_df, ["transaction_id"]).select("anchor", "node")
    )

    labelled_df = materialize(
        skew_join(members_df, components_df, ["node"], "left").select(
            "transaction_id", F.coalesce("root", "node").alias("cluster_id")
        )
    )
    cluster_sizes_df = labelled_df.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return skew_join(labelled_df, cluster_sizes_df, ["cluster_id"]).select(
        *labelled_df.columns, "cluster_size"
    )


def repeat_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely double charges among the cleaned transactions."""
    return repeat_charges(materialize(read_clean(spark, data_dir)))


def duplicate_id_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of ids that represent a single transaction resent by a retry loop."""
    return id_clusters(read_bronze(spark, data_dir))
