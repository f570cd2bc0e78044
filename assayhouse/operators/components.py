"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The steps rewire edges toward the minimum node of each component until every component is a star.
The edge count never increases, and a chain of n nodes converges in O(log n) steps.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.operators.skew import skew_join
from assayhouse.sources.scratch import materialize, workspace


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Root nodes have no row of their own in the output.
    """
    endpoint_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    steps = cycle([_large_star, _small_star])
    with workspace(pairs.sparkSession) as persist_result:
        edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
        while not _has_converged(edges):
            edges = materialize(next(steps)(edges).distinct())
        return persist_result(edges.toDF("node", "root"))


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(edges, _get_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _get_min_neighbours(edges, "high"), ["high"])
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("least").alias("low"))


def _has_converged(edges: DataFrame) -> bool:
    """Check whether all components are stars: every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "side", "node")
    is_unconverged = F.bool_or(F.col("side") == "high") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
