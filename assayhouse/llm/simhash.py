"""Near-duplicate detection with SimHash, using exact tiled comparison of fingerprints.

A tile holds distinct fingerprints with the same popcount. Hamming distances between two tiles are
computed (XOR and bit count) only if their popcounts differ by at most the radius.

Popcount pruning alone is still quadratic, so tiles are also bucketed (the ``lane`` column).
Fingerprints within the radius match on at least k of any ``radius + k`` bit bands, so hashing each
combination of k bands to a bucket gives no false negatives. To keep bucket size stable, the bucket
count grows with the corpus, and k grows once a band has too few distinct values to fill them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.batches import Columns, with_batch_columns
from assayhouse.llm.tables import document_key, join_by_document_key
from assayhouse.operators.components import find_connected_components
from assayhouse.operators.skew import skew_join
from assayhouse.sources.scratch import materialize, workspace

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash options. ``tile_size`` and ``lane_size`` (in fingerprints) only affect performance."""

    shingle_words: int = 3
    radius: int = 2
    tile_size: int = 512
    lane_size: int = 4096


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SimHashConfig.shingle_words
) -> DataFrame:
    """Add ``fingerprint``, the bits set in more than half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    forms a single shingle. Null texts and texts with no words get fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return {
            "fingerprint": [
                _fingerprint(text, shingle_words) for text in texts.to_pylist()
            ]
        }

    return with_batch_columns(docs, compute_fingerprints, "fingerprint long")


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within the Hamming radius are connected, and ``component_id`` is the component's
    minimum ``doc_id``. Texts with no words and duplicate rows are grouped like any others. Rows
    with a null ID still connect other rows; a component with only null IDs has a null component ID.
    """
    fingerprints = _materialize_fingerprints(docs, config)
    groups = _find_component_representatives(fingerprints, config).filter("has_company")
    return skew_join(fingerprints, groups, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate each near-duplicate group to one row with the lowest ID, keeping all columns."""
    groups = _find_component_representatives(
        _materialize_fingerprints(docs, config), config
    )
    return join_by_document_key(
        docs, groups.filter(F.col("first") == F.col("leader")).select("first.doc.*")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _materialize_fingerprints(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    keyed_docs = docs.select("doc_id", document_key().alias("doc"), "text")
    return materialize(with_fingerprints(keyed_docs, config.shingle_words).drop("text"))


def _find_component_representatives(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return each fingerprint's ``first`` document and component representative (``leader``)."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct("doc", "doc_id")).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    with workspace(fingerprints.sparkSession) as persist_result:
        edges = _tile_pairs(
            distinct_fingerprints.select("fingerprint"), config
        ).mapInArrow(
            partial(_compare_tiles, radius=config.radius), "one long, other long"
        )
        roots = find_connected_components(edges).toDF("fingerprint", "root")
        members = roots.union(roots.select("root", "root").distinct())
        components = distinct_fingerprints.join(members, "fingerprint").groupBy("root")
        representatives = materialize(components.agg(F.min("first").alias("best")))
        assignments = persist_result(skew_join(members, representatives, ["root"]))
    return distinct_fingerprints.join(assignments, "fingerprint", "left").select(
        "fingerprint",
        "first",
        F.coalesce("best", "first").alias("leader"),
        (F.col("best").isNotNull() | (F.col("copies") > 1)).alias("has_company"),
    )


def _lane_masks(radius: int, num_buckets: int) -> list[int]:
    """Return the cheapest mask set where fingerprints within ``radius`` match under at least one."""

    def estimate_cost(matching_bands: int) -> float:
        cardinality = 2 ** (64 * matching_bands / (radius + matching_bands))
        return math.comb(radius + matching_bands, matching_bands) * max(
            1, num_buckets / cardinality
        )

    matching_bands = min(range(1, radius + 2), key=estimate_cost)
    boundaries = [
        64 * band // (radius + matching_bands)
        for band in range(radius + matching_bands + 1)
    ]
    bands = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = list(map(sum, combinations(bands, matching_bands)))
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _tile_pairs(distinct_fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return pairs of tiles in the same bucket whose popcounts differ by at most the radius."""
    fingerprint = F.col("fingerprint")
    num_buckets = max(1, math.ceil(distinct_fingerprints.count() / config.lane_size))
    bucket_ids = [
        mask_index * num_buckets
        + F.pmod(F.xxhash64(fingerprint.bitwiseAND(mask)), F.lit(num_buckets))
        for mask_index, mask in enumerate(_lane_masks(config.radius, num_buckets))
    ]
    bucketed = distinct_fingerprints.select(
        fingerprint,
        F.bit_count(fingerprint).alias("ones"),
        F.explode(F.array(*bucket_ids)).alias("lane"),
    )
    # A cluster of similar texts skews one bucket. Split each (bucket, popcount) group into tiles of
    # about tile_size and distribute them individually, so tiles and tasks don't grow with the cluster.
    group_keys = ["lane", "ones"]
    tile_counts = materialize(
        bucketed.groupBy(*group_keys).agg(
            F.ceil(F.count("*") / config.tile_size).alias("pieces")
        )
    )
    tiles = materialize(
        skew_join(bucketed, tile_counts, group_keys)
        .groupBy(
            *group_keys, F.pmod(F.xxhash64(fingerprint), F.col("pieces")).alias("piece")
        )
        .agg(F.collect_list(fingerprint).alias("tile"))
    )
    probe_tiles = tiles.select(
        "lane",
        F.struct("ones", "piece").alias("home"),
        F.col("tile").alias("visitor"),
        F.explode(F.sequence("ones", F.col("ones") + config.radius)).alias("ones"),
    )
    candidate_pairs = (
        probe_tiles.join(tile_counts, group_keys)
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .filter(F.col("home") <= F.struct("ones", "piece"))
    )
    tile_keys = [*group_keys, "piece"]
    return (
        candidate_pairs.repartition(*tile_keys)
        .join(tiles, tile_keys)
        .select("visitor", "tile")
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges with the same connected components as each batch's pairs within ``radius``."""
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for probe_tile, tile in zip(batch["visitor"], batch["tile"]):
            left = probe_tile.values.to_numpy()
            right = tile.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            matches = np.stack([left[rows], right[columns]])
            matches = matches[:, matches[0] != matches[1]]
            edges.append(_to_star_edges(matches) if matches.size else matches)
        yield pa.record_batch(list(_to_star_edges(np.hstack(edges))), ["one", "other"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce an edge list to one edge from each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    return np.stack([nodes, nodes[parents]])[:, parents != np.arange(len(nodes))]
