from __future__ import annotations

import random
from itertools import combinations
from unittest.mock import patch

import pytest
import xxhash
from pyspark.sql import functions as F

from assayhouse.llm import queries, simhash
from assayhouse.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_corpus_df,
    generate_text,
    read_stored_rows,
    split_words,
)


def compute_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def assign_connected_components(
    fingerprints: list[tuple], radius: int = 2
) -> list[tuple]:
    """Label each (id, fingerprint) with the minimum id in its connected component, by brute force."""
    unvisited, min_ids = {value for _, value in fingerprints}, {}
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                candidate
                for candidate in unvisited
                if (node ^ candidate).bit_count() <= radius
            }
            unvisited -= neighbors
            component.extend(neighbors)
        ids = (
            doc_id
            for doc_id, value in fingerprints
            if value in component and doc_id is not None
        )
        min_ids.update(dict.fromkeys(component, min(ids, default=None)))
    return [(doc_id, value, min_ids[value]) for doc_id, value in fingerprints]


def test_query_matches_brute_force(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    expected = assign_connected_components(
        [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    )
    assert_rows_equal(
        queries.simhash_groups(spark, small_dir),
        [
            (doc_id, f"{fingerprint:016x}", group_id)
            for doc_id, fingerprint, group_id in expected
        ],
    )


def test_edge_case_rows_match_brute_force(spark):
    long_text = generate_text(1, 40_000)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text.upper()} more", "TWO words"]
    rows = [
        *enumerate(texts, start=-2),
        (None, "one"),
        (None, "no id at all"),
        (1, "one"),
    ]
    expected = assign_connected_components(
        [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    )
    assert_rows_equal(
        near_duplicate_groups(create_corpus_df(spark, rows)),
        [
            (doc_id, to_signed_int64(fingerprint), group_id)
            for doc_id, fingerprint, group_id in expected
        ],
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("lanes", [1, 10**4, 10**8])
def test_lsh_masks_cover_all_pairs_within_radius_and_provide_enough_buckets(
    radius, lanes
):
    masks = [mask % 2**64 for mask in simhash._lane_masks(radius, lanes)]
    assert all(8 * 2 ** mask.bit_count() >= lanes for mask in masks)
    for bits in combinations([1 << bit for bit in range(64)], radius):
        assert not all(mask & sum(bits) for mask in masks)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("radius", "lanes"), [(2, 1), (3, 1), (2, 10**8)])
def test_small_tiles_preserve_components_with_chains_and_skewed_buckets(
    spark, monkeypatch, radius, lanes
):
    masks = simhash._lane_masks(radius, lanes)
    monkeypatch.setattr(simhash, "_lane_masks", lambda *_: masks)
    rng = random.Random(radius)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    hot_fingerprint = rng.getrandbits(64)
    fingerprints = [hot_fingerprint] * 100 + [
        flip_random_bits(hot_fingerprint, rng.randint(1, 4)) for _ in range(150)
    ]
    for chain_start in (0, 2**64 - 1, rng.getrandbits(64)):
        fingerprints.append(chain_start)
        for _ in range(40):
            fingerprints.append(
                flip_random_bits(fingerprints[-1], rng.randint(radius - 1, radius + 1))
            )
    rng.shuffle(fingerprints)

    def fake_with_fingerprints(docs, _):
        return docs.withColumn("fingerprint", F.col("text").cast("long"))

    docs = create_corpus_df(
        spark, enumerate(str(to_signed_int64(value)) for value in fingerprints)
    )
    with patch.object(simhash, "with_fingerprints", fake_with_fingerprints):
        groups_df = near_duplicate_groups(
            docs, SimHashConfig(radius=radius, tile_size=4, lane_size=50)
        )
    expected = assign_connected_components(list(enumerate(fingerprints)), radius)
    assert_rows_equal(
        groups_df.drop("fingerprint"),
        [(doc_id, group_id) for doc_id, _, group_id in expected],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 3000) for seed in range(4))
    rows = [
        (7, text_a),
        (3, f"{text_a} end"),
        (None, text_a),
        (5, text_b),
        (5, text_b),
        (5, text_c),
        (None, text_d),
        (None, text_d),
    ]
    docs = create_corpus_df(spark, rows).withColumn(
        "fingerprint", F.create_map(F.lit("a"), F.lit(1))
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [rows[1], rows[3], rows[5], rows[6]]
    )
