"""Sample sources to target weights using the cube method (Deville and Tillé, 2004).

With a sampling rate of 1.4, every document in a source is included once, plus a second time with
probability 0.4. The *flight phase* runs an unbiased random walk on these inclusion probabilities,
preserving the source's expected word and document counts, until nearly all are 0 or 1. The
*landing phase* rounds the remaining few to get as close to the target as possible.

The flight phase runs on blocks of bounded size, and the undecided documents of several blocks are
merged into one block for the next pass. As a result, no single task has to process a large source
or a heavily duplicated row. Block assignment and random draws depend only on the documents and the
seed, not on the input partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.batches import with_batch_columns
from assayhouse.llm.tables import document_key, join_by_document_key, temp_column_name
from assayhouse.llm.words import TokenizedTexts
from assayhouse.operators.ordered import ordered_groups
from assayhouse.operators.skew import skew_join
from assayhouse.sources.scratch import materialize

# Maximum number of documents in the landing phase, which enumerates every possible rounding.
_LANDING_SIZE = 12
# Flight steps reserved for the longest documents, which the landing phase could not offset.
_MAX_LONGEST_DOC_STEPS = 32
_TOLERANCE = 1e-9

# Adds ``weight`` to a DataFrame with one row per ``source``. Null or negative weights count as 0.
WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    The mix targets ``share`` times the corpus word count, with at most ``max_repeats`` copies of
    each document.
    """

    weigh: WeightFunction
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    block_size: int = 2048

    def __post_init__(self) -> None:
        if self.block_size < 2 * _LANDING_SIZE:
            raise ValueError(f"block_size must be at least {2 * _LANDING_SIZE}")


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, defaulting to ``others``. A None key matches a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(others)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns({"corpus": F.lit(0), "unnamed": F.isnull("source")})
        ordered = ordered_groups(keyed, ["corpus"], ["unnamed", "source"])
        weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ordered.with_running_sums(rank=F.lit(1)).rows.select(
            *sources.columns, F.lit(list(weights))[weight_index].alias("weight")
        )

    return add_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    Returns ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``,
    ``copies``, and the sampled word count ``taken``. The word budget is split across sources by
    weight. If a source cannot fill its share within ``max_repeats``, the shortfall is redistributed
    to the others, also by weight. Documents are never split. A source usually ends up within a few
    words of its target, but a document larger than the rest of its block combined can cause an
    error of up to half that document's size.

    A null source is treated as a separate source. Duplicate rows and rows with a null id are
    handled like any other. A null or empty text has size 0 and is never sampled.
    """
    return _allocate_copies(docs, config).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate the rows of ``docs`` according to ``plan_mix``, adding a 1-based ``copy`` index."""
    copies_col = temp_column_name()
    sampled = _allocate_copies(docs, config).filter(F.col("copies") > 0)
    copy_counts = sampled.groupBy("id", "content").agg(
        F.sum("copies").alias(copies_col)
    )
    copy_index = F.explode(F.sequence(F.lit(1), copies_col))
    return (
        join_by_document_key(docs, copy_counts, "source")
        .withColumn("copy", copy_index)
        .drop(copies_col)
    )


def _group_identical_rows(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Collapse identical rows into groups of at most ``block_size`` rows.

    Each group has a row count (``rows``), a word count per row (``size``) and its own seeded hash
    (``draw``).
    """
    keyed = docs.select("doc_id", "source", document_key("source").alias("doc"), "text")
    sized = with_batch_columns(
        keyed, lambda texts: {"size": TokenizedTexts.of(texts).counts()}, "size long"
    )
    row_counts = sized.groupBy(
        "doc_id", "source", "doc.id", "doc.content", "size"
    ).count()
    offset = F.explode(
        F.sequence(F.lit(0), F.col("count") - 1, F.lit(config.block_size))
    )
    group_cols = {
        "rows": F.least(F.col("count") - F.col("before"), F.lit(config.block_size)),
        "draw": F.xxhash64(F.lit(config.seed), "id", "content", "before"),
    }
    return (
        row_counts.withColumn("before", offset)
        .withColumns(group_cols)
        .drop("count", "before")
    )


def _allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    doc_groups = materialize(_group_identical_rows(docs, config))
    source_totals = doc_groups.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.ceil(F.sum("rows") / config.block_size).alias("blocks"),
    )
    sources = materialize(
        _with_targets(config.weigh(materialize(source_totals)), config)
    )

    # Wrap the join key in a struct for a null-safe join: structs with null fields compare equal.
    null_safe_key = {"source": F.struct("source")}
    joined = skew_join(
        doc_groups.withColumns(null_safe_key),
        sources.withColumns(null_safe_key),
        ["source"],
    )
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    pending = joined.withColumns(
        {
            "source": F.col("source.source"),
            "whole": F.floor(rate),
            "chance": rate - F.floor(rate),
        }
    ).withColumn("block", F.pmod("draw", "blocks"))

    merge_factor = config.block_size // _LANDING_SIZE
    max_blocks = sources.agg(F.max("blocks")).first()[0] or 1
    is_decided = F.col("chance").isin(0.0, 1.0)
    pass_results = []
    while not pass_results or merge_factor ** (len(pass_results) - 1) < max_blocks:
        blocks = pending.groupBy("source", "block")
        sampled = materialize(
            blocks.applyInArrow(_sample_balanced_block, pending.schema)
        )
        pass_results.append(sampled.filter(is_decided))
        pending = sampled.filter(~is_decided).withColumns(
            {
                "block": F.floor(F.col("block") / merge_factor),
                "blocks": F.ceil(F.col("blocks") / merge_factor),
                "rows": F.lit(1).cast("long"),
            }
        )
    copies = F.col("whole") + F.col("chance").cast("long")
    return reduce(DataFrame.unionByName, pass_results).withColumn("copies", copies)


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: a common level times the weight, capped at source capacity.

    Sources saturate in order of capacity / weight. Assuming that all sources before a given one
    are saturated yields a lower bound on the level, so the true level is the largest such bound.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = config.max_repeats * F.col("source_size")
    keyed = sources.filter(weight > 0).withColumns(
        {"corpus": F.lit(0), "dry_at": capacity / weight}
    )
    running_totals = (
        ordered_groups(materialize(keyed), ["corpus"], ["dry_at", "source"])
        .with_running_sums(supplied=capacity)
        .reversed()
        .with_running_sums(weight_left=weight)
        .rows
    )
    word_budget = config.share * sources.agg(F.sum("source_size")).scalar()
    levels = running_totals.select(
        ((word_budget - F.col("supplied") + capacity) / F.col("weight_left"))
    )
    level = levels.toDF("level").agg(F.coalesce(F.max("level"), F.lit(0.0))).scalar()
    return sources.withColumn(
        "target", F.least(capacity.cast("double"), level * weight)
    )


def _sample_balanced_block(block: pa.Table) -> pa.Table:
    """Expand a block's grouped rows and run the flight phase.

    Also runs the landing phase if this is the only remaining block of its source.
    """
    block = block.take(np.repeat(np.arange(len(block)), block["rows"].to_numpy()))
    block = block.sort_by(
        [(name, "ascending") for name in ("draw", "id", "content", "chance")]
    )
    num_blocks = block["blocks"][0].as_py()
    rng = np.random.default_rng([num_blocks, block["draw"][0].as_py() % 2**64])
    sizes = block["size"].to_numpy().astype(float)
    probs = _snap_probabilities(block["chance"].to_numpy())
    _resolve_longest_docs(probs, sizes, rng)
    _run_flight_phase(probs, sizes, rng)
    if num_blocks == 1:
        _run_landing_phase(probs, sizes)
    col_index = block.schema.get_field_index("chance")
    return block.set_column(col_index, block.field(col_index), pa.array(probs))


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _snap_probabilities(probs: np.ndarray) -> np.ndarray:
    nearest = np.abs(np.round(probs))
    return np.where(np.abs(probs - nearest) < _TOLERANCE, nearest, probs)


def _random_walk_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forward or backward along its direction until a probability reaches 0 or 1.

    The shorter step is proportionally more likely, which preserves every expected value.
    """
    increasing = directions > 0
    magnitude = np.maximum(np.abs(directions), 1e-300)
    forward_step = (np.where(increasing, 1 - probs, probs) / magnitude).min(
        axis=-1, keepdims=True
    )
    backward_step = (np.where(increasing, probs, 1 - probs) / magnitude).min(
        axis=-1, keepdims=True
    )
    is_forward = (
        rng.random(forward_step.shape) * (forward_step + backward_step) < backward_step
    )
    return _snap_probabilities(
        probs + np.where(is_forward, forward_step, -backward_step) * directions
    )


def _resolve_longest_docs(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Resolve the longest undecided documents first, while enough others remain to offset them."""
    for _ in range(_MAX_LONGEST_DOC_STEPS):
        undecided = _undecided_indices(probs)
        if len(undecided) <= _LANDING_SIZE:
            return
        # Project the longest document's axis onto the null space of both balancing constraints.
        centered = sizes[undecided] - sizes[undecided].mean()
        longest = centered.argmax()
        sum_of_squares = max(centered @ centered, _TOLERANCE)
        direction = -1 / len(undecided) - centered * centered[longest] / sum_of_squares
        direction[longest] += 1
        if direction[longest] < _TOLERANCE:
            return
        probs[undecided] = _random_walk_step(probs[undecided], direction, rng)


def _run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Run the random walk in place on disjoint triples of undecided documents.

    Stepping along the cross product of the two constraints preserves the word and document totals.
    """
    while len(undecided := _undecided_indices(probs)) > _LANDING_SIZE:
        triples = undecided[
            : 3 * min(len(undecided) // 3, len(undecided) - _LANDING_SIZE)
        ].reshape(-1, 3)
        directions = np.cross(sizes[triples], np.ones(3))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _random_walk_step(probs[triples], directions, rng)


def _run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> None:
    """Round the remaining probabilities in place, minimizing word plus document count error."""
    undecided = _undecided_indices(probs)
    roundings = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    errors = roundings - probs[undecided]
    costs = np.abs(errors @ sizes[undecided]) + np.abs(errors.sum(axis=1))
    probs[undecided] = roundings[costs.round(6).argmin()]
