"""Plausible amount ranges per transaction type, estimated by iterative sigma clipping."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.operators.silver import read_clean
from assayhouse.operators.skew import skew_join
from assayhouse.sources.scratch import materialize, workspace

# Prevents floating-point error from dropping a value that lies exactly on a limit.
_TOLERANCE = 1e-9


def clip_amounts(silver: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute amount limits per type by sigma clipping log amounts until convergence.

    Each iteration drops values more than ``sigmas`` standard deviations from their type's mean.
    Transactions are pre-aggregated to distinct amounts with counts. The retained values are always
    defined by an interval, so an iteration needs only one row of state per type.
    ``rounds`` counts the iterations that dropped outliers.
    """
    with workspace(silver.sparkSession) as persist_result:
        amounts = materialize(silver.groupBy("transaction_type", "amount").count())
        state = materialize(
            amounts.groupBy("transaction_type").agg(
                F.sum("count").alias("total_transactions"),
                F.lit(0).alias("rounds"),
                _weighted_mean(F.log("amount")).alias("mean"),
                F.lit(-math.inf).alias("low"),
                F.lit(math.inf).alias("high"),
            )
        )
        while True:
            state = materialize(_sigma_clip_step(amounts, state, sigmas))
            if state.filter("unsettled").isEmpty():
                break
        state = persist_result(state)

    def amount_at(z_score: float) -> Column:
        return F.coalesce(
            "only_amount", F.exp(F.col("mean") + z_score * F.col("deviation"))
        )

    return state.select(
        "transaction_type",
        "total_transactions",
        (F.col("total_transactions") - F.col("kept")).alias("outliers"),
        "rounds",
        amount_at(0).alias("typical_amount"),
        amount_at(-sigmas).alias("lower_limit"),
        amount_at(sigmas).alias("upper_limit"),
    )


def amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each type's plausible amount range, for use in data quality rules."""
    return clip_amounts(read_clean(spark, data_dir))


def _weighted_mean(value: Column) -> Column:
    return F.sum(F.col("count") * value) / F.sum("count")


def _sigma_clip_step(amounts: DataFrame, state: DataFrame, sigmas: float) -> DataFrame:
    """Recompute statistics for the amounts within each type's bounds, then tighten the bounds."""
    # Compute moments about the previous mean to avoid catastrophic cancellation in the variance.
    offset = F.log("amount") - F.col("mean")
    mean_shift = _weighted_mean(offset)
    variance = F.greatest(
        _weighted_mean(offset * offset) - mean_shift * mean_shift, F.lit(0.0)
    )
    stats = (
        skew_join(amounts, state, ["transaction_type"])
        .filter(F.log("amount").between(F.col("low"), F.col("high")))
        .groupBy("transaction_type", "total_transactions", "rounds", "low", "high")
        .agg(
            F.sum("count").alias("kept"),
            (F.max("mean") + mean_shift).alias("mean"),
            F.abs(mean_shift).alias("mean_moved"),
            F.sqrt(variance).alias("deviation"),
            F.min("amount").alias("least"),
            F.max("amount").alias("greatest"),
        )
    )
    half_width = sigmas * F.col("deviation") + _TOLERANCE
    low = F.col("mean") - half_width
    high = F.col("mean") + half_width
    # If the mean shift is large relative to the standard deviation, the latter is mostly rounding
    # error. Skip clipping and let the next iteration recompute it about the new mean.
    is_precise = F.col("mean_moved") <= 1000 * F.col("deviation") + _TOLERANCE
    should_clip = is_precise & ((F.log("least") < low) | (F.log("greatest") > high))
    return stats.withColumns(
        {
            "unsettled": should_clip | ~is_precise,
            "rounds": F.col("rounds") + should_clip.cast("int"),
            "low": F.greatest("low", F.when(should_clip, low)),
            "high": F.least("high", F.when(should_clip, high)),
            "only_amount": F.when(F.col("least") == F.col("greatest"), F.col("least")),
        }
    )
