"""A fraud model that is trained on labeled transactions and scores all newer ones.

Logistic regression keeps the coefficients interpretable. Features are point-in-time: they use only
the transaction itself and its account's prior history.
"""

from __future__ import annotations

import logging
from datetime import date
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    micros_between,
    midnight,
    period_number,
)
from assayhouse.operators.dedup import max_row_per_key
from assayhouse.operators.ordered import ordered_groups
from assayhouse.operators.silver import read_clean
from assayhouse.schemas import KNOWN_TYPES
from assayhouse.sources.inputs import FRAUD_REVIEWS, read_input
from assayhouse.sources.scratch import materialize, workspace

log = logging.getLogger(__name__)

# L2 penalty strength as a number of pseudo-examples, so it weakens as labels accumulate.
_PRIOR_EXAMPLES = 10
# Clips the log ratio of an amount to its account's typical amount; e**3 is about 20x either way.
_MAX_SURPRISE = 3.0
# Log amounts are summed as fixed-point integers, so sums are exact regardless of partitioning.
_STEPS_PER_LOG = 10_000


def transaction_features(silver: DataFrame) -> DataFrame:
    """Return each transaction's ID, account, timestamp and ``features`` array."""
    histories = (
        ordered_groups(silver, ["account_id"], ["timestamp", "transaction_id"])
        .with_running_sums(line=F.lit(1), log_total=_quantize_log_amount())
        .with_previous("previous", "timestamp")
    )
    values = [value.cast("double") for value in _features().values()]
    features = F.array(*(F.coalesce(value, F.lit(0.0)) for value in values)).alias(
        "features"
    )
    return histories.rows.select("transaction_id", "account_id", "timestamp", features)


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return each transaction's ``label`` (1 for fraud) from its latest conclusive review."""
    decided = reviews.filter(F.col("is_fraud").isNotNull())
    latest = max_row_per_key(
        decided, ["transaction_id"], ["reviewed_at", "review_id", "is_fraud"]
    )
    return latest.select(
        "transaction_id", F.col("is_fraud").cast("double").alias("label")
    )


def train(
    features: DataFrame, reviews: DataFrame, cutoff: date, model_path: str
) -> None:
    """Fit the model on transactions and reviews before the UTC date ``cutoff``, and save it."""
    labels = get_latest_labels(reviews.filter(F.col("reviewed_at") < midnight(cutoff)))
    labeled = features.filter(F.col("timestamp") < midnight(cutoff)).join(
        labels, "transaction_id"
    )
    # Add a near-zero-weight example per class so the fit is defined even if a class is missing.
    pseudo_examples = features.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(_features())).alias("features"),
        F.col("id").cast("double").alias("label"),
        F.lit(1e-3).alias("weight"),
    )
    weighted = labeled.select("features", "label", F.lit(1.0).alias("weight"))
    training_data = materialize(weighted.unionByName(pseudo_examples))
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_EXAMPLES / training_data.count(),
        maxIter=50,
        tol=1e-4,
    )
    estimator.fit(_as_vectors(training_data)).save(model_path)
    log.info("saved the fraud model at %s", model_path)


def score(features: DataFrame, since: date, model_path: str) -> DataFrame:
    """Use a saved model to compute ``risk_score`` (0 to 1) from the UTC date ``since`` onward."""
    scoring_data = features.filter(F.col("timestamp") >= midnight(since))
    scored = LogisticRegressionModel.load(model_path).transform(
        _as_vectors(scoring_data)
    )
    risk_score = vector_to_array(F.col("probability"))[1]
    return scored.select("transaction_id", "account_id", risk_score.alias("risk_score"))


def fraud_risk_scores(
    spark: SparkSession,
    data_dir: str,
    score_from: date = date(2024, 3, 18),
    model_path: str | None = None,
) -> DataFrame:
    """Train on data from before ``score_from``, and score all transactions from that date onward.

    The model is saved to ``model_path``, which must not already exist. The default is a new
    directory under the Spark warehouse, which persists after the application exits.
    """
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    model_path = model_path or f"{warehouse_dir}/_models/fraud-{uuid4().hex}"
    with workspace(spark) as persist_result:
        features = materialize(
            transaction_features(materialize(read_clean(spark, data_dir)))
        )
        train(
            features, read_input(spark, data_dir, FRAUD_REVIEWS), score_from, model_path
        )
        return persist_result(score(features, score_from, model_path))


def _as_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("features")))


def _quantize_log_amount() -> Column:
    return F.floor(F.log("amount") * _STEPS_PER_LOG)


def _features() -> dict[str, Column]:
    """Return feature expressions in coefficient order. History-based features start as null."""
    current = _quantize_log_amount()
    n_prior = F.col("line") - 1
    log_ratio = (
        current - F.try_divide(F.col("log_total") - current, n_prior)
    ) / _STEPS_PER_LOG
    clipped_log_ratio = F.greatest(
        F.lit(-_MAX_SURPRISE), F.least(F.lit(_MAX_SURPRISE), log_ratio)
    )
    gap_micros = micros_between("previous.timestamp", "timestamp")
    quarter_of_day = F.pmod(period_number("timestamp", DAY // 4), F.lit(4))
    return {
        "log_amount": F.log("amount"),
        "above_usual_amount": clipped_log_ratio * n_prior / (n_prior + 1),
        "log_account_history": F.log("line"),
        "follows_within_minutes": gap_micros <= 10 * MINUTE,
        "follows_within_hour": gap_micros <= HOUR,
        "at_night": quarter_of_day == 0,
        "in_evening": quarter_of_day == 3,
        **{
            f"is_{name.lower()}": F.col("transaction_type") == name
            for name in KNOWN_TYPES
        },
    }
