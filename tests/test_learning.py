"""Test the ML models against brute-force reference results and held-out data."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayhouse.crosscheck import crosscheck_sql
from assayhouse.functions.times import midnight
from assayhouse.learning import fraud
from assayhouse.learning.anomalies import learned_quality_alerts, unusual_hours
from assayhouse.learning.forecast import forecast_week, hourly_volume_forecast
from assayhouse.learning.limits import amount_limits, clip_amounts
from assayhouse.learning.segments import account_segments, segment_accounts
from assayhouse.operators.gold import compute_hourly_totals
from assayhouse.operators.silver import read_clean
from assayhouse.schemas import GOLD_HOURLY, KNOWN_TYPES
from assayhouse.sources.inputs import FRAUD_REVIEWS, read_bronze
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    records_of,
    collect_sorted_rows,
    run_sql,
)
from tests.rows import parse_timestamp, create_bronze_df, create_df, make_bronze_row

FORECAST_FROM = date(2024, 3, 25)
SCORE_FROM = date(2024, 3, 18)


@pytest.fixture
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def parametrize_data_dir(*datasets: str):
    return pytest.mark.parametrize("data_dir", datasets, indirect=True)


def group_silver_by(column: str, data_dir: str) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for row in records_of(run_sql(crosscheck_sql("silver"), data_dir)):
        groups[row[column]].append(row)
    return groups


@parametrize_data_dir("medium", "awkward", "empty")
def test_amount_limits_match_brute_force(spark, data_dir):
    expected = []
    for txn_type, rows in group_silver_by("transaction_type", data_dir).items():
        log_amounts = np.log([row["amount"] for row in rows])
        iterations = 0
        while not (
            is_inlier := abs(log_amounts - log_amounts.mean())
            <= 3 * log_amounts.std() + 1e-9
        ).all():
            log_amounts = log_amounts[is_inlier]
            iterations = iterations + 1
        with np.errstate(over="ignore"):
            limits = np.exp(
                log_amounts.mean() + np.array([0, -3, 3]) * log_amounts.std()
            )
        expected.append(
            (
                txn_type,
                len(rows),
                len(rows) - len(log_amounts),
                iterations,
                *limits.tolist(),
            )
        )
    assert_rows_equal(amount_limits(spark, data_dir), expected)


def test_limits_equal_amount_when_all_inliers_are_identical(spark):
    rows = [make_bronze_row(f"t{i}", 19.99, "10:00") for i in range(30)]
    limits_df = clip_amounts(
        create_bronze_df(spark, *rows, make_bronze_row("outlier", 1e9, "10:00"))
    )
    assert collect_sorted_rows(limits_df) == [
        ("PAYMENT", 31, 1, 1, 19.99, 19.99, 19.99)
    ]


def test_clipping_extreme_outlier_retains_nearly_equal_amounts(spark):
    # The second amount is the first after a float32 round trip.
    amounts = [4999.99, 4999.990234375] * 6
    rows = [
        make_bronze_row("t1", amount, "10:00", kind=str(exponent))
        for exponent in range(200, 300, 10)
        for amount in [*amounts, 10.0**exponent]
    ]
    limits_df = clip_amounts(create_bronze_df(spark, *rows))
    assert collect_sorted_rows(limits_df.select("outliers", "rounds")) == [(1, 1)] * 10


@parametrize_data_dir("small", "medium", "large")
def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    hourly_rows = collect_sorted_rows(
        run_sql(crosscheck_sql("hourly_totals"), data_dir)
    )
    counts = defaultdict(
        int, {(txn_type, hour): count for txn_type, count, _, hour in hourly_rows}
    )
    error = naive_error = 0
    for txn_type, hour, actual, predicted in collect_sorted_rows(
        hourly_volume_forecast(spark, data_dir)
    ):
        assert actual == counts[txn_type, hour]
        error += (predicted - actual) ** 2
        naive_error += (counts[txn_type, hour - timedelta(weeks=1)] - actual) ** 2
    assert error <= 0.7 * naive_error


@parametrize_data_dir("awkward", "empty")
def test_forecast_is_complete_and_finite_on_edge_case_data(spark, data_dir):
    forecast = collect_sorted_rows(hourly_volume_forecast(spark, data_dir))
    assert len({row[:2] for row in forecast}) == len(forecast) == 4 * 168
    assert all(0 <= row[3] < math.inf for row in forecast)


def test_forecast_week_actuals_do_not_leak_into_predictions(spark, medium_dir):
    hourly_df = compute_hourly_totals(spark, medium_dir)
    history_df = hourly_df.filter(F.col("hour_window") < midnight(FORECAST_FROM))
    with_week_df, without_week_df = (
        forecast_week(df, FORECAST_FROM) for df in (hourly_df, history_df)
    )
    assert_tables_equal(
        with_week_df.drop("actual_transactions"),
        without_week_df.drop("actual_transactions"),
    )


def test_forecast_uses_history_regardless_of_age(spark):
    hours = (
        parse_timestamp("2024-01-01") + timedelta(hours=hour) for hour in range(2 * 168)
    )
    hourly_df = create_df(
        spark, GOLD_HOURLY, [("PAYMENT", 50 + ts.hour, 1.0, ts) for ts in hours]
    )
    for txn_type, hour, _, predicted in collect_sorted_rows(
        forecast_week(hourly_df, date(2025, 6, 2))
    ):
        assert predicted == pytest.approx(
            50 + hour.hour if txn_type == "PAYMENT" else 0
        )


def test_forecast_is_robust_to_outages_and_spikes(spark):
    def baseline_count(ts):
        return (100 + 10 * ts.hour) * (2 if ts.weekday() < 5 else 1)

    hours = [
        parse_timestamp("2024-03-25") - timedelta(hours=lag)
        for lag in range(1, 5 * 168 + 1)
    ]
    counts = {ts: baseline_count(ts) for ts in hours}
    counts.update(dict.fromkeys(hours[30:40] + hours[240:288], 0))
    counts.update({hours[100]: 10**6, parse_timestamp("1970-01-01"): 10**6})
    rows = [("PAYMENT", count, 1.0, ts) for ts, count in counts.items() if count]
    hourly_df = create_df(spark, GOLD_HOURLY, rows)
    for txn_type, hour, _, predicted in collect_sorted_rows(
        forecast_week(hourly_df, FORECAST_FROM)
    ):
        assert predicted == pytest.approx(
            baseline_count(hour) if txn_type == "PAYMENT" else 0, rel=0.03
        )


@parametrize_data_dir("small", "medium", "large")
def test_segments_are_compact_and_non_empty(spark, data_dir):
    rows = collect_sorted_rows(account_segments(spark, data_dir))
    points = np.array([row[1:6] for row in rows])
    segments = np.array([row[6] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[segments]) ** 2).sum() <= total_sum_of_squares / 2
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95


@parametrize_data_dir("awkward", "empty")
def test_account_profiles_match_brute_force(spark, data_dir):
    expected = [
        (
            account_id,
            *(
                np.mean([row["transaction_type"] == txn_type for row in rows])
                for txn_type in KNOWN_TYPES
            ),
            np.log10([row["amount"] for row in rows]).mean(),
        )
        for account_id, rows in group_silver_by("account_id", data_dir).items()
    ]
    assert_rows_equal(account_segments(spark, data_dir).drop("segment"), expected)


def test_identical_profiles_share_segment_with_few_accounts(spark):
    rows = [
        make_bronze_row(account_id, 5.0, "10:00", account=account_id)
        for account_id in "AB"
    ]
    assert (
        segment_accounts(create_bronze_df(spark, *rows))
        .select("segment")
        .distinct()
        .count()
        == 1
    )


@parametrize_data_dir("medium", "large")
def test_fraud_scores_meet_auc_threshold_on_held_out_data(spark, data_dir):
    scores = {
        row[0]: row[2]
        for row in collect_sorted_rows(fraud.fraud_risk_scores(spark, data_dir))
    }
    labels = run_sql(
        """
        SELECT transaction_id, last(is_fraud ORDER BY reviewed_at, review_id)
        FROM fraud_reviews WHERE is_fraud IS NOT NULL GROUP BY ALL
        """,
        data_dir,
    )
    labeled_scores = [
        (scores[id_], label)
        for id_, label in collect_sorted_rows(labels)
        if id_ in scores
    ]
    fraud_scores, non_fraud_scores = (
        np.array([score for score, label in labeled_scores if label == is_fraud])
        for is_fraud in (True, False)
    )
    assert (fraud_scores[:, None] > non_fraud_scores).mean() >= 0.72


@parametrize_data_dir("awkward", "empty")
def test_all_transactions_since_cutoff_are_scored(spark, data_dir):
    scores = fraud.fraud_risk_scores(spark, data_dir).toArrow()
    silver_rows = collect_sorted_rows(run_sql(crosscheck_sql("silver"), data_dir))
    expected = [row[:2] for row in silver_rows if row[4].date() >= SCORE_FROM]
    assert_rows_equal(scores.drop("risk_score"), expected)
    assert all(0 <= score <= 1 for score in scores["risk_score"].to_pylist())


def test_fraud_features_do_not_leak_future_data(spark, awkward_dir):
    silver_df = read_clean(spark, awkward_dir)
    before_cutoff = F.col("timestamp") < midnight(SCORE_FROM)

    def explode_features(features_df):
        return features_df.select("transaction_id", F.posexplode("features"))

    assert_tables_equal(
        explode_features(fraud.transaction_features(silver_df).filter(before_cutoff)),
        explode_features(fraud.transaction_features(silver_df.filter(before_cutoff))),
    )


def test_training_only_uses_reviews_before_cutoff(spark, tmp_path):
    rows = [
        make_bronze_row(f"t{i}", 10.0**i, "10:00", account=str(i)) for i in range(6)
    ]
    features_df = fraud.transaction_features(create_bronze_df(spark, *rows))
    reviews = [(i, f"t{i}", parse_timestamp("12:00"), i > 2) for i in range(6)]
    reviews += [
        (9 + i, f"t{i}", parse_timestamp("2024-01-02"), i <= 2) for i in range(6)
    ]
    model_path = str(tmp_path / "model")
    fraud.train(
        features_df,
        create_df(spark, FRAUD_REVIEWS, reviews),
        date(2024, 1, 2),
        model_path,
    )

    scores = [
        row[2]
        for row in collect_sorted_rows(
            fraud.score(features_df, date(2024, 1, 1), model_path)
        )
    ]
    assert scores == sorted(scores) and scores[0] < 0.5 < scores[-1]


def test_injected_anomalies_rank_first_without_false_positives(spark):
    rng = np.random.default_rng(1)
    incidents = {
        84: "volume",
        130: "late_share",
        205: "duplicate_share",
        300: "deposit_share",
    }
    rows = []
    for hour in range(21 * 24):
        incident = incidents.get(hour)
        landed_at = parse_timestamp("00:30") + timedelta(hours=hour)
        baseline_count = 60 if 8 <= hour % 24 < 20 else 6
        for i in range(0 if incident == "volume" else rng.poisson(baseline_count)):
            delay = 180 if incident == "late_share" and i % 2 else int(rng.integers(3))
            rows.append(
                make_bronze_row(
                    "same" if incident == "duplicate_share" else f"{hour}/{i}",
                    5.0,
                    (landed_at - timedelta(minutes=delay)).isoformat(),
                    (
                        "DEPOSIT"
                        if incident == "deposit_share"
                        else KNOWN_TYPES[rng.integers(4)]
                    ),
                    landed_at=landed_at.isoformat(),
                )
            )
    alerts = records_of(unusual_hours(create_bronze_df(spark, *rows)).filter("alert"))
    assert sorted(alert["anomaly_rank"] for alert in alerts) == [1, 2, 3, 4]
    assert {alert["landed_hour"]: alert["signal"] for alert in alerts} == {
        parse_timestamp("00:00") + timedelta(hours=hour): signal
        for hour, signal in incidents.items()
    }


@parametrize_data_dir("small", "awkward", "empty")
def test_every_hour_is_ranked(spark, data_dir):
    ranked = learned_quality_alerts(spark, data_dir).toArrow()
    expected = run_sql(crosscheck_sql("volume_drops"), data_dir)
    assert_tables_equal(
        *(table.select(["landed_hour", "landed_rows"]) for table in (ranked, expected))
    )
    scores = ranked.sort_by("anomaly_rank")["anomaly_score"].to_pylist()
    assert all(map(math.isfinite, scores)) and scores == sorted(scores, reverse=True)


def test_single_row_ingested_months_earlier_does_not_change_alerts(spark, medium_dir):
    bronze_df = read_bronze(spark, medium_dir)
    with_outlier_df = bronze_df.union(
        create_bronze_df(spark, make_bronze_row("stray", 1.0, "2023-10-01 03:00"))
    )
    alerts = unusual_hours(bronze_df).filter("alert").toArrow()
    assert 0 < alerts.num_rows < 20
    assert_tables_equal(unusual_hours(with_outlier_df).filter("alert"), alerts)
