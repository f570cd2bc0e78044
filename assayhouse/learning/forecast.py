"""One-week forecast of hourly transaction counts, based on daily and weekly seasonality.

The model multiplies three factors per transaction type: hour of day, day of week and a linear
trend. It is fitted to the Gold hourly totals of all past active days, so series length depends on
the date range rather than the transaction count. Weights decay with age, so implausibly old dates
have almost no effect.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from assayhouse.functions.times import HOUR, day_number, floor_div, period_number
from assayhouse.operators.calendar import filter_active_days
from assayhouse.operators.gold import compute_hourly_totals
from assayhouse.schemas import KNOWN_TYPES
from assayhouse.sources.scratch import materialize

_HOURS_PER_WEEK = 7 * 24
# An hour is an incident if its count differs from the median by more than this many Poisson
# standard deviations plus this fraction of the median.
_INCIDENT_DEVIATIONS = 3.0
_INCIDENT_SHARE = 0.2
# Maximum trend adjustment, as a fraction of the seasonal forecast.
_MAX_TREND = 0.25


def forecast_week(
    hourly: DataFrame, start: date, half_life_weeks: float = 8.0
) -> DataFrame:
    """Return predicted and actual counts per known type for the 168 hours from ``start``.

    Only the hours before ``start`` affect the prediction. Daily weights decay exponentially with
    a half-life of ``half_life_weeks``, measured from the latest day in that history.
    """
    start_hour = day_number(start) * 24
    hour = F.col("hour")
    counts = materialize(
        hourly.filter(F.col("transaction_type").isin(*KNOWN_TYPES)).select(
            "transaction_type",
            period_number("hour_window", HOUR).alias("hour"),
            F.col("total_transactions").alias("actual_transactions"),
        )
    )
    week = hourly.sparkSession.range(start_hour // 24, start_hour // 24 + 7).select(
        "id", F.lit(0.0)
    )
    grid = (
        _weighted_days(counts.filter(hour < start_hour), half_life_weeks)
        .union(week)
        .withColumn(
            "hour", F.explode(F.sequence(F.col("day") * 24, F.col("day") * 24 + 23))
        )
        .withColumn("transaction_type", F.explode(F.lit(list(KNOWN_TYPES))))
    )
    series = (
        grid.join(counts, ["transaction_type", "hour"], "left")
        .fillna(0)
        .withColumns(
            {
                "seen": F.when(hour < start_hour, F.col("actual_transactions")),
                "week": floor_div(hour - start_hour, _HOURS_PER_WEEK),
                "hour_of_day": F.pmod(hour, F.lit(24)),
                "weekday": F.pmod(floor_div(hour, 24), F.lit(7)),
            }
        )
    )
    predictions = _predict(_impute_incidents(series))
    return predictions.filter(hour >= start_hour).select(
        "transaction_type",
        F.timestamp_micros(hour * HOUR).alias("hour_window"),
        "actual_transactions",
        "predicted_transactions",
    )


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 3, 25)
) -> DataFrame:
    """Forecast a week of hourly counts as a baseline for the volume monitor."""
    return forecast_week(compute_hourly_totals(spark, data_dir), start)


def _window_by_type(*columns: str) -> WindowSpec:
    return Window.partitionBy("transaction_type", *columns)


def _weighted_days(history: DataFrame, half_life_weeks: float) -> DataFrame:
    """Return each active ``day`` with the ``recency`` weight used to fit the model."""
    days = history.groupBy(floor_div(F.col("hour"), 24).alias("day")).agg(
        F.sum("actual_transactions").alias("rows")
    )
    age_days = days.agg(F.max("day")).scalar() - F.col("day")
    weighted = days.withColumn("recency", F.pow(0.5, age_days / (7 * half_life_weeks)))
    return filter_active_days(weighted, "rows", F.col("recency")).select(
        "day", "recency"
    )


def _impute_incidents(series: DataFrame) -> DataFrame:
    median = F.median("seen").over(_window_by_type("weekday", "hour_of_day"))
    threshold = _INCIDENT_DEVIATIONS * F.sqrt(median + 1) + _INCIDENT_SHARE * median
    # Impute incident hours with the median. Dropping them would bias the weekday mean
    # toward the remaining hours.
    is_incident = F.abs(F.col("seen") - median) > threshold
    return series.withColumn(
        "seen", F.when(is_incident, median).otherwise(F.col("seen"))
    )


def _predict(series: DataFrame) -> DataFrame:
    observed = F.col("seen")
    recency = F.col("recency")

    def ew_sum(term: Column, *columns: str) -> Column:
        return F.sum(recency * term).over(_window_by_type(*columns))

    def ew_mean(*columns: str) -> Column:
        return F.try_divide(ew_sum(observed, *columns), ew_sum(F.lit(1), *columns))

    weekday_factor = F.coalesce(F.try_divide(ew_mean("weekday"), ew_mean()), F.lit(1.0))
    seasonal_baseline = F.coalesce(ew_mean("hour_of_day") * weekday_factor, F.lit(0.0))
    with_baseline = series.withColumn("rhythm", seasonal_baseline)

    # Regress the deseasonalized count (seen / rhythm) on the week by weighted least squares,
    # weighting each hour by its seasonal baseline.
    weight = F.col("rhythm")
    centered_week = F.col("week") - F.try_divide(
        ew_sum(weight * F.col("week")), ew_sum(weight)
    )
    centered = with_baseline.withColumn("age", centered_week)
    # The +1 in the denominator regularizes the slope toward zero when data is sparse.
    slope = ew_sum((observed - weight) * F.col("age")) / (
        ew_sum(weight * F.col("age") ** 2) + 1
    )
    trend = F.coalesce(slope * F.col("age"), F.lit(0.0))
    clipped_trend = F.greatest(F.lit(-_MAX_TREND), F.least(F.lit(_MAX_TREND), trend))
    return centered.withColumn(
        "predicted_transactions", F.col("rhythm") * (1 + clipped_trend)
    )
