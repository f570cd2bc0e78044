"""Source data monitors: null rates, message schema drift, and amount distribution drift."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from assayhouse.functions.strict_json import json_type, with_parsed_object
from assayhouse.functions.times import DAY, period_number, utc_date
from assayhouse.operators.calendar import fill_missing_periods
from assayhouse.operators.messages import MESSAGE_FIELDS
from assayhouse.operators.silver import read_clean
from assayhouse.schemas import TRANSACTION_FIELD_NAMES
from assayhouse.sources.inputs import TOPIC_MESSAGES, UPLOAD_ROWS, read_input

BASELINE_DAYS = 7

# Boundaries between amount bins. Each bin includes its lower edge.
AMOUNT_BIN_EDGES = (10, 50, 100, 250, 500, 1000, 5000)


def null_spikes(
    uploads: DataFrame, min_rate: float = 0.05, factor: float = 2.0
) -> DataFrame:
    """Compare each field's daily null rate with its rate over the preceding week.

    A day alerts if its rate is at least ``min_rate`` and exceeds ``factor`` times the baseline.
    """
    daily_counts = (
        uploads.groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(
            F.count("*").alias("total_rows"),
            *(
                F.count_if(F.isnull(name)).alias(name)
                for name in TRANSACTION_FIELD_NAMES
            ),
        )
        .unpivot(
            ["load_date", "total_rows"],
            TRANSACTION_FIELD_NAMES,
            "column_name",
            "null_rows",
        )
    )
    baseline_window = _baseline_window("column_name", "load_date")
    null_rate = F.col("null_rows") / F.col("total_rows")
    baseline = F.sum("null_rows").over(baseline_window) / F.sum("total_rows").over(
        baseline_window
    )
    return daily_counts.select(
        "load_date",
        "column_name",
        "total_rows",
        "null_rows",
        null_rate.alias("null_rate"),
        baseline.alias("baseline_rate"),
        ((null_rate >= min_rate) & (null_rate > factor * baseline))
        .eqNullSafe(True)
        .alias("alert"),
    )


def compute_period_health(
    df: DataFrame,
    arrival_column: str,
    period: int = DAY,
    lookback: int = 7,
    factor: float = 2.0,
) -> DataFrame:
    """Compute health metrics per period for any transaction table, including empty periods.

    Volume and the fraction of rows with a null field are compared with the preceding ``lookback``
    periods. Each metric alerts if it is worse than its baseline by more than ``factor`` times.
    """
    is_incomplete = reduce(or_, map(F.isnull, TRANSACTION_FIELD_NAMES))
    counts = df.groupBy(period_number(arrival_column, period).alias("period")).agg(
        F.count("*").alias("total_rows"),
        F.count_if(is_incomplete).alias("incomplete_rows"),
    )
    # This unpartitioned window processes only one row per period, regardless of input size.
    baseline_window = Window.orderBy("period").rowsBetween(-lookback, -1)
    baseline_rows = F.avg("total_rows").over(baseline_window)
    baseline_rate = F.try_divide(
        F.sum("incomplete_rows").over(baseline_window),
        F.sum("total_rows").over(baseline_window),
    )
    incomplete_rate = F.try_divide("incomplete_rows", "total_rows")
    return fill_missing_periods(counts, "period").select(
        F.timestamp_micros(F.col("period") * period).alias("period_start"),
        "total_rows",
        "incomplete_rows",
        baseline_rows.alias("baseline_rows"),
        baseline_rate.alias("baseline_incomplete_share"),
        (F.col("total_rows") * factor < baseline_rows)
        .eqNullSafe(True)
        .alias("volume_alert"),
        (incomplete_rate > factor * baseline_rate).eqNullSafe(True).alias("null_alert"),
    )


def fields_in_use(deliveries: DataFrame) -> DataFrame:
    """Count distinct well-formed messages per day, top-level field and JSON type.

    ``status`` compares each field and type with the message schema, and ``first_seen`` is the date
    the pair first appeared.
    """
    parsed = with_parsed_object(deliveries, "fields", "payload", "map<string, variant>")
    observed_schema = F.transform(
        F.map_entries("fields"),
        lambda field: F.struct(
            field.key.alias("field_name"), json_type(field.value).alias("json_type")
        ),
    )
    # There are few distinct schemas, so aggregate by schema before exploding into fields.
    schema_counts = (
        parsed.select(
            "message_id",
            utc_date("publish_time").alias("publish_date"),
            observed_schema.alias("shape"),
        )
        .distinct()
        .groupBy("publish_date", "shape")
        .count()
    )
    daily_counts = (
        schema_counts.select("publish_date", "count", F.inline_outer("shape"))
        .dropna()
        .groupBy("publish_date", "field_name", "json_type")
        .agg(F.sum("count").alias("messages"))
    )
    declared_type = F.coalesce(
        *(
            F.when(F.col("field_name") == name, field_type)
            for name, field_type in MESSAGE_FIELDS.items()
        )
    )
    status = (
        F.when(declared_type.isNull(), "undeclared")
        .when(declared_type == F.col("json_type"), "declared")
        .otherwise("wrong_type")
    )
    first_seen = F.min("publish_date").over(
        Window.partitionBy("field_name", "json_type")
    )
    return daily_counts.withColumns({"status": status, "first_seen": first_seen})


def amount_drift(silver: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of amounts per type and day.

    The baseline is the preceding week. Add-one smoothing is applied to both distributions so that
    an empty bin cannot make the PSI infinite.
    """
    bins = range(len(AMOUNT_BIN_EDGES) + 1)
    amount_bin = sum((F.col("amount") >= edge).cast("int") for edge in AMOUNT_BIN_EDGES)
    binned = silver.withColumn("band", amount_bin)
    daily_counts = binned.groupBy(
        "transaction_type", utc_date("timestamp").alias("event_date")
    ).agg(
        F.count("*").alias("day_rows"),
        *(
            F.count_if(F.col("band") == bin_index).alias(f"day_{bin_index}")
            for bin_index in bins
        ),
    )
    baseline_window = _baseline_window("transaction_type", "event_date")
    with_baseline = daily_counts.withColumns(
        {
            f"baseline_{suffix}": F.sum(f"day_{suffix}").over(baseline_window)
            for suffix in ("rows", *bins)
        }
    )

    def compute_psi_term(bin_index: int) -> Column:
        day_share, baseline_share = (
            (F.col(f"{prefix}_{bin_index}") + 1) / (F.col(f"{prefix}_rows") + len(bins))
            for prefix in ("day", "baseline")
        )
        return (day_share - baseline_share) * F.log(day_share / baseline_share)

    return with_baseline.filter(F.col("baseline_rows").isNotNull()).select(
        "transaction_type",
        "event_date",
        "day_rows",
        "baseline_rows",
        sum(map(compute_psi_term, bins)).alias("drift"),
    )


def null_spike_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which the null rate of a required upload field spikes above its baseline."""
    return null_spikes(read_input(spark, data_dir, UPLOAD_ROWS))


def volume_null_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which upload volume drops or the rate of incomplete rows spikes."""
    return compute_period_health(read_input(spark, data_dir, UPLOAD_ROWS), "loaded_at")


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in each day's messages."""
    return fields_in_use(read_input(spark, data_dir, TOPIC_MESSAGES))


def amount_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each day's amount distribution from the preceding week."""
    return amount_drift(read_clean(spark, data_dir))


def _baseline_window(partition_column: str, date_column: str) -> WindowSpec:
    """Return a window over the preceding ``BASELINE_DAYS`` calendar days, with or without rows."""
    return (
        Window.partitionBy(partition_column)
        .orderBy(F.unix_date(date_column))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
