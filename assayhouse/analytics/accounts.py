"""Account-level reports. None requires all of an account's rows in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayhouse.functions.amounts import amount_where, total_aggregates
from assayhouse.functions.times import DAY, HOUR, utc_date
from assayhouse.operators.ordered import ordered_groups
from assayhouse.operators.silver import read_clean
from assayhouse.operators.trailing import with_trailing_totals
from assayhouse.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    KNOWN_TYPES,
    STRING,
    TableSpec,
    required_field,
)
from assayhouse.sources.scratch import materialize
from assayhouse.sources.warehouse import Warehouse

MONEY_IN = ("DEPOSIT",)
MONEY_OUT = ("WITHDRAWAL", "PAYMENT", "TRANSFER")

VELOCITY_WINDOWS = {"1h": HOUR, "24h": DAY}

ACCOUNT_DAILY = TableSpec(
    "gold_account_daily",
    (
        required_field("account_id", STRING),
        required_field("event_date", DATE),
        required_field("total_transactions", BIGINT),
        *(
            required_field(f"{category.lower()}_amount", DOUBLE)
            for category in ("total", *KNOWN_TYPES, "other")
        ),
    ),
    day_column="event_date",
)


def daily_totals(silver: DataFrame) -> DataFrame:
    """Aggregate by account and day, with an amount column per known type and one for the rest."""
    transaction_type = F.col("transaction_type")
    conditions = {name.lower(): transaction_type == name for name in KNOWN_TYPES}
    conditions["other"] = ~transaction_type.isin(*KNOWN_TYPES)
    return silver.groupBy("account_id", utc_date("timestamp").alias("event_date")).agg(
        *total_aggregates(),
        *(
            F.sum(amount_where(condition)).alias(f"{category}_amount")
            for category, condition in conditions.items()
        ),
    )


def statements(silver: DataFrame) -> DataFrame:
    """Number each account's transactions in time order and add running inflow and outflow totals.

    Transactions of an unknown type get a line number but do not affect either total.
    """
    transaction_type = F.col("transaction_type")
    account_groups = ordered_groups(
        silver, ["account_id"], ["timestamp", "transaction_id"]
    )
    return account_groups.with_running_sums(
        line_number=F.lit(1),
        paid_in=amount_where(transaction_type.isin(*MONEY_IN)),
        paid_out=amount_where(transaction_type.isin(*MONEY_OUT)),
    ).rows


def top_accounts(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the top accounts by transaction count per day and type, with their share of it."""
    group_keys = ["event_date", "transaction_type"]
    dated_df = silver.withColumn("event_date", utc_date("timestamp"))
    account_totals_df = dated_df.groupBy(*group_keys, "account_id").agg(
        *total_aggregates()
    )
    group_totals_df = account_totals_df.groupBy(*group_keys).agg(
        F.sum("total_transactions").alias("all_transactions")
    )
    # With the rank as the only window function, Spark takes each task's top N before the shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("total_transactions"), "account_id"
    )
    ranked_df = account_totals_df.withColumn(
        "account_rank", F.row_number().over(rank_window)
    )
    return (
        ranked_df.filter(F.col("account_rank") <= count)
        .join(group_totals_df, group_keys)
        .select(
            *group_keys,
            "account_rank",
            "account_id",
            "total_transactions",
            "total_amount",
            (F.col("total_transactions") / F.col("all_transactions")).alias(
                "transaction_share"
            ),
        )
    )


def velocity(silver: DataFrame) -> DataFrame:
    """Compute the account's trailing 1-hour and 24-hour count and sum for each transaction."""
    trailing_df = with_trailing_totals(
        silver.drop("transaction_type"), "account_id", VELOCITY_WINDOWS
    )
    metric_columns = [
        name for name in trailing_df.columns if name not in silver.columns
    ]
    return trailing_df.select(
        "transaction_id", "account_id", "timestamp", *metric_columns
    )


def account_daily_totals(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish and return the Gold table of daily account totals."""
    totals_df = daily_totals(read_clean(spark, data_dir))
    return Warehouse.open(spark, namespace).store(ACCOUNT_DAILY, totals_df)


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full-history statement for every account."""
    return statements(materialize(read_clean(spark, data_dir)))


def top_accounts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by transaction count for each day and type."""
    return top_accounts(read_clean(spark, data_dir))


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 1-hour and 24-hour account activity for each cleaned transaction."""
    return velocity(materialize(read_clean(spark, data_dir).drop("transaction_type")))
