from __future__ import annotations

import hashlib
import hmac
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from assayhouse.functions import times
from assayhouse.functions.amounts import parse_plain_decimal
from assayhouse.functions.privacy import hmac_token, mask_sql
from assayhouse.operators.silver import normalize_timestamp
from tests.compare import collect_sorted_rows
from tests.rows import parse_timestamp

UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

ISO_CASES = {
    "2024-01-01T10:00:00": parse_timestamp("10:00"),
    "2024-01-01 10:00:00.5": parse_timestamp("10:00:00.500000"),
    "  2024-01-01T10:00:00Z ": parse_timestamp("10:00"),
    "2024-01-01T12:30:00+02:00": parse_timestamp("10:30"),
    "2024-01-01T00:00:00-18:00": parse_timestamp("18:00"),
    "2024-01-01T10:00:00.123456999": parse_timestamp("10:00:00.123456"),
    "2024-02-29T00:00:00": parse_timestamp("2024-02-29"),
    "2024-03-10T02:30:00": parse_timestamp("2024-03-10 02:30"),
    "1582-10-10T00:00:00": parse_timestamp("1582-10-10"),
    "1969-12-31T23:59:59.9999999": parse_timestamp("1969-12-31 23:59:59.999999"),
    **dict.fromkeys(
        [
            "",
            "2024",
            "10:00:00",
            "2024-01-01",
            "1704103200",
            "2024-01-01T10:00",
            "2024-1-1T10:00:00",
            "2023-02-29T00:00:00",
            "0000-01-01T00:00:00",
            "2024-01-01T24:00:00",
            "2024-01-01T23:59:60",
            "2024-01-01t10:00:00",
            "2024-01-01T10:00:00.",
            "2024-01-01T10:00:00.1234567890",
            "2024-01-01T10:00:00+18:01",
            "2024-01-01T10:00:00+0200",
            "2024-01-01T10:00:00\n",
            "\t2024-01-01T10:00:00",
            "２０２４-01-01T10:00:00",
        ]
    ),
}


def evaluate_expression(spark, build_expr, values, arrow_type=None) -> dict:
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), arrow_type)}))
    return dict(
        collect_sorted_rows(
            df.select("value", build_expr(F.col("value")).alias("result"))
        )
    )


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns", "Asia/Kathmandu"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_complete_valid_iso_timestamps(spark, settings, zone, ansi):
    settings({"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi})
    assert evaluate_expression(spark, times.parse_iso_timestamp, ISO_CASES) == ISO_CASES


def test_format_iso_timestamp_matches_python_isoformat(spark):
    timestamps = {ts for ts in ISO_CASES.values() if ts} | {datetime.min, datetime.max}
    formatted = evaluate_expression(
        spark, times.format_iso_timestamp, timestamps, UTC_TIMESTAMP_TYPE
    )
    assert formatted == {ts: ts.isoformat() for ts in timestamps}


def test_truncates_to_utc_day_and_hour_before_and_after_epoch(spark):
    timestamps = [
        parse_timestamp(text) + timedelta(microseconds=offset)
        for text in ("1970-01-01", "1900-03-01", "2024-03-10")
        for offset in (-1, 0, 1)
    ]
    assert evaluate_expression(
        spark, times.utc_date, timestamps, UTC_TIMESTAMP_TYPE
    ) == {ts: ts.date() for ts in timestamps}
    hours = evaluate_expression(
        spark,
        lambda ts: times.period_start(ts, times.HOUR),
        timestamps,
        UTC_TIMESTAMP_TYPE,
    )
    assert hours == {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }


def test_calendar_week_starts_on_monday(spark):
    periods_df = spark.range(1).select(times.calendar_periods(F.lit(date(2024, 3, 3))))
    assert dict(collect_sorted_rows(periods_df)) == {
        "day": date(2024, 3, 3),
        "week": date(2024, 2, 26),
        "month": date(2024, 3, 1),
    }


@pytest.mark.parametrize(
    "value",
    [
        "'2024-03-10T02:30:00'",
        "TIMESTAMP_NTZ'2024-03-10 02:30:00'",
        "TIMESTAMP'2024-03-10 02:30:00Z'",
    ],
)
def test_string_ntz_and_ltz_timestamps_normalize_to_same_instant(spark, value):
    normalized_df = normalize_timestamp(spark.sql(f"SELECT {value} AS timestamp"))
    assert normalized_df.dtypes == [("timestamp", "timestamp")]
    assert collect_sorted_rows(normalized_df) == [
        (parse_timestamp("2024-03-10 02:30"),)
    ]


def test_parses_only_plain_decimals(spark):
    invalid_values = [
        "",
        " 5",
        "5\n",
        ".5",
        "5.",
        "1e3",
        "40.00d",
        "1,250",
        "NaN",
        "0x10",
        "9" * 400,
    ]
    cases = {"+5": 5.0, "-0.25": -0.25, "007": 7.0, "131072.01": 131072.01}
    cases.update(dict.fromkeys(invalid_values))
    assert evaluate_expression(spark, parse_plain_decimal, cases) == cases


def test_masking_preserves_length_and_reveals_at_most_two_characters(spark):
    cases = {"ACC-1234": "XXXXXX34", "ABC": "XBC", "AB": "XX", "A": "X", "": ""}
    cases["😀 口座"] = "XX口座"
    assert (
        evaluate_expression(spark, lambda _: F.expr(mask_sql("value")), cases) == cases
    )


# Dummy secrets for testing only.
@pytest.mark.parametrize("secret", ["short", "längér than one block " * 4])
def test_hmac_token_matches_standard_hmac_sha256(spark, secret):
    key = secret.encode()
    ids = ["ACC-1000", "", "口座"]
    expected = {
        id_: hmac.new(key, id_.encode(), hashlib.sha256).hexdigest() for id_ in ids
    }
    assert (
        evaluate_expression(spark, lambda text: hmac_token(spark, text, secret), ids)
        == expected
    )


def test_hmac_token_rejects_empty_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        hmac_token(spark, F.lit("ACC-1000"), "")
