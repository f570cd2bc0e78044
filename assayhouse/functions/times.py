"""UTC calendar arithmetic and ISO-8601 parsing and formatting.

Spark's built-in date functions depend on the session time zone. These helpers use epoch
microseconds, so day and hour boundaries match across sessions. Durations are also in microseconds.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = date(1970, 1, 1)

_MAX_RANGES = 16

_OFFSET = r"(Z|[+-][0-9]{2}:[0-5][0-9])"
_ISO_DATE_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?"
    rf"{_OFFSET}?\z"
)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide integers, with exact results over the full bigint range."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_number(time: Column | str, period_micros: int) -> Column:
    """Return the index of the period containing ``time``, counted from the epoch."""
    return floor_div(F.unix_micros(time), period_micros)


def period_start(time: Column | str, period_micros: int) -> Column:
    """Truncate ``time`` to the start of its epoch-aligned period."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_micros)))


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def day_number(day: date) -> int:
    return (day - EPOCH).days


def midnight(day: date) -> Column:
    """Return the start of a UTC day as a constant timestamp that allows predicate pushdown."""
    return F.timestamp_micros(F.lit(day_number(day) * DAY))


def hour_range_filter(time: str, hours: Collection[int]) -> Column:
    """Build a filter for the given epoch hours from range predicates that Spark can push down.

    If more than ``_MAX_RANGES`` ranges are needed, they are merged across the smallest gaps, so
    the filter also matches the hours in those gaps.
    """
    ordered = sorted(hours)
    gaps = [(prev + 1, curr) for prev, curr in pairwise(ordered) if curr > prev + 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted(
        [*ordered[:1], *sum(widest_gaps, ()), *(hour + 1 for hour in ordered[-1:])]
    )
    timestamps = [F.timestamp_micros(F.lit(bound * HOUR)) for bound in bounds]
    ranges = zip(timestamps[::2], timestamps[1::2])
    predicates = ((F.col(time) >= start) & (F.col(time) < end) for start, end in ranges)
    return reduce(or_, predicates, F.lit(False))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def calendar_periods(day: Column) -> Column:
    """Generate ``grain`` and ``period_start`` for a date's day, week (from Monday) and month."""
    starts = {"day": day, "week": F.trunc(day, "week"), "month": F.trunc(day, "month")}
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return F.inline(F.array(*periods))


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse a full ISO-8601 date-time string, returning null for any other input.

    Surrounding spaces are trimmed, the offset defaults to UTC, and fractions are truncated to
    microseconds. A plain cast is too lenient: it reads ``2024`` as January 1 and ``10:00:00`` as
    a time on the current date.
    """
    trimmed = F.trim(text)
    has_offset = F.right(trimmed, F.lit(len("+00:00"))).rlike(_OFFSET)
    with_offset = F.when(has_offset, trimmed).otherwise(F.concat(trimmed, F.lit("Z")))
    return F.when(trimmed.rlike(_ISO_DATE_TIME), with_offset.try_cast("timestamp"))


def wall_clock_as_utc(wall_clock: str) -> Column:
    """Interpret a timezone-naive timestamp column as UTC."""
    return F.concat(F.col(wall_clock).cast("string"), F.lit("Z")).cast("timestamp")


def format_iso_timestamp(time: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. ``2024-03-01T09:30:00.250000``, omitting a zero fraction."""
    epoch_ntz = F.lit(EPOCH.isoformat()).cast("timestamp_ntz")
    time_ntz = F.timestamp_add("SECOND", period_number(time, SECOND), epoch_ntz)
    micros = F.pmod(F.unix_micros(time), F.lit(SECOND))
    fraction = F.when(micros != 0, F.lpad(micros.cast("string"), 6, "0"))
    return F.concat_ws(
        ".", F.replace(time_ntz.cast("string"), F.lit(" "), F.lit("T")), fraction
    )
