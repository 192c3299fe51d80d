"""Date and wall-clock timestamp expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Full match of yyyy-MM-dd H:mm:ss. Rejects year 0, which Spark allows but the civil calendar lacks.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d?:\d\d:\d\d\z"
_LEADING_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) - "


def is_valid_timestamp(text: Column) -> Column:
    """Check whether the text is a valid ``yyyy-MM-dd H:mm:ss`` timestamp; false for null."""
    return text.try_cast("timestamp_ntz").isNotNull() & text.rlike(_TIMESTAMP_PATTERN)


def parse_time(text: Column) -> Column:
    """Parse the text as a timestamp; null if it fails :func:`is_valid_timestamp`."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def leading_time(text: Column) -> Column:
    """Extract the timestamp from a ``yyyy-MM-dd HH:mm:ss - `` prefix; null if there is none."""
    return parse_time(F.regexp_extract(text, _LEADING_TIMESTAMP_PATTERN, 1))


def date_key(day: Column) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def month_key(day: Column) -> Column:
    """Return the date's month as a ``yyyyMM`` integer key."""
    return F.year(day) * 100 + F.month(day)


def year_start(year: Column) -> Column:
    """Return 1 January of the year; null outside the years 1 to 9999."""
    return F.when(year.between(1, 9999), F.make_date(year, F.lit(1), F.lit(1)))


def week_start(day: Column) -> Column:
    """Return the Monday of the date's week."""
    return F.date_sub(day, F.weekday(day))


def clock_seconds(timestamp: Column) -> Column:
    """Convert a wall-clock timestamp to epoch seconds, ignoring time zones and DST."""
    return (timestamp - F.expr(EPOCH)).cast("interval second").cast("bigint")


def from_clock_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a wall-clock timestamp; the inverse of :func:`clock_seconds`."""
    return F.expr(EPOCH) + seconds.cast("interval second")
