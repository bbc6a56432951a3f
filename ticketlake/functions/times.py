"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    overlay,
    pmod,
    substring,
    timestamp_micros,
    trim,
    trunc,
    unix_micros,
    when,
)

from ticketlake.functions.numbers import floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_ISO_DATE = r"\A\d{4}-\d\d-\d\d"
_ISO_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_CANONICAL_TIME = r"T\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def period_number(time: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of the given duration between the Unix epoch and a timestamp."""
    return floor_div(unix_micros(time), to_micros(duration))


def period_start(time: Column | str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its period, such as the UTC hour."""
    return timestamp_micros(period_number(time, duration) * to_micros(duration))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_number(time, HOUR), lit(24)).cast("int")


def utc_period(time: Column | str, unit: str) -> Column:
    """Return the start date of a timestamp's UTC "day", "week" (starting Monday) or "month"."""
    return utc_date(time) if unit == "day" else trunc(utc_date(time), unit)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO date or datetime, assuming UTC unless it has an offset; null for any other string.

    A plain cast would use the session time zone and fill in today's date for time-only strings, so
    a replay could produce different rows than the original run.
    """
    trimmed = trim(text)
    with_time_zone = (
        when(text.rlike(rf"{_ISO_DATE}{_CANONICAL_TIME}\z"), concat(text, lit("Z")))
        .when(
            trimmed.rlike(rf"{_ISO_DATE}{_ISO_TIME}\z"),
            concat(_pad_seconds(trimmed), lit("Z")),
        )
        .when(
            trimmed.rlike(rf"{_ISO_DATE}{_ISO_TIME}{_ISO_ZONE}\z"),
            _pad_seconds(trimmed),
        )
        .when(trimmed.rlike(rf"{_ISO_DATE}\z"), concat(trimmed, lit("T00:00:00Z")))
    )
    return with_time_zone.try_cast("timestamp")


def _pad_seconds(text: Column) -> Column:
    """Insert ":00" if seconds are missing. They are optional in ISO 8601, but Spark needs them before a zone."""
    separator_pos = len("yyyy-mm-ddThh:mm") + 1
    has_seconds = substring(text, separator_pos, 1) == ":"
    return when(has_seconds, text).otherwise(
        overlay(text, lit(":00"), separator_pos, 0)
    )
