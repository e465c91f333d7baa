"""Time arithmetic in UTC.

All functions operate on absolute instants, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    current_timestamp,
    current_timezone,
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

# A fixed datetime, a timestamp column, or None for the current time.
Clock = datetime | Column | None

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DEFAULT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_DATE_PATTERN = r"^\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def utc(*fields: int) -> datetime:
    """Build a UTC datetime, e.g. ``utc(2025, 6, 30, 18)`` for 2025-06-30 18:00 UTC."""
    return datetime(*fields, tzinfo=timezone.utc)


def to_timestamp_column(clock: Clock = None) -> Column:
    """Convert ``clock`` to a timestamp column. Naive datetimes are treated as UTC."""
    if clock is None:
        return current_timestamp()
    if isinstance(clock, datetime):
        return lit(clock if clock.tzinfo else clock.replace(tzinfo=timezone.utc))
    return clock


def resolve_as_of(as_of: datetime | None) -> datetime:
    """Return ``as_of`` or the current time, so multiple Spark jobs share one reference time."""
    return as_of or datetime.now(timezone.utc)


def parse_iso_timestamp(col_name: str) -> Column:
    """Parse a string column as an ISO date or datetime (UTC by default), or null if invalid.

    A plain cast would also accept a bare year, or a time of day resolved against the run date.
    It is safe for the default format in a UTC session, so most rows skip the regex checks.
    """
    text = col(col_name)
    use_fast_path = current_timezone().isin("UTC", "Etc/UTC") & (
        octet_length(text) == len(_DEFAULT_TIMESTAMP_FORMAT)
    )
    for position, char in enumerate(_DEFAULT_TIMESTAMP_FORMAT, 1):
        if char in "-:":
            use_fast_path &= text.substr(position, 1) == char

    zoned_minute_pattern = (
        rf"({_DATE_PATTERN}{_HOUR_MINUTE_PATTERN})({_ZONE_PATTERN})\z"
    )
    normalized = (
        when(use_fast_path, text)
        .when(
            text.rlike(rf"{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"),
            concat(text, lit("Z")),
        )
        .when(
            text.rlike(
                rf"{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_ZONE_PATTERN}\z"
            ),
            text,
        )
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
        .when(
            text.rlike(rf"{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}\z"),
            concat(text, lit(":00Z")),
        )
        .when(
            text.rlike(zoned_minute_pattern),
            regexp_replace(text, zoned_minute_pattern, "$1:00$2"),
        )
    )
    return normalized.try_cast("timestamp")


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + offset // MICROSECOND)


def within_last(col_name: str, period: timedelta, as_of: Clock = None) -> Column:
    """Return ``column >= as_of - period``, comparing the raw column to allow predicate pushdown."""
    return col(col_name) >= shift_timestamp(to_timestamp_column(as_of), -period)


def micros_to_units(micros: Column, unit: timedelta) -> Column:
    """Convert a duration in microseconds to whole units, truncating toward zero."""
    return call_function("div", micros, lit(unit // MICROSECOND))


def elapsed_units(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``, truncated toward zero."""
    return micros_to_units(unix_micros(end) - unix_micros(start), unit)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def _units_since_epoch(timestamp: Column | str, unit: timedelta) -> Column:
    return floor(unix_seconds(timestamp) / (unit // SECOND))


def floor_to(timestamp: Column | str, unit: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval of length ``unit``."""
    return timestamp_seconds(_units_since_epoch(timestamp, unit) * (unit // SECOND))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(_units_since_epoch(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    return pmod(_units_since_epoch(timestamp, HOUR), lit(24)).cast("int")


def hour_start(date_col: str, hour_col: str) -> Column:
    """Build a timestamp from a date and hour; inverse of :func:`utc_date` and :func:`utc_hour`."""
    return timestamp_seconds(
        (unix_date(date_col).cast("long") * 24 + col(hour_col)) * 3600
    )
