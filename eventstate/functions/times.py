"""Arithmetic, formatting and parsing for timezone-naive timestamps.

Spark's ``date_format``, ``date_trunc`` and ``timestamp_diff`` convert a ``TIMESTAMP_NTZ`` through
the session time zone, which shifts values around daylight-saving transitions. These helpers are
independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventstate.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

# Regex patterns for dates and times of day. Year 0 is not a valid calendar year.
YEAR_PATTERN = "(?!0000)[0-9]{4}"
DATE_PATTERN = YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

_STORED_TIMESTAMP_PATTERN = (
    rf"\A *({DATE_PATTERN} {TIME_PATTERN}(?:\.[0-9]{{1,7}})?) *\z"
)
_US_DATE_PATTERN = rf"\A *([0-9]{{1,2}})/([0-9]{{1,2}})/({YEAR_PATTERN}) *\z"
_EPOCH = datetime(1970, 1, 1)


def timestamp_lit(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``TIMESTAMP_NTZ`` literal."""
    if timestamp.tzinfo is not None:
        raise ValueError(
            f"Ledger times have no zone, but {timestamp.isoformat()} has one"
        )
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def in_time_range(timestamp: Column, start: datetime, end: datetime) -> Column:
    """Check whether ``timestamp`` is in the half-open interval ``[start, end)``."""
    return (timestamp >= timestamp_lit(start)) & (timestamp < timestamp_lit(end))


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole microseconds."""
    interval = end - start
    seconds = interval.cast("bigint")
    fraction = interval - seconds.cast("interval second")
    return seconds * MICROS_PER_SECOND + (fraction * MICROS_PER_SECOND).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def hours_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional hours."""
    return micros_between(start, end) / MICROS_PER_HOUR


def elapsed_ms(start: Column, end: Column) -> Column:
    """Count the millisecond boundaries from ``start`` to ``end``; negative if going backward."""
    epoch = timestamp_lit(_EPOCH)
    start_ms, end_ms = (
        floor_div(micros_between(epoch, ts), 1000) for ts in (start, end)
    )
    return end_ms - start_ms


def shift_days(timestamp: Column, days: int) -> Column:
    """Shift ``timestamp`` by whole days, preserving the time of day."""
    return F.timestamp_add("DAY", F.lit(days), timestamp)


def day_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to midnight at the start of its day."""
    return timestamp.cast("date").cast("timestamp_ntz")


def date_range(start: Column, end: Column) -> Column:
    """Return an array of the calendar dates from ``start`` to ``end``, inclusive."""
    return F.sequence(start.cast("date"), end.cast("date"), F.expr("INTERVAL 1 DAY"))


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return F.timestamp_add("HOUR", F.hour(timestamp), day_start(timestamp))


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the week containing ``timestamp``, as a date."""
    day = timestamp.cast("date")
    return F.date_sub(day, F.weekday(day))


def format_time_of_day(timestamp: Column) -> Column:
    """Format ``timestamp`` as 24-hour ``HH:mm:ss:SSS``; milliseconds are truncated, not rounded."""
    text = timestamp.cast("string")
    return F.concat(F.substring(text, 12, 8), F.lit(":"), _fraction_digits(text, 3))


def format_control_date(timestamp: Column) -> Column:
    """Format a control date for storage: ``yyyy-MM-dd HH:mm:ss`` with seven fractional digits."""
    text = timestamp.cast("string")
    return F.concat(
        F.substring_index(text, ".", 1), F.lit("."), _fraction_digits(text, 7)
    )


def parse_control_date(text: Column) -> Column:
    """Parse a control date in the storage format or as month/day/year; return null otherwise.

    Surrounding spaces are ignored, and a seventh fractional digit is dropped without rounding.
    """
    normalised = F.when(
        text.rlike(_US_DATE_PATTERN),
        F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2"),
    ).otherwise(F.regexp_extract(text, _STORED_TIMESTAMP_PATTERN, 1))
    return normalised.try_cast("timestamp_ntz")


def _fraction_digits(text: Column, precision: int) -> Column:
    return F.rpad(F.substring(text, 21, precision), precision, "0")
