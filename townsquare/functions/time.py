"""Time expressions: epoch milliseconds, UTC calendar days and the response rendering.

All of them give the same answer whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of a timestamp as TIMESTAMP_NTZ, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def render_time(ts: Column) -> Column:
    """Render a timestamp like ``Fri Jan 05 03:04:05 UTC 2024`` (UTC, milliseconds dropped)."""
    # Only the day is formatted as a date. A wall-clock time that the session zone skips when its
    # clocks change would be moved, so the time of day is taken from the plain text form.
    day = utc_date(ts)
    clock = F.regexp_extract(utc_wall_clock(ts).cast("string"), r" (\d\d:\d\d:\d\d)", 1)
    return F.concat(F.date_format(day, "EEE MMM dd "), clock, F.date_format(day, " 'UTC' yyyy"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (a row at exactly midnight belongs to that day)."""
    return F.to_date(utc_wall_clock(ts))


def millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(ts)


def from_millis(ms: Column) -> Column:
    """Timestamp of epoch milliseconds."""
    return F.timestamp_millis(ms)


def is_valid_day(text: str | None) -> bool:
    """True for a strict ``yyyy-MM-dd`` calendar date (``2026-02-30`` is not one)."""
    if text is None or not _DAY.fullmatch(text):
        return False
    try:
        dt.date.fromisoformat(text)
    except ValueError:
        return False
    return True


def parse_day(text: str) -> dt.datetime:
    """Midnight UTC of a strict ``yyyy-MM-dd`` day; anything else raises ``ValueError``."""
    if not is_valid_day(text):
        raise ValueError(f"not a yyyy-MM-dd calendar date: {text!r}")
    day = dt.date.fromisoformat(text)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def day_start(day_text: Column) -> Column:
    """Midnight UTC of a ``yyyy-MM-dd`` string column as a timestamp; null when the day is invalid.

    Built from the epoch offset so the session time zone plays no part.
    """
    valid = day_text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    day = F.try_to_date(day_text, "yyyy-MM-dd")
    ok = valid & day.isNotNull() & (F.date_format(day, "yyyy-MM-dd") == day_text)
    return F.when(ok, F.timestamp_seconds(F.unix_date(day).cast("long") * 86400))
