"""Parsing and formatting of reading times and dates (UTC)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reading time as delivered: year-month-day hour:minute, month, day, hour and
# minute possibly unpadded ("2025-6-3 8:0").
READING_TIME_SHAPE = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}$"
READING_TIME_PATTERN = "y-M-d H:m"
DATE_SHAPE = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DATE_PATTERN = "y-M-d"

DISPLAY_TIME = "yyyy-MM-dd HH:mm"
SNAPSHOT_LABEL = "yyyy-MM-dd_HH-mm"


def reading_time(s: Column) -> Column:
    """Parse a reading time; NULL when the text has another shape or is not a real time."""
    return F.when(
        F.regexp_like(s, F.lit(READING_TIME_SHAPE)),
        F.try_to_timestamp(s, F.lit(READING_TIME_PATTERN)),
    )


def calendar_date(s: Column) -> Column:
    """Parse an install date; NULL when malformed."""
    return F.when(F.regexp_like(s, F.lit(DATE_SHAPE)), F.try_to_date(s, DATE_PATTERN))


def instant(ts: str | datetime) -> datetime:
    """Parse an ISO time (``2025-05-20 08:00[:00]``); naive times are UTC.

    A malformed value raises ValueError, so a bad parameter is an error rather
    than a filter that matches nothing.
    """
    if isinstance(ts, datetime):
        dt = ts
    else:
        dt = datetime.fromisoformat(str(ts).strip())
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt


def at(ts: str | datetime) -> Column:
    """A timestamp literal for an ISO time read in UTC."""
    return F.lit(instant(ts))


def display(ts: Column) -> Column:
    return F.date_format(ts, DISPLAY_TIME)


def snapshot_label(ts: Column) -> Column:
    return F.date_format(ts, SNAPSHOT_LABEL)
