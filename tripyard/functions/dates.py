"""Date and time column expressions. All of them assume a UTC session."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.numeric import col_


def to_date_value(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def day_start(value) -> Column:
    """Midnight UTC of a date, as a timestamp literal folded by the optimizer."""
    return F.lit(to_date_value(value).isoformat() + " 00:00:00").cast("timestamp")


def within_dates(c: Column | str, date_from, date_to) -> Column:
    """Calendar date of timestamp ``c`` lies in [date_from, date_to], both ends included.

    Written as half-open bounds on the bare column so the predicate reaches the
    Parquet scan; a reversed range selects nothing.
    """
    c = col_(c)
    hi = to_date_value(date_to) + dt.timedelta(days=1)
    return (c >= day_start(date_from)) & (c < day_start(hi))


def within_date_column(c: Column | str, date_from, date_to) -> Column:
    """Like :func:`within_dates` for a ``date`` column."""
    lo = to_date_value(date_from)
    hi = to_date_value(date_to)
    c = col_(c)
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole-second difference ``end - start``; may be negative."""
    return F.unix_timestamp(col_(end)) - F.unix_timestamp(col_(start))


def hour_text(ts: Column | str) -> Column:
    """Hour key ``YYYY-MM-DDTHH`` of a timestamp."""
    return F.date_format(col_(ts), "yyyy-MM-dd'T'HH")


# Accepted pickup texts: 'YYYY-MM-DD HH:MM:SS', or ISO 8601 with 'T' and an
# optional fraction of a second.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)$"


def parse_event_time(text: Column | str) -> Column:
    """Pickup text as a UTC timestamp; ``None``, null and other text give null.

    Nothing raises: impossible dates such as month 13 also give null.
    """
    t = col_(text)
    return F.when(t.rlike(EVENT_TIME_PATTERN), t).try_cast("timestamp")
