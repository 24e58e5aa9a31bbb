"""Event time parsing and day arithmetic, independent of the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted event time form: YYYY-MM-DDTHH:MM:SSZ, UTC.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def parse_event_time(col: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` (UTC wall time) of an exact-form event time, else NULL.

    Impossible dates and times (February 30th, hour 24) give NULL rather than
    an error, and no session time zone is involved.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(EVENT_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def epoch_seconds_ntz(col: Column | str) -> Column:
    """Seconds since 1970-01-01 of a UTC wall-time ``TIMESTAMP_NTZ``."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.datediff(F.to_date(c), F.lit(dt.date(1970, 1, 1))).cast("long") * 86400
        + F.hour(c) * 3600
        + F.minute(c) * 60
        + F.second(c)
    )


def as_date(value) -> dt.date | None:
    """Accept ``date``, ``YYYY-MM-DD`` or ``YYYY/MM/DD``."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip().replace("/", "-")
    return dt.date.fromisoformat(text)


def date_bounds(start, end=None) -> tuple[dt.date, dt.date]:
    """Inclusive day range; the end defaults to the start.  Reversed is an error."""
    lo = as_date(start)
    hi = as_date(end) if end is not None else lo
    if lo is None:
        raise ValueError("a start date is required")
    if hi < lo:
        raise ValueError(f"reversed date range: {lo} > {hi}")
    return lo, hi
