"""Time parsing and calendar bucketing as JVM-side column expressions.

All bucketing works on epoch seconds, so results are UTC whatever the session
time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times are accepted only in this exact shape: date, 'T', time to the
# second, then 'Z' or an offset of hours or hours and minutes without a colon.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)\z"

# Calendar dates: yyyy-MM-dd, alone or followed by a space and a time of day.
CALENDAR_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?\z"

FLOOR_DATE = "1900-01-01"

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str, strict_shape: bool = True) -> Column:
    """Parse ISO event text to a timestamp; NULL when it does not parse.

    The text must match the shape exactly (no outer spaces, fractions or colon
    offsets) and name a real instant; the offset is applied.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(EVENT_TIME_FORMAT))
    if not strict_shape:
        return parsed
    return F.when(c.rlike(EVENT_TIME_SHAPE), parsed)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(secs / F.lit(SECONDS_PER_HOUR)) * F.lit(SECONDS_PER_HOUR))


def week_monday(d: Column | str) -> Column:
    """The Monday of the Monday-to-Sunday week holding date ``d``."""
    d = _col(d)
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday maps to 0 days back.
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def parse_calendar_date(c: Column | str) -> Column:
    """Date from ``yyyy-MM-dd`` text, optionally followed by a time of day.

    Other layouts (``MM/dd/yyyy``, ``yyyyMMdd``), impossible dates such as
    2025-02-30, empty text and NULL give NULL.
    """
    c = _col(c)
    return F.when(
        c.rlike(CALENDAR_DATE_SHAPE),
        F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"),
    )


def utc_instant(text: str) -> Column:
    """A timestamp literal for ISO text read as UTC (``2025-05-10 00:00:00`` or with ``T``/``Z``).

    Casting text to a timestamp would read it in the session time zone; this
    does not depend on it.
    """
    moment = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    micros = round(moment.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(1_000_000)).cast("long")
