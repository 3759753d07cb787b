"""Column expressions used by the operators."""

from lodestar.functions.labels import is_blank, type_or_unknown
from lodestar.functions.money import line_amount, usd_to_cents
from lodestar.functions.timeparse import (
    month_start,
    parse_calendar_date,
    parse_event_time,
    seconds_between,
    utc_date,
    utc_hour_start,
    week_monday,
)

__all__ = [
    "is_blank",
    "line_amount",
    "month_start",
    "parse_calendar_date",
    "parse_event_time",
    "seconds_between",
    "type_or_unknown",
    "usd_to_cents",
    "utc_date",
    "utc_hour_start",
    "week_monday",
]
