"""Small labelling expressions shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_TYPE = "unknown"


def type_or_unknown(c: Column | str) -> Column:
    """NULL and empty event types are reported as ``unknown``; others stay as they are."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(UNKNOWN_TYPE))


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty after removing outer white space."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (F.regexp_replace(c, r"(?U)^\s+|\s+$", "") == F.lit(""))
