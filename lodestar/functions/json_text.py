"""Reading JSON texts that may hold more, or less, than one object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sole_object(line: Column | str, schema: str, **options: str) -> Column:
    """``line`` as a struct of ``schema`` if it is one whole JSON object, else NULL.

    Spark's parser stops behind the first value and so accepts ``{...} junk``
    and ``{...}{...}``. Here the line is parsed as the first of two elements of an
    array: text behind the object breaks the array or changes its length.
    """
    line = F.col(line) if isinstance(line, str) else line
    pair = F.from_json(F.concat(F.lit("["), line, F.lit(',{"_end":true}]')), f"array<struct<{schema}, _end boolean>>", options)
    whole = line.rlike(r"^\s*\{") & (F.size(pair) == 2) & F.coalesce(F.get(pair, F.lit(1))["_end"], F.lit(False))
    return F.when(whole, F.get(pair, F.lit(0)).dropFields("_end"))


def shown_text(line: Column | str, key: str) -> Column:
    """The text under ``key`` in a JSON line that may break off later; NULL if the line does not show it whole."""
    quoted = F.regexp_extract(line, rf'"{key}"\s*:\s*("(?:[^"\\]|\\.)*")', 1)
    return F.get(F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<string>"), F.lit(0))
