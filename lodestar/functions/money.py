"""Money expressions. Amounts stay decimal end to end so sums are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times unit price as a decimal; NULL when either factor is NULL."""
    return (_col(quantity).cast("decimal(20,0)") * _col(price)).cast(AMOUNT_TYPE)


def usd_to_cents(amount: Column | str) -> Column:
    """Dollars to cents: times 100, no rounding."""
    return (_col(amount) * F.lit(100)).cast(AMOUNT_TYPE)
