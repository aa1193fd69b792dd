"""Exact money arithmetic: amounts are summed as decimals, never as doubles.

Double sums depend on the order of addition, and rounding a double halves
differently from rounding a decimal. Each amount is cast to a wide decimal,
summed exactly, scaled and rounded half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,10)"


def exact_sum(amount: Column) -> Column:
    """Exact sum of a double column (NULLs skipped; all NULL gives NULL)."""
    return F.sum(amount.cast(EXACT))


def to_millions(total: Column, precision: int = 38) -> Column:
    """A decimal total in millions, rounded half up to two places."""
    return F.round(total / F.lit(1000000).cast("decimal(7,0)"), 2).cast(f"decimal({precision},2)")


def to_cents(total: Column, precision: int = 38) -> Column:
    """A decimal total rounded half up to two places."""
    return F.round(total, 2).cast(f"decimal({precision},2)")
