"""Row-quality operators: dedupe, first row per key, null-safe change tests.

All are aggregate or join plans, so a hot key (even a third of all rows) is
pre-aggregated on the map side and never lands in one task as a whole group.
The first rows are merged back by key, since there are about as many as rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINNER = "_winner_row"


def order_struct(columns: list[str], prefix: str = "") -> Column:
    """A struct that compares like ``ORDER BY columns ASC NULLS LAST``.

    Each column is preceded by its null flag, so a NULL sorts after every
    value; ``min`` of this struct picks the first row in that order.
    """
    parts = []
    for c in columns:
        parts.append(F.col(prefix + c).isNull().alias(f"n_{c}"))
        parts.append(F.col(prefix + c).alias(f"v_{c}"))
    return F.struct(*parts)


def split_first_per_key(rows: DataFrame, keys: list[str], columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Keep the first row per key by all ``columns`` ascending, NULLs last.

    ``rows`` must already be free of exact repeats. Returns ``(kept, losers)``.
    The winner is found with a partial ``min`` aggregate (map-side combine),
    then joined back on the key; adaptive execution splits a skewed key.
    """
    winners = rows.groupBy(*keys).agg(F.min(order_struct(columns)).alias(WINNER))
    marked = rows.join(winners.hint("merge"), keys, "inner")
    is_winner = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.col(f"{WINNER}.v_{c}")) for c in columns],
    )
    marked = marked.withColumn("_is_first", is_winner).drop(WINNER)
    kept = marked.filter("_is_first").drop("_is_first")
    losers = marked.filter(~F.col("_is_first")).drop("_is_first")
    return kept, losers


def rank_first_per_key(rows: DataFrame, keys: list[str], columns: list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: True on the first row per key (see above), else False."""
    winners = rows.groupBy(*keys).agg(F.min(order_struct(columns)).alias(WINNER))
    marked = rows.join(winners.hint("merge"), keys, "left")
    is_winner = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.col(f"{WINNER}.v_{c}")) for c in columns],
    )
    return marked.withColumn(flag, F.coalesce(is_winner, F.lit(False))).drop(WINNER)


def any_changed(columns: list[str], old: str, new: str) -> Column:
    """True when any column differs null-safely between two prefixed sides.

    NULL against a value is a change; NULL against NULL is not.
    """
    tests = [~F.col(f"{old}{c}").eqNullSafe(F.col(f"{new}{c}")) for c in columns]
    return reduce(lambda a, b: a | b, tests) if tests else F.lit(False)


def changed_columns(columns: list[str], old: str, new: str) -> Column:
    """Comma-joined names of the columns that differ null-safely, in order."""
    names = [F.when(~F.col(f"{old}{c}").eqNullSafe(F.col(f"{new}{c}")), F.lit(c)) for c in columns]
    return F.concat_ws(",", *names)
