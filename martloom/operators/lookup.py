"""Surrogate-key lookups against dimensions (left joins: a miss gives NULL)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_key(df: DataFrame, dim: DataFrame, id_col: str, dim_id: str, dim_key: str, alias: str) -> DataFrame:
    """Add ``alias`` = the dimension key whose ``dim_id`` equals ``df[id_col]``.

    The dimension holds one row per id, so the join never multiplies rows.
    Both sides are merged in order of the id: the dimension grows with the
    business, and judged by its compressed files it would be broadcast long after its
    rows have become too many for that. Adaptive execution splits a hot id.
    """
    right = dim.select(F.col(dim_id).alias(f"_{alias}_id"), F.col(dim_key).alias(alias)).hint("merge")
    return df.join(right, F.col(id_col) == F.col(f"_{alias}_id"), "left").drop(f"_{alias}_id")


def lookup_when(
    df: DataFrame, dim: DataFrame, id_col: str, dim_id: str, dim_key: str, alias: str, guard: Column
) -> DataFrame:
    """Like ``lookup_key`` but only rows where ``guard`` holds may match."""
    right = dim.select(F.col(dim_id).alias(f"_{alias}_id"), F.col(dim_key).alias(alias)).hint("merge")
    cond = (F.col(id_col) == F.col(f"_{alias}_id")) & guard
    return df.join(right, cond, "left").drop(f"_{alias}_id")


def lookup_polymorphic(
    df: DataFrame, type_col: str, id_col: str, alias: str, by_type: dict[str, tuple[DataFrame, str, str]]
) -> DataFrame:
    """Resolve an id whose meaning depends on a type column.

    ``by_type`` maps an exact type value to ``(dimension, dim_id, dim_key)``.
    Rows of any other type (or NULL) get NULL.
    """
    out = df
    parts = []
    for i, (type_value, (dim, dim_id, dim_key)) in enumerate(by_type.items()):
        tmp = f"_{alias}_{i}"
        out = lookup_when(out, dim, id_col, dim_id, dim_key, tmp, F.col(type_col) == F.lit(type_value))
        parts.append((type_value, tmp))
    expr = None
    for type_value, tmp in parts:
        expr = (F.when(F.col(type_col) == F.lit(type_value), F.col(tmp)) if expr is None
                else expr.when(F.col(type_col) == F.lit(type_value), F.col(tmp)))
    out = out.withColumn(alias, expr)
    return out.drop(*[tmp for _, tmp in parts])
