"""Merge operators that compute the next snapshot of a target table.

* ``scd1_merge``: type-1 dimension (overwrite changed rows, insert new keys).
* ``scd2_merge``: type-2 history with half-open ``[from_date, to_date)``.

Each returns the next snapshot with a transient ``_action`` column
(insert / update / unchanged / absent, or close / open / keep for history)
so callers can count what the merge did with ``observe`` while writing it.
Target and source both grow with the business, so neither is ever broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.operators.keys import assign_keys, max_key
from martloom.operators.quality import any_changed

OPEN_END = dt.date(9999, 12, 30)  # to_date of the open (current) version
ACTION = "_action"


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select([F.col(c).alias(prefix + c) for c in df.columns])


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    surrogate: str,
    compare: list[str],
    run_ts: dt.datetime,
    out_columns: list[str],
    extra_new: dict | None = None,
) -> DataFrame:
    """Type-1 upsert of ``source`` (one row per ``key``) into ``target``.

    New keys get ``surrogate = max(target) + rank by key``; known keys whose
    ``compare`` columns differ null-safely take all source values and a new
    ``rcd_update_dt``; other rows, and keys absent from the source, stay.
    One full outer join on the key; both sides hold one row per key.
    """
    extra_new = extra_new or {}
    ts = F.lit(run_ts).cast("timestamp_ntz")
    t = _prefixed(target, "t_")
    s = _prefixed(source, "s_")
    joined = t.join(s, F.col(f"t_{key}") == F.col(f"s_{key}"), "full_outer")
    changed = any_changed(compare, "t_", "s_")
    action = (
        F.when(F.col(f"t_{key}").isNull(), F.lit("insert"))
        .when(F.col(f"s_{key}").isNull(), F.lit("absent"))
        .when(changed, F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    joined = joined.withColumn(ACTION, action)

    source_cols = set(source.columns)
    existing = joined.filter(F.col(ACTION) != "insert")
    take_new = F.col(ACTION) == "update"
    kept_cols = []
    for c in out_columns:
        if c == "rcd_update_dt":
            kept_cols.append(F.when(take_new, ts).otherwise(F.col("t_rcd_update_dt")).alias(c))
        elif c in source_cols and c != key:
            kept_cols.append(F.when(take_new, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            kept_cols.append(F.col(f"t_{c}").alias(c))
    existing = existing.select(*kept_cols, ACTION)

    base = max_key(target, surrogate)
    fresh = joined.filter(F.col(ACTION) == "insert").select(
        *[F.col(f"s_{c}").alias(c) for c in source.columns], ACTION
    )
    fresh = assign_keys(fresh, [key], surrogate, base)
    new_cols = []
    for c in out_columns:
        if c in ("rcd_insert_dt", "rcd_update_dt"):
            new_cols.append(ts.alias(c))
        elif c in extra_new:
            new_cols.append(extra_new[c].alias(c))
        else:
            new_cols.append(F.col(c))
    fresh = fresh.select(*new_cols, ACTION)
    return existing.unionByName(fresh)


def scd1_merge(
    target: DataFrame,
    source: DataFrame,
    key: str,
    surrogate: str,
    tracked: list[str],
    run_ts: dt.datetime,
    out_columns: list[str],
) -> DataFrame:
    """Type-1 dimension merge; new rows get ``current_flg = 'Y'``, which never changes."""
    return upsert(
        target, source, key, surrogate, tracked, run_ts, out_columns,
        extra_new={"current_flg": F.lit("Y")},
    )


def scd2_merge(
    history: DataFrame,
    source: DataFrame,
    keys: list[str],
    tracked: list[str],
    as_of: dt.date,
    run_ts: dt.datetime,
    out_columns: list[str],
    surrogate: str = "row_key",
) -> DataFrame:
    """Type-2 merge of ``source`` (one row per ``keys``) into ``history``.

    1. An open version of a source key whose tracked columns differ
       null-safely and that began before ``as_of`` is closed at ``as_of``.
    2. Every source key then lacking an open version gets one,
       ``[as_of, 9999-12-30)``, keyed ``max(row_key) + rank by keys``.
    Closed versions are never touched; keys absent from the source stay open.
    A change on the day a version opened waits for a later day.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    day = F.lit(as_of)
    is_open = F.col("to_date") == F.lit(OPEN_END)
    closed_before = history.filter(~is_open).withColumn(ACTION, F.lit("keep"))
    open_rows = history.filter(is_open)

    s = _prefixed(source, "s_")
    cond = [F.col(k) == F.col(f"s_{k}") for k in keys]
    joined = open_rows.join(s.hint("merge"), cond, "left")
    matched = F.col(f"s_{keys[0]}").isNotNull()
    closing = matched & any_changed(tracked, "", "s_") & (F.col("from_date") < day)
    opened_now = joined.withColumn(ACTION, F.when(closing, F.lit("close")).otherwise(F.lit("keep")))
    opened_now = opened_now.select(
        *[
            F.when(F.col(ACTION) == "close", day).otherwise(F.col("to_date")).alias(c)
            if c == "to_date"
            else F.when(F.col(ACTION) == "close", ts).otherwise(F.col(c)).alias(c)
            if c == "rcd_update_dt"
            else F.col(c)
            for c in out_columns
        ],
        ACTION,
    )

    still_open = opened_now.filter(F.col(ACTION) == "keep").select(*keys)
    fresh = source.join(still_open.hint("merge"), keys, "left_anti")
    base = max_key(history, surrogate)
    fresh = assign_keys(fresh, keys, surrogate, base)
    fresh = fresh.select(
        *[
            day.alias(c) if c == "from_date"
            else F.lit(OPEN_END).alias(c) if c == "to_date"
            else ts.alias(c) if c in ("rcd_insert_dt", "rcd_update_dt")
            else F.col(c)
            for c in out_columns
        ],
        F.lit("open").alias(ACTION),
    )
    return closed_before.select(*out_columns, ACTION).unionByName(opened_now).unionByName(fresh)
