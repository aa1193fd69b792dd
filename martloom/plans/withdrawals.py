"""Take a faulty order extract back out of the fact."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.plans.dimensions import day_run_ts
from martloom.plans.orders import COMPARED, FACT_COLUMNS, RESOLVED_COLUMNS, fact_table
from martloom.sources.store import MartStore


def replay(lines: DataFrame) -> DataFrame:
    """Fact rows, but for their keys, that loading ``lines`` in the order of ``loaded`` leaves.

    A load that brings a line as it is already changes nothing, so each row is that of
    its line's last change.
    """
    line = F.struct(*COMPARED)
    before = Window.partitionBy("order_num").orderBy("loaded")
    changes = lines.withColumn("_changed", F.lag("loaded").over(before).isNull() | ~line.eqNullSafe(F.lag(line).over(before)))
    last = changes.filter("_changed").groupBy("order_num").agg(
        F.max_by(line, "loaded").alias("line"), F.min("loaded").alias("rcd_insert_dt"), F.max("loaded").alias("rcd_update_dt"))
    return last.select("order_num", "line.*", "rcd_insert_dt", "rcd_update_dt")


def withdraw_day(store: MartStore, state: str, resolved: dict[dt.date, DataFrame], day: dt.date) -> DataFrame:
    """The fact as if the extract of ``day`` had never come, written as state ``<state>.without-<day>``.

    ``resolved`` holds the resolved lines of each day that counts, so days withdrawn earlier
    are left out of it. Only lines that the day brought are made anew, from the other days, and
    only their parts of the fact are written. They keep their keys. A day that is not in
    ``resolved`` changes nothing.
    """
    fact, version = fact_table(store), f"{state}.without-{day}"
    if day not in resolved:
        return fact.read(state)
    accepted = {d: lines.filter(F.col("reject_reason").isNull()).select(
        *RESOLVED_COLUMNS, F.lit(day_run_ts(d)).cast("timestamp_ntz").alias("loaded")) for d, lines in resolved.items()}
    withdrawn = accepted.pop(day).select("order_num")
    touched = fact.touched_by(withdrawn)
    before = fact.read(state, touched)
    rows = before.join(withdrawn, "order_num", "left_anti").select(*FACT_COLUMNS)
    if accepted:
        others = reduce(DataFrame.unionByName, accepted.values()).join(withdrawn, "order_num", "left_semi")
        rows = rows.unionByName(replay(others).join(before.select("order_num", "order_key"), "order_num").select(*FACT_COLUMNS))
    fact.change(state, version, rows, touched)
    return fact.read(version)
