"""Calendar dimension: one row per day generated from ``spark.range``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = dt.date(2019, 1, 1)
DEFAULT_DAYS = 3650
DEFAULT_RUN_TS = dt.datetime(2022, 7, 1, 0, 0, 0)


def date_spine(spark: SparkSession, start: dt.date = DEFAULT_START, days: int = DEFAULT_DAYS) -> DataFrame:
    """``days`` consecutive dates from ``start`` (distributed over range partitions)."""
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("id"))


def build_calendar(
    spark: SparkSession,
    start: dt.date = DEFAULT_START,
    days: int = DEFAULT_DAYS,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """The 14-column calendar: day, month, quarter, half and year keys, month
    name and bounds, opening-hour texts, open flag and audit times.

    Quarter and half-year keys are year followed by ``0q`` / ``01`` or ``02``,
    so they read like month keys (``202101`` is the first quarter of 2021).
    """
    d = F.col("id")
    year = F.year(d).cast("string")
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return date_spine(spark, start, days).select(
        d,
        F.date_format(d, "yyyyMMdd").alias("day_ky"),
        F.date_format(d, "yyyyMM").alias("month_ky"),
        F.date_format(d, "MMMM").alias("month_desc"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.concat(year, F.lit("0"), F.quarter(d).cast("string")).alias("quarter_ky"),
        F.year(d).cast("int").alias("year_ky"),
        F.concat(year, F.when(F.month(d) < 7, F.lit("01")).otherwise(F.lit("02"))).alias("half_year_ky"),
        F.concat(d.cast("string"), F.lit(" 07:00:00")).alias("day_start_time"),
        F.concat(d.cast("string"), F.lit(" 21:00:00")).alias("day_end_time"),
        F.lit(1).cast("int").alias("open_close_cd"),
        ts.alias("row_insrt_tms"),
        ts.alias("row_updt_tms"),
    )
