"""Readers for the landed input tables (one Parquet dataset per table)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def extract_days(extract: DataFrame) -> list[dt.date]:
    """The distinct extract days of an extract table, ascending.

    Only the handful of day values reach the driver; the loads then run one
    Spark job per day, in order, as the daily refresh would.
    """
    rows = extract.select("extract_date").distinct().orderBy("extract_date").collect()
    return [r[0] for r in rows]


def rows_of_day(extract: DataFrame, day: dt.date, columns: list[str]) -> DataFrame:
    """The rows of one extract day, projected to the entity's source columns."""
    return extract.filter(F.col("extract_date") == F.lit(day)).select(*columns)
