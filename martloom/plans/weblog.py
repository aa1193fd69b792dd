"""Web access logs: file inventory, first delivery, parse, quarantine, fact.

Files land as rows of (file_name, line, received_at). Only names starting
``weblog_`` and ending ``.log`` are log files. A file can be delivered more
than once. The lines of one delivery arrive within a minute of each other, so a
longer pause starts a new delivery. Each file is loaded once, from its first
delivery; identical lines inside it are all kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.functions.logline import log_time_text, parse_log_time, split_fields, tz_offset

DEFAULT_RUN_TS = dt.datetime(2022, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
FIELDS = 10
DELIVERY_GAP_SECONDS = 60


def is_log_file(name: F.Column) -> F.Column:
    """``weblog_*.log``, case-sensitive; ``.log.partial`` and ``access_*`` are not."""
    return name.startswith("weblog_") & name.endswith(".log")


def _second() -> F.Column:
    return F.date_trunc("second", F.col("received_at"))


def delivery_seconds(rows: DataFrame) -> DataFrame:
    """``file_name``, each ``_second`` in which lines of the file arrived, and its ``delivery``.

    ``delivery`` is the instant at which the delivery began. A line that arrives more than a
    minute after the one before it in its file starts a new one. Arrivals are first combined by
    second, so that only these are put in order.
    """
    arrivals = rows.groupBy("file_name", _second().alias("_second")).agg(
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last"))
    order = Window.partitionBy("file_name").orderBy("_second")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(order))
    starts = arrivals.withColumn("_start", F.when(pause <= DELIVERY_GAP_SECONDS * 1_000_000, None).otherwise(F.col("_first")))
    return starts.select("file_name", "_second", F.last("_start", ignorenulls=True).over(order).alias("delivery"))


def with_delivery(rows: DataFrame) -> DataFrame:
    """Add ``delivery``, the instant at which the delivery of a line's file began."""
    return rows.withColumn("_second", _second()).join(delivery_seconds(rows), ["file_name", "_second"]).drop("_second")


def first_delivery_seconds(rows: DataFrame) -> DataFrame:
    """The ``delivery_seconds`` of each file's first delivery."""
    first = F.min("delivery").over(Window.partitionBy("file_name"))
    return delivery_seconds(rows).withColumn("_begin", first).filter(F.col("delivery") == F.col("_begin")).drop("_begin")


def lines_arrived_in(rows: DataFrame, seconds: DataFrame) -> DataFrame:
    """The lines whose file and second of arrival are in ``seconds``.

    These are few beside the lines. They are hashed where the lines are, so that neither are
    they collected for a broadcast nor are whole lines sorted.
    """
    return rows.withColumn("_second", _second()).join(
        seconds.select("file_name", "_second").hint("shuffle_hash"), ["file_name", "_second"], "left_semi").drop("_second")


def first_deliveries(access_log: DataFrame) -> DataFrame:
    """Per log file: first delivery, earliest instant, deliveries count."""
    logs = with_delivery(access_log.filter(is_log_file(F.col("file_name"))))
    return logs.groupBy("file_name").agg(
        F.min("delivery").alias("delivery"),
        F.min("received_at").alias("first_received_at"),
        F.countDistinct("delivery").alias("deliveries"),
    )


def considered_lines(access_log: DataFrame) -> DataFrame:
    """The lines a load takes: log files only, each at its first delivery."""
    logs = access_log.filter(is_log_file(F.col("file_name")))
    return lines_arrived_in(logs, first_delivery_seconds(logs))


def parse_lines(rows: DataFrame) -> DataFrame:
    """Every line split into fields: file_name, received_at, field_count, f1..f10."""
    parsed = rows.withColumn("_f", split_fields(F.col("line")))
    return parsed.select(
        "file_name", "received_at",
        F.size("_f").cast("int").alias("field_count"),
        *[F.get(F.col("_f"), i).alias(f"f{i + 1}") for i in range(FIELDS)],
    )


def screen_lines(rows: DataFrame) -> DataFrame:
    """Parsed lines with ``time``, ``tz_offset`` and ``reason`` (NULL when good).

    ``field_count`` when the line does not have exactly 10 fields, else
    ``bad_time`` when its time does not parse.
    """
    f = rows.withColumn("_f", split_fields(F.col("line")))
    f = f.withColumn("_n", F.size("_f"))

    def get(i: int) -> F.Column:
        return F.get(F.col("_f"), i - 1)

    time = parse_log_time(log_time_text(get(4), get(5)))
    f = f.withColumn("time", F.when(F.col("_n") == FIELDS, time))
    reason = F.when(F.col("_n") != FIELDS, F.lit("field_count")).when(F.col("time").isNull(), F.lit("bad_time"))
    return f.select(
        "file_name", "line", "received_at",
        get(1).alias("ip"), get(2).alias("identity"), get(3).alias("username"), "time",
        tz_offset(get(5)).alias("tz_offset"), get(6).alias("request"), get(7).alias("status"),
        get(8).alias("size"), get(9).alias("referer"), get(10).alias("agent"),
        reason.alias("reason"),
    )


FACT_COLUMNS = ["ip", "identity", "username", "time", "tz_offset", "request", "status", "size", "referer", "agent"]


def to_fact(screened: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Good lines as web-log fact rows, both audit times ``run_ts``."""
    ts = F.lit(run_ts).cast("timestamp")
    return screened.filter(F.col("reason").isNull()).select(
        *FACT_COLUMNS, ts.alias("rcd_insert_dt"), ts.alias("rcd_update_dt")
    )


def to_quarantine(screened: DataFrame) -> DataFrame:
    return screened.filter(F.col("reason").isNotNull()).select("file_name", "line", "reason")


def collect_files(access_log: DataFrame) -> DataFrame:
    """One row per log file: deliveries, first arrival, lines of the first delivery."""
    logs = with_delivery(access_log.filter(is_log_file(F.col("file_name"))))
    per_delivery = logs.groupBy("file_name", "delivery").agg(
        F.count(F.lit(1)).alias("lines"), F.min("received_at").alias("arrived")
    )
    return per_delivery.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived").alias("first_received_at"),
        F.min_by("lines", "delivery").alias("line_count"),
    )


def redelivered_files(access_log: DataFrame) -> DataFrame:
    """Files delivered two or more times, and whether every copy holds the same lines.

    Copies are compared as multisets: count each distinct line per delivery,
    then a file is identical when every (line, count) pair appears in all
    of its deliveries, checked with counts instead of pairwise comparison.
    """
    logs = with_delivery(access_log.filter(is_log_file(F.col("file_name"))))
    per_delivery = logs.groupBy("file_name", "delivery").agg(
        F.count(F.lit(1)).alias("lines"), F.min("received_at").alias("arrived"),
        F.max("received_at").alias("arrived_last"),
    )
    files = per_delivery.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived").alias("first_received_at"),
        F.max("arrived").alias("last_received_at"),
        F.min_by("lines", "delivery").alias("lines_first"),
    ).filter(F.col("deliveries") >= 2)
    line_counts = logs.join(files.select("file_name"), "file_name", "left_semi").groupBy(
        "file_name", "delivery", "line"
    ).agg(F.count(F.lit(1)).alias("n"))
    pairs = line_counts.groupBy("file_name", "line", "n").agg(F.count(F.lit(1)).alias("in_deliveries"))
    mismatched = pairs.join(files.select("file_name", "deliveries"), "file_name").filter(
        F.col("in_deliveries") != F.col("deliveries")
    ).select("file_name").distinct().withColumn("_diff", F.lit(True))
    out = files.join(mismatched, "file_name", "left")
    return out.select(
        "file_name", "deliveries", "first_received_at", "last_received_at",
        F.col("_diff").isNull().alias("identical"), "lines_first",
    )


def late_lines(access_log: DataFrame) -> DataFrame:
    """Good lines per arrival day, those recorded over 24 hours before arrival, max lateness."""
    screened = screen_lines(considered_lines(access_log)).filter(F.col("reason").isNull())
    lateness = F.col("received_at").cast("double") - F.col("time").cast("double")
    s = screened.select(F.to_date(F.col("received_at")).alias("arrival_day"), lateness.alias("_late"))
    return s.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_late") > 24 * 3600, 1)).alias("late_lines"),
        (F.max("_late") / 3600.0).alias("max_lateness_hours"),
    )


# Reference SQL (DuckDB): the file inventory, for files whose deliveries each
# arrive within one second.
COLLECT_WEB_LOG_FILES_SQL = """
WITH l AS (SELECT file_name, received_at, date_trunc('second', received_at) AS delivery FROM access_log
           WHERE starts_with(file_name, 'weblog_') AND ends_with(file_name, '.log')),
d AS (SELECT file_name, delivery, count(*) AS lines, min(received_at) AS arrived FROM l GROUP BY ALL)
SELECT file_name, count(*) AS deliveries, min(arrived) AS first_received_at, arg_min(lines, delivery) AS line_count
FROM d GROUP BY file_name
"""
