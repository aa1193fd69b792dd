"""What each daily load did: inserts, updates, rejects, versions opened and closed.

Row counts are observed while the loads write their snapshots (``observe``),
so auditing costs no extra pass over the data; reject breakdowns are
aggregations over the written reject tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.plans import weblog
from martloom.plans.mart import Mart
from martloom.sources.tables import read_input


def _rows(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def load_audit_by_day(mart: Mart) -> DataFrame:
    """Per dimension and day: inserted, updated, unchanged, absent, rejected ids."""
    rows = []
    for entity, results in mart.dims.items():
        for r in results:
            c = r.counts
            rows.append((entity, r.day, c.get("insert", 0), c.get("update", 0), c.get("unchanged", 0),
                         c.get("absent", 0), c.get("rejected", 0)))
    return _rows(mart.spark, rows, "entity string, extract_date date, inserted bigint, updated bigint, "
                                   "unchanged bigint, absent bigint, rejected bigint")


def price_load_audit(mart: Mart) -> DataFrame:
    """Per day: accepted keys, rejected rows, versions closed and opened, open after."""
    rows = [(p.day, p.counts.get("accepted", 0), p.counts.get("rejected", 0), p.counts.get("closed", 0),
             p.counts.get("opened", 0), p.counts.get("open_after", 0)) for p in mart.prices]
    return _rows(mart.spark, rows, "extract_date date, accepted bigint, rejected bigint, closed bigint, "
                                   "opened bigint, open_after bigint")


def order_load_audit(mart: Mart, src_root: str) -> DataFrame:
    """Per day: source rows, exact repeats, rejects, and inserted, updated, unchanged lines."""
    rows = []
    for o in mart.orders:
        distinct = o.resolved.count()
        rejected = o.resolved.filter(F.col("reject_reason").isNotNull()).count()
        source = o.counts.get("source_rows", distinct)
        rows.append((o.day, source, source - distinct, rejected, o.counts.get("insert", 0),
                     o.counts.get("update", 0), o.counts.get("unchanged", 0)))
    per_day = _rows(mart.spark, rows, "extract_date date, source_rows bigint, repeats bigint, rejected bigint, "
                                      "inserted bigint, updated bigint, unchanged bigint")
    kinds = read_input(mart.spark, src_root, "order_extract").groupBy("extract_date").agg(
        F.max("extract_kind").alias("extract_kind")
    )
    out = per_day.join(kinds, "extract_date", "left")
    return out.select("extract_date", "extract_kind", "source_rows", "repeats", "rejected", "inserted", "updated",
                      "unchanged")


def reject_summary(mart: Mart, src_root: str) -> DataFrame:
    """Rejected rows per load, day and reason, across all loads and the web log."""
    parts = []
    for entity, results in mart.dims.items():
        for r in results:
            parts.append(r.rejects.select(F.lit(entity).alias("load_name"), F.lit(r.day).alias("extract_date"),
                                          F.col("reject_reason").alias("reason")))
    for p in mart.prices:
        parts.append(p.rejects.select(F.lit("price").alias("load_name"), F.lit(p.day).alias("extract_date"),
                                      F.col("reject_reason").alias("reason")))
    for o in mart.orders:
        parts.append(o.rejects.select(F.lit("order").alias("load_name"), F.lit(o.day).alias("extract_date"),
                                      F.col("reject_reason").alias("reason")))
    firsts = weblog.first_deliveries(read_input(mart.spark, src_root, "access_log")).select(
        "file_name", F.to_date("first_received_at").alias("extract_date")
    )
    parts.append(mart.web_log.quarantine.join(firsts, "file_name", "left").select(
        F.lit("web_log").alias("load_name"), "extract_date", "reason"
    ))
    allrows = reduce(lambda a, b: a.unionByName(b), parts)
    return allrows.groupBy("load_name", "extract_date", "reason").agg(F.count(F.lit(1)).alias("rejected"))
