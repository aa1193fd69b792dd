"""Why the mart's delivered sales differ from what the source booked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.functions.money import exact_sum, to_cents
from martloom.operators.quality import order_struct
from martloom.plans.orders import ORDER_COLUMNS
from martloom.plans.reports import delivered


def source_lines(extract: DataFrame) -> DataFrame:
    """The source's latest row of each order number; of several on a day, the first by all columns, NULLs last."""
    latest = F.struct((-F.unix_date("extract_date")).alias("age"), order_struct(ORDER_COLUMNS).alias("row"))
    chosen = extract.filter(F.col("order_num").isNotNull()).groupBy("order_num").agg(F.min(latest).alias("first"))
    return chosen.select(*[F.col(f"first.row.v_{c}").alias(c) for c in ORDER_COLUMNS])


def reconcile(extract: DataFrame, fact: DataFrame) -> DataFrame:
    """Per month of order: booked sales, those of lines that the fact lacks, what was restated, and the mart's sales.

    The source's own totals count as booked; the mart computes totals anew and may know an
    older status or date of a line, all of which shows as restated. Lines without a date form
    a month of their own.
    """
    month = F.date_format("order_date", "yyyyMM").alias("month_ky")
    loaded = fact.select("order_num", F.lit(True).alias("_loaded"))
    booked = delivered(source_lines(extract)).join(loaded, "order_num", "left").select(
        month, F.col("total_amount").alias("booked"), F.col("_loaded").isNull().alias("missing"), F.lit(None).cast("double").alias("mart"))
    known = delivered(fact).select(
        month, F.lit(None).cast("double").alias("booked"), F.lit(False).alias("missing"), F.col("total_amount").alias("mart"))

    def cents(amount: Column) -> Column:
        return to_cents(F.coalesce(exact_sum(amount), F.lit(0).cast("decimal(38,10)")))

    sums = booked.unionByName(known).groupBy("month_ky").agg(
        cents(F.col("booked")).alias("booked_sales"), F.count_if("missing").alias("missing_lines"),
        cents(F.when(F.col("missing"), F.col("booked"))).alias("missing_sales"), cents(F.col("mart")).alias("mart_sales"))
    restated = (F.col("mart_sales") - F.col("booked_sales") + F.col("missing_sales")).cast("decimal(38,2)")
    return sums.select("month_ky", "booked_sales", "missing_lines", "missing_sales", restated.alias("restated_sales"), "mart_sales")
