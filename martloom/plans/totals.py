"""Monthly sales kept up to date from the parts of the order fact that each load has changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.functions.money import exact_sum, to_cents
from martloom.plans.orders import fact_table
from martloom.sources.store import MartStore

TOTALS = "month_ky string, lines long, amount decimal(38,10)"


def by_month(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Delivered lines and their exact amount by month of order, as signed changes."""
    counted = rows.filter((F.col("delivery_status") == "Delivered") & F.col("order_date").isNotNull())
    amount = F.coalesce(exact_sum(F.col("total_amount")), F.lit(0)).cast("decimal(38,10)")
    return counted.groupBy(F.date_format("order_date", "yyyyMM").alias("month_ky")).agg(
        (F.count(F.lit(1)) * sign).alias("lines"), (amount * sign).cast("decimal(38,10)").alias("amount"))


def _summed(name: str) -> Column:
    kind = "long" if name == "lines" else "decimal(38,10)"
    return F.sum(name).cast(kind).alias(name)


def carry_forward(store: MartStore, before: str | None, after: str) -> DataFrame:
    """Totals after a load: those stored before it, less the parts it replaced, plus the parts it wrote.

    Months that had sales once stay, with 0 lines if none are left.
    """
    fact = fact_table(store)
    removed, written = fact.difference(before, after)
    known = store.read("target", "sales_totals", before) if before else store.spark.createDataFrame([], TOTALS)
    changed = known.unionByName(by_month(removed, -1)).unionByName(by_month(written))
    return store.write(changed.groupBy("month_ky").agg(_summed("lines"), _summed("amount")), "target", "sales_totals", after)


def restatements(store: MartStore, before: str | None, after: str) -> DataFrame:
    """Each month's totals after a load and how far the load changed them."""
    now = carry_forward(store, before, after)
    then = store.read("target", "sales_totals", before) if before else store.spark.createDataFrame([], TOTALS)
    earlier = then.select("month_ky", to_cents(F.col("amount")).alias("was"))
    sales = to_cents(F.col("amount"))
    return now.join(earlier, "month_ky", "left").select(
        F.lit(after).cast("date").alias("load_date"), "month_ky", "lines", sales.alias("sales"),
        (sales - F.coalesce("was", F.lit(0))).cast("decimal(38,2)").alias("sales_change"))
