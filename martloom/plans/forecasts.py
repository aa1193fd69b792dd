"""Next month's demand for each product, from its own level and the season of the whole shop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weights that a month's demand may keep per month of age; the one that would have forecast the last month best is taken.
FADING = [0.3, 0.5, 0.7, 0.85, 0.95]
# Years of even demand that a season's own years are averaged with.
EVEN_YEARS = 1


def monthly_quantities(fact: DataFrame, before: dt.date) -> DataFrame:
    """``prod_id``, ``month`` as a running number and ``qty`` for all months before ``before`` with orders."""
    dated = fact.filter((F.col("order_date") < F.lit(before)) & F.col("prod_id").isNotNull())
    return dated.groupBy("prod_id", _number(F.col("order_date")).alias("month")).agg(F.sum(F.coalesce("qty", F.lit(0.0))).alias("qty"))


def _number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def seasons(monthly: DataFrame) -> DataFrame:
    """``season`` 0 to 11 and its ``factor``: the month's demand over the mean of the year that it ends.

    Months without any order count as 0; the first eleven months have no full year yet and are left out.
    """
    span = monthly.agg(F.min("month").alias("low"), F.max("month").alias("high")).filter("low is not null")
    every = span.select("low", F.explode(F.sequence("low", "high")).alias("month"))
    shop = every.join(monthly.groupBy("month").agg(F.sum("qty").alias("qty")), "month", "left").fillna(0.0, ["qty"])
    # One row for each month of the shop's history.
    year = Window.orderBy("month").rowsBetween(-11, 0)
    shares = shop.withColumn("mean", F.avg("qty").over(year)).filter((F.col("month") >= F.col("low") + 11) & (F.col("mean") > 0))
    known = shares.groupBy((F.col("month") % 12).alias("season")).agg(
        ((F.sum(F.col("qty") / F.col("mean")) + EVEN_YEARS) / (F.count(F.lit(1)) + EVEN_YEARS)).alias("factor"))
    return monthly.sparkSession.range(12).select(F.col("id").cast("int").alias("season")).join(known, "season", "left").fillna(1.0, ["factor"])


def _levels(monthly: DataFrame, factors: DataFrame, month: int, fading: list[float]) -> DataFrame:
    """Each product's forecast for ``month`` from the months before it, for every weight in ``fading``.

    The level is the weighted mean of demand, freed from its season, since the product's first
    month. Months without orders need no row: they add nothing to the sum, only to the weights.
    """
    free = monthly.filter(F.col("month") < month).join(F.broadcast(factors), F.col("month") % 12 == F.col("season")).select(
        "prod_id", "month", (F.col("qty") / F.greatest("factor", F.lit(0.05))).alias("free"), F.explode(F.array(*map(F.lit, fading))).alias("fading"))
    age = F.lit(month - 1) - F.col("month")
    levels = free.groupBy("prod_id", "fading").agg(F.sum(F.col("free") * F.pow("fading", age)).alias("sum"), F.max(age + 1).alias("months"))
    weights = (1 - F.pow("fading", "months")) / (1 - F.col("fading"))
    return levels.withColumn("season", F.lit(month % 12)).join(F.broadcast(factors), "season").select(
        "prod_id", "fading", "months", F.greatest(F.col("sum") / weights * F.col("factor"), F.lit(0.0)).alias("forecast"))


def forecast_demand(monthly: DataFrame, month: dt.date) -> DataFrame:
    """One row for each product ever ordered: ``forecast`` for ``month`` beside the quantity of the month before."""
    number = month.year * 12 + month.month - 1
    last = monthly.filter(F.col("month") == number - 1).select("prod_id", F.col("qty").alias("last_month"))
    # The season's factors come from what was known before the month that the weights are tried on.
    tried = _levels(monthly, seasons(monthly.filter(F.col("month") < number - 1)), number - 1, FADING).join(last, "prod_id", "left")
    missed = F.sum(F.abs(F.col("forecast") - F.coalesce("last_month", F.lit(0.0))))
    best = tried.groupBy("fading").agg(missed.alias("missed")).orderBy("missed", "fading").first()
    chosen = _levels(monthly, seasons(monthly), number, [best["fading"] if best else FADING[-1]])
    return chosen.join(last, "prod_id", "left").select(
        "prod_id", F.lit(month).alias("month"), "forecast", F.coalesce("last_month", F.lit(0.0)).alias("last_month"),
        F.col("months").cast("int").alias("months_known"))
