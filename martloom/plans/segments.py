"""Segments of end customers, found by k-means over how recently, how often and for how much they buy.

Only the segments' mean points reach the driver. Each round assigns all customers and
averages them in one aggregation, until no mean moves any more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.functions.money import exact_sum, to_cents
from martloom.session import new_run_dir

MEASURES = ("recency_days", "purchases", "amount")
ROUNDS = 200
Point = tuple[float, ...]


def measures(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per end customer with an order date: ``recency_days``, ``purchases`` and ``amount``."""
    own = fact.filter((F.col("order_type") == "COMPANY_SALES") & F.col("buyer").isNotNull())
    delivered = F.when(F.col("delivery_status") == "Delivered", F.col("total_amount"))
    return own.groupBy("buyer").agg(
        F.date_diff(F.lit(as_of), F.max("order_date")).alias("recency_days"), F.count_distinct("parent_order_num").alias("purchases"),
        to_cents(F.coalesce(exact_sum(delivered), F.lit(0))).cast("decimal(38,2)").alias("amount")).filter("recency_days is not null")


def _distance(point: Point) -> Column:
    return sum(((F.col(f"x{i}") - x) * (F.col(f"x{i}") - x) for i, x in enumerate(point)), F.lit(0.0))


def _nearest(means: list[Point]) -> Column:
    """Number of the nearest mean, ties to the first."""
    return F.array_min(F.array(*[F.struct(_distance(m).alias("d"), F.lit(i).alias("i")) for i, m in enumerate(means)]))


def _farthest(points: DataFrame, means: list[Point]) -> Point | None:
    """The point farthest from its nearest mean, if any lies apart; of several, the one with the smallest numbers."""
    order = F.struct((-_nearest(means)["d"]).alias("d"), *[f"x{i}" for i in range(len(MEASURES))])
    found = points.agg(F.min(order).alias("far")).first()["far"]
    return tuple(found[1:]) if found and found["d"] < 0 else None


def find_means(points: DataFrame, k: int) -> list[Point]:
    """The means of at most ``k`` clusters: one for each different point if there are fewer."""
    means: list[Point] = []
    first = points.agg(F.min(F.struct(*points.columns)).alias("first")).first()["first"]
    if first:
        means.append(tuple(first))
    while first and len(means) < k and (far := _farthest(points, means)):
        means.append(far)
    for _ in range(ROUNDS if means else 0):
        rows = points.groupBy(_nearest(means)["i"].alias("i")).agg(*[F.avg(c).alias(c) for c in points.columns]).collect()
        moved = {row["i"]: tuple(row)[1:] for row in rows}
        # A cluster that has lost all its points starts again where the fit is worst.
        lost = [i for i in range(len(means)) if i not in moved]
        new = [moved.get(i, means[i]) for i in range(len(means))]
        for i in lost:
            new[i] = _farthest(points, list(moved.values())) or means[i]
            moved[i] = new[i]
        if all(abs(a - b) < 1e-9 for old, mean in zip(means, new) for a, b in zip(old, mean)):
            return new
        means = new
    return means


def customer_segments(fact: DataFrame, as_of: dt.date, k: int) -> DataFrame:
    """Every end customer with a ``segment`` from 1, numbered by falling mean amount."""
    spark: SparkSession = fact.sparkSession
    path = new_run_dir(spark, "customers")
    measures(fact, as_of).write.parquet(path)
    customers = spark.read.parquet(path)
    logs = [F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))) for m in MEASURES]
    spread = customers.agg(*[f(x) for x in logs for f in (F.avg, F.stddev_pop)]).first()
    scaled = [((x - (spread[2 * i] or 0.0)) / spread[2 * i + 1] if (spread[2 * i + 1] or 0) > 1e-12 else F.lit(0.0)).alias(f"x{i}")
              for i, x in enumerate(logs)]
    means = find_means(customers.select(*scaled), k)
    placed = customers.select("*", *scaled).select("buyer", *MEASURES, (_nearest(means)["i"] if means else F.lit(0)).alias("_i"))
    rank = placed.groupBy("_i").agg(F.avg("amount").alias("mean")).orderBy(F.desc("mean"), "_i").collect()
    number = F.create_map(*[F.lit(x) for n, row in enumerate(rank, 1) for x in (row["_i"], n)]) if rank else F.create_map(F.lit(0), F.lit(1))
    return placed.select("buyer", "recency_days", "purchases", "amount", number[F.col("_i")].cast("int").alias("segment"))
