"""Order lines in quarantine, looked up again once the missing parties have arrived."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.operators.quality import order_struct
from martloom.plans.orders import ORDER_COLUMNS, fact_table, new_lines, resolve_orders
from martloom.sources.store import MartStore

MISSING_PARTY = ("no_buyer", "no_seller", "no_product")


def waiting_lines(rejects: dict[dt.date, DataFrame], fact: DataFrame) -> DataFrame:
    """The latest rejected row of each order number that lacked a party and never got into the fact."""
    days = [rows.withColumn("extract_date", F.lit(day)) for day, rows in rejects.items()]
    lines = reduce(DataFrame.unionByName, days).filter(F.col("reject_reason").isin(*MISSING_PARTY) & F.col("order_num").isNotNull())
    latest = F.struct((-F.unix_date("extract_date")).alias("age"), F.col("extract_date"), order_struct(ORDER_COLUMNS).alias("row"))
    chosen = lines.join(fact.select("order_num"), "order_num", "left_anti").groupBy("order_num").agg(F.min(latest).alias("first"))
    return chosen.select(F.col("first.extract_date").alias("extract_date"), *[F.col(f"first.row.v_{c}").alias(c) for c in ORDER_COLUMNS])


def retry_rejected(store: MartStore, state: str, rejects: dict[dt.date, DataFrame], company: DataFrame, customer: DataFrame,
                   product: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Add the lines that can be resolved by now to the fact as state ``<state>.retried``.

    The others stay in quarantine with the reason that holds now. Returns one row for each
    waiting line. Repeating a retry from the same state gives the same fact.
    """
    fact, version = fact_table(store), f"{state}.retried"
    waiting = store.write(waiting_lines(rejects, fact.read(state)), "stage", "stg_orders_waiting", version)
    resolved = store.write(resolve_orders(waiting, company, customer, product), "temp", "tmp_orders_waiting", version)
    accepted = resolved.filter(F.col("reject_reason").isNull())
    touched = fact.touched_by(accepted)
    fact.change(state, version, new_lines(fact.read(state, touched), accepted, fact.top_key(state), run_ts))
    added = fact.read(version, touched).select("order_num", "order_key").join(accepted.select("order_num"), "order_num")
    lines = resolved.join(waiting.select("order_num", "extract_date"), "order_num").join(added, "order_num", "left")
    store.write(lines.filter(F.col("reject_reason").isNotNull()), "rej", "rej_orders_waiting", version)
    return lines.select("order_num", "extract_date", F.col("reject_reason").isNull().alias("recovered"), "order_key", "buyer_key",
                        "seller_key", "prod_key", "total_amount", "reject_reason")
