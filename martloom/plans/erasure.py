"""Remove the personal data of customers whom the source no longer has.

The loads never delete a row, so a customer deleted at the source would stay in the
dimension, the order fact and the web-log fact with name, address and login.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.plans.orders import fact_table
from martloom.sources.store import MartStore

IN_DIMENSION = ["first_name", "full_name", "last_name", "dob", "login_name"]
IN_ORDERS = ["shipping_address", "delivery_contact"]
IN_WEB_LOG = ["ip", "username"]


def _blank(rows: DataFrame, gone: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``rows`` with NULL in ``columns`` where ``gone`` has the key."""
    marked = rows.join(gone.select(key).distinct().withColumn("_gone", F.lit(True)), key, "left")
    return marked.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns])


def erase_deleted(store: MartStore, state: str, extract: DataFrame, company: DataFrame, customer: DataFrame,
                  web_log: DataFrame) -> DataFrame:
    """Write the three tables without those values, as version ``<state>.erased``; what was concerned, by customer.

    Deleted are customers without a row on the latest day of ``extract``. Log rows are theirs
    by any login they ever had, unless a company or a remaining customer has it now. Rows
    and all other values stay, and parts of the order fact without such rows aren't written.
    """
    fact, version = fact_table(store), f"{state}.erased"
    latest = extract.agg(F.max("extract_date")).first()[0]
    present = extract.filter(F.col("extract_date") == F.lit(latest)).select("do_id")
    deleted = store.write(customer.select("do_id").join(present, "do_id", "left_anti"), "temp", "deleted_customers", version)
    store.write(_blank(customer, deleted, "do_id", IN_DIMENSION), "target", "customer_dim", version)

    buyer = F.when(F.col("order_type") == "COMPANY_SALES", F.col("buyer"))
    parties = fact.read(state).select("order_num", F.explode(F.array_distinct(F.array("ordered_by", buyer))).alias("do_id"))
    ordered = store.write(parties.join(deleted, "do_id"), "temp", "deleted_customer_orders", version)
    touched = fact.touched_by(ordered)
    fact.change(state, version, _blank(fact.read(state, touched), ordered, "order_num", IN_ORDERS), touched)

    in_use = company.select("login_name").unionByName(customer.join(deleted, "do_id", "left_anti").select("login_name"))
    logins = extract.join(deleted, "do_id").select("do_id", "login_name").distinct().join(in_use, "login_name", "left_anti")
    logins = store.write(logins.withColumnRenamed("login_name", "username"), "temp", "deleted_customer_logins", version)
    store.write(_blank(web_log, logins, "username", IN_WEB_LOG), "target", "web_log_fact", version)

    lines = ordered.groupBy("do_id").agg(F.count(F.lit(1)).alias("order_lines"))
    hits = web_log.groupBy("username").agg(F.count(F.lit(1)).alias("hits")).join(logins, "username").groupBy("do_id").agg(
        F.sum("hits").alias("log_rows"))
    return deleted.join(lines, "do_id", "left").join(hits, "do_id", "left").select(
        "do_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("order_lines", "log_rows")])
