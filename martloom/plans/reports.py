"""The mart's reports and their general forms.

Reports read the loaded mart (fact, dimensions, calendar, web-log fact).
Aggregations run before joins wherever the join key allows it, so a hot
login or product is pre-aggregated on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.functions.logline import used_device
from martloom.functions.money import exact_sum, to_cents, to_millions
from martloom.operators.keys import assign_keys

DEFAULT_AS_OF = dt.date(2022, 6, 30)
DELIVERED = "Delivered"


def delivered(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("delivery_status") == F.lit(DELIVERED))


# ---- devices ----

def device_counts(web_log: DataFrame) -> DataFrame:
    """Rows per device (see ``used_device``), every fact row counted."""
    return web_log.groupBy(used_device(F.col("agent")).alias("used_device")).agg(
        F.count(F.lit(1)).alias("login_count")
    )


def report_top_devices(web_log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent devices, ties by device text ascending."""
    return device_counts(web_log).orderBy(F.col("login_count").desc(), F.col("used_device").asc()).limit(k)


def device_usage_all(web_log: DataFrame) -> DataFrame:
    """Every device with its count, share of all rows and dense position.

    Device texts are free-form and grow with the log, so they are ranked in
    many tasks instead of one window.
    """
    counts = device_counts(web_log).withColumn("_rarity", -F.col("login_count"))
    ranked = assign_keys(counts, ["_rarity", "used_device"], "position")
    return ranked.select(
        "used_device", "login_count", (F.col("login_count") / F.lit(web_log.count())).alias("share"),
        F.col("position").cast("int").alias("position"),
    )


# ---- monthly sales ----

def report_monthly_sales_last_year(fact: DataFrame, calendar: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Delivered sales per month of the calendar year before ``as_of``, in millions.

    Orders join the calendar on their date (outside the calendar they drop
    out); the calendar side is filtered to one year first, 366 rows at most,
    so it is broadcast.
    """
    year = as_of.year - 1
    cal = calendar.filter(F.col("year_ky") == year).select(
        "id", "month_end_date", "month_ky", F.concat(F.col("year_ky").cast("string"), F.lit(" "), "month_desc").alias("month")
    )
    rows = delivered(fact).join(F.broadcast(cal), F.col("order_date") == F.col("id"), "inner")
    return rows.groupBy("month_end_date", "month_ky", "month").agg(
        to_millions(exact_sum(F.col("total_amount")), 10).alias("monthly_sales_in_million")
    )


# ---- countries ----

def login_directory(company: DataFrame, customer: DataFrame) -> DataFrame:
    """(login_name, country) of every company and customer row, repeats kept."""
    return company.select("login_name", "country").unionByName(customer.select("login_name", "country"))


def log_rows_per_country(web_log: DataFrame, company: DataFrame, customer: DataFrame) -> DataFrame:
    """Matched log rows and distinct matched users per login country.

    Log rows are counted per user first, so the join sees one row per user
    however many lines a busy login writes.
    """
    per_user = web_log.groupBy("username").agg(F.count(F.lit(1)).alias("rows"))
    directory = login_directory(company, customer)
    matched = per_user.join(directory, F.col("username") == F.col("login_name"), "inner")
    return matched.groupBy("country").agg(
        F.sum("rows").cast("long").alias("log_rows"), F.countDistinct("username").alias("distinct_users")
    )


def country_ranking(per_country: DataFrame) -> DataFrame:
    rank = Window.orderBy(F.col("log_rows").desc(), F.col("country").asc_nulls_last())
    return per_country.withColumn("position", F.row_number().over(rank).cast("int"))


def report_top_country(web_log: DataFrame, company: DataFrame, customer: DataFrame) -> DataFrame:
    """One row: the country with the most matched log rows (may be NULL)."""
    per_country = log_rows_per_country(web_log, company, customer)
    return per_country.orderBy(F.col("log_rows").desc(), F.col("country").asc_nulls_last()).limit(1).select("country")


def with_order_country(fact: DataFrame, company: DataFrame, customer: DataFrame) -> DataFrame:
    """Add ``country``: the buyer's (company for ``COMPANY_PO``, customer for
    ``COMPANY_SALES``), else the seller company's; the first non-NULL."""
    comp = company.select(F.col("cu_id").alias("_b_cu"), F.col("country").alias("_b_country"))
    cust = customer.select(F.col("do_id").alias("_b_do"), F.col("country").alias("_c_country"))
    sell = company.select(F.col("cu_id").alias("_s_cu"), F.col("country").alias("_s_country"))
    out = fact.join(comp, (F.col("buyer") == F.col("_b_cu")) & (F.col("order_type") == "COMPANY_PO"), "left")
    out = out.join(cust, (F.col("buyer") == F.col("_b_do")) & (F.col("order_type") == "COMPANY_SALES"), "left")
    out = out.join(sell, F.col("seller") == F.col("_s_cu"), "left")
    out = out.withColumn("country", F.coalesce("_b_country", "_c_country", "_s_country"))
    return out.drop("_b_cu", "_b_country", "_b_do", "_c_country", "_s_cu", "_s_country")


def sales_by_product_country(fact: DataFrame, company: DataFrame, customer: DataFrame) -> DataFrame:
    """Delivered lines, quantity and sales per (order country, product), unknown countries as one group."""
    rows = with_order_country(delivered(fact), company, customer)
    per = rows.groupBy("country", "prod_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty"), exact_sum(F.col("total_amount")).alias("_sum"))
    return per.select("country", "prod_id", "lines", "qty", to_cents(F.col("_sum")).alias("sales"))


def report_popular_products(
    fact: DataFrame, company: DataFrame, customer: DataFrame, product: DataFrame, top_country: DataFrame
) -> DataFrame:
    """Delivered sales per product for orders whose country is the top web-log country.

    The top country is a one-row table, broadcast; a NULL top country
    matches nothing, so the report is then empty. Products join on their
    natural id; unknown products form one NULL group.
    """
    rows = with_order_country(delivered(fact), company, customer)
    rows = rows.join(F.broadcast(top_country.select(F.col("country").alias("_top"))),
                     F.col("country") == F.col("_top"), "inner")
    per = rows.groupBy("prod_id").agg(exact_sum(F.col("total_amount")).alias("_sum"))
    prod = product.select(F.col("prod_id").alias("_p"), "description")
    out = per.join(prod, F.col("prod_id") == F.col("_p"), "left")
    out = out.groupBy(F.col("_p").alias("prod_id"), "description").agg(F.sum("_sum").alias("_sum"))
    return out.select("prod_id", "description", to_millions(F.col("_sum")).alias("total_sales_inmillion"))


def top_products_per_country(
    fact: DataFrame, company: DataFrame, customer: DataFrame, product: DataFrame, k: int = 3
) -> DataFrame:
    """The ``k`` best-selling products by delivered sales in each order country.

    Ranking runs over the (country, product) totals, one row per pair, after
    the map-side pre-aggregation. Equal sales rank by the smaller product id.
    """
    per = sales_by_product_country(fact, company, customer)
    rank = Window.partitionBy("country").orderBy(F.col("sales").desc_nulls_last(), F.col("prod_id").asc_nulls_last())
    top = per.withColumn("position", F.row_number().over(rank).cast("int")).filter(F.col("position") <= k)
    prod = product.select(F.col("prod_id").alias("_p"), "description")
    out = top.join(prod, F.col("prod_id") == F.col("_p"), "left")
    return out.select("country", "position", "prod_id", "description", "sales")
