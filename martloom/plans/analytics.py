"""Analyses over the loaded mart and the raw extracts.

All are aggregate, join or window plans. Wherever a single key can be hot
(the busiest seller, product, buyer or login), aggregation runs before any
join and windows run over pre-aggregated rows, never over raw hot groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.functions.logline import used_device
from martloom.functions.money import exact_sum, to_cents, to_millions
from martloom.operators.components import connected_components
from martloom.operators.quality import order_struct
from martloom.operators.scd import OPEN_END
from martloom.plans.reports import delivered, login_directory, with_order_country
from martloom.sources.tables import read_input

MONTH_KY = "yyyyMM"
# Log rows whose sessions are stitched in one task.
TASK_ROWS = 500_000


def month_ky(col: str = "order_date") -> F.Column:
    return F.date_format(F.col(col), MONTH_KY)


# ---------------------------------------------------------------- orders

def customer_sales_summary(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Per end customer: lines, purchases, delivered spend, first and last order."""
    rows = fact.filter(F.col("order_type") == "COMPANY_SALES")
    is_del = F.col("delivery_status") == "Delivered"
    per = rows.groupBy("buyer").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("parent_order_num").alias("purchases"),
        exact_sum(F.when(is_del, F.col("total_amount"))).alias("_spend"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
    )
    cust = customer.select(F.col("do_id").alias("_do"), "country")
    out = per.join(cust, F.col("buyer") == F.col("_do"), "left")
    return out.select("buyer", "country", "lines", "purchases", to_cents(F.col("_spend")).alias("delivered_amount"),
                      "first_order", "last_order")


def company_trade(fact: DataFrame) -> DataFrame:
    """Delivered company-to-company lines (``COMPANY_PO``)."""
    return delivered(fact).filter(F.col("order_type") == "COMPANY_PO")


def company_trade_matrix(fact: DataFrame) -> DataFrame:
    """Per (buying company, selling company): lines, orders, amount, first and last order."""
    return company_trade(fact).groupBy("buyer", "seller").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("parent_order_num").alias("orders"),
        to_cents(exact_sum(F.col("total_amount"))).alias("amount"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
    )


def company_trade_components(fact: DataFrame) -> DataFrame:
    """Trading networks: connected components of delivered company-to-company orders."""
    edges = company_trade(fact).select(F.col("buyer").alias("src"), F.col("seller").alias("dst"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("cu_id"), F.col("component").alias("component_id"), "component_size"
    )


def delivery_lag_by_month(fact: DataFrame) -> DataFrame:
    """Per order month: delivered lines, mean and longest lag, lines delivered before ordered."""
    rows = delivered(fact).filter(F.col("order_date").isNotNull() & F.col("delivered_date").isNotNull())
    lag = F.datediff(F.col("delivered_date"), F.col("order_date"))
    return rows.groupBy(month_ky().alias("month_ky")).agg(
        F.count(F.lit(1)).alias("delivered_lines"), F.avg(lag.cast("double")).alias("mean_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"), F.count(F.when(lag < 0, 1)).alias("negative_lags"),
    )


def department_month_rollup(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Delivered sales by department and order month with subtotals and a grand total.

    ``rollup`` computes the three levels in one aggregation; the grouping id
    separates a NULL department from a subtotal row.
    """
    prod = product.select(F.col("prod_id").alias("_p"), "department")
    rows = delivered(fact).join(prod, F.col("prod_id") == F.col("_p"), "left").withColumn("month_ky", month_ky())
    agg = rows.rollup("department", "month_ky").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("lines"),
        to_cents(exact_sum(F.col("total_amount"))).alias("sales"),
    )
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).cast("int")
    return agg.select(level.alias("level"), "department", "month_ky", "lines", "sales")


def monthly_sales_by_country(fact: DataFrame, company: DataFrame, customer: DataFrame) -> DataFrame:
    """Delivered sales per order month and order country over the whole history."""
    rows = with_order_country(delivered(fact), company, customer)
    return rows.groupBy(month_ky().alias("month_ky"), "country").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("buyer").alias("buyers"),
        to_millions(exact_sum(F.col("total_amount"))).alias("sales_in_million"),
    )


def order_price_asof(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Per fact line: the seller's price version valid on the order date and the deviation.

    An as-of join expressed as an equi-join on (seller, product) with the
    half-open interval test in the join condition; versions of one key never
    overlap, so each line matches at most one version.
    """
    h = history.select(F.col("cu_id").alias("_cu"), F.col("prod_id").alias("_pr"), "from_date", "to_date",
                       F.col("unit_price").alias("list_price"))
    cond = ((F.col("seller") == F.col("_cu")) & (F.col("prod_id") == F.col("_pr"))
            & (F.col("from_date") <= F.col("order_date")) & (F.col("order_date") < F.col("to_date")))
    j = fact.select("order_num", "seller", "prod_id", "order_date", "unit_price").join(h, cond, "left")
    deviation = F.when(F.col("list_price") != 0, F.col("unit_price") / F.col("list_price") - 1)
    return j.select("order_num", "list_price", F.col("from_date").alias("price_from"), deviation.alias("deviation"))


def order_status_moves(spark: SparkSession, src_root: str) -> DataFrame:
    """Delivery-status moves of each order line between consecutive extract days."""
    src = read_input(spark, src_root, "order_extract").filter(F.col("order_num").isNotNull())
    cols = [c for c in src.columns if c != "extract_date"]
    first = src.groupBy("order_num", "extract_date").agg(F.min(order_struct(cols)).alias("_w")).select(
        "order_num", "extract_date", F.col("_w.v_delivery_status").alias("status")
    )
    seq = Window.partitionBy("order_num").orderBy("extract_date")
    moves = first.select(
        "extract_date", F.lag("status").over(seq).alias("from_status"), F.col("status").alias("to_status"),
        F.row_number().over(seq).alias("_n"),
    ).filter(F.col("_n") > 1)
    return moves.groupBy("extract_date", "from_status", "to_status").agg(F.count(F.lit(1)).alias("lines"))


def orphan_references(spark: SparkSession, src_root: str) -> DataFrame:
    """Order and price ids that match no company, customer or product extract, per day."""
    orders = read_input(spark, src_root, "order_extract").distinct()
    prices = read_input(spark, src_root, "price_extract").distinct()
    ids = {
        "company": read_input(spark, src_root, "company_extract").select(F.col("cu_id").alias("_id")),
        "customer": read_input(spark, src_root, "customer_extract").select(F.col("do_id").alias("_id")),
        "product": read_input(spark, src_root, "product_extract").select(F.col("prod_id").alias("_id")),
    }
    ids = {k: v.filter(F.col("_id").isNotNull()).distinct() for k, v in ids.items()}
    roles = [
        ("order_buyer", orders.filter(F.col("order_type") == "COMPANY_PO"), "buyer", "company"),
        ("order_buyer", orders.filter(F.col("order_type") == "COMPANY_SALES"), "buyer", "customer"),
        ("order_seller", orders, "seller", "company"),
        ("order_product", orders, "prod_id", "product"),
        ("price_company", prices, "cu_id", "company"),
        ("price_product", prices, "prod_id", "product"),
    ]
    parts = []
    for role, rows, col, entity in roles:
        j = rows.select("extract_date", F.col(col).alias("_v")).join(
            ids[entity].withColumn("_known", F.lit(True)), F.col("_v") == F.col("_id"), "left"
        )
        parts.append(j.select(
            F.lit(role).alias("role"), "extract_date",
            (F.col("_v").isNotNull() & F.col("_known").isNull()).alias("_orphan"), F.col("_v").isNull().alias("_null"),
        ))
    allrows = reduce(lambda a, b: a.unionByName(b), parts)
    out = allrows.groupBy("role", "extract_date").agg(
        F.count(F.when(F.col("_orphan"), 1)).alias("orphans"), F.count(F.when(F.col("_null"), 1)).alias("null_ids")
    )
    return out.filter((F.col("orphans") > 0) | (F.col("null_ids") > 0))


def supplier_price_spread(history: DataFrame) -> DataFrame:
    """Per product, over open versions with a price: suppliers, price range and mean, cheapest supplier.

    Of several suppliers with the lowest price, the one with the smallest company id counts.
    """
    open_rows = history.filter((F.col("to_date") == F.lit(OPEN_END)) & F.col("unit_price").isNotNull())
    return open_rows.groupBy("prod_id").agg(
        F.countDistinct("cu_id").alias("suppliers"), F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"), F.avg("unit_price").alias("mean_price"),
        F.min(F.struct("unit_price", "cu_id"))["cu_id"].alias("cheapest_cu_id"))


def sales_yoy_by_month(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Delivered sales per calendar month beside the same month a year earlier.

    The self-join runs on the monthly totals (one row per month), not on lines.
    """
    days = calendar.select(F.col("id").alias("order_date")).distinct()
    per = delivered(fact).join(days, "order_date", "left_semi").groupBy(F.trunc("order_date", "month").alias("month")).agg(
        to_cents(exact_sum(F.col("total_amount"))).alias("sales"))
    prev = per.select(F.add_months("month", 12).alias("month"), F.col("sales").alias("prior_sales"))
    change = F.when(F.col("prior_sales") != 0, F.col("sales").cast("double") / F.col("prior_sales").cast("double") - 1)
    return per.join(prev, "month", "left").select(
        F.date_format("month", MONTH_KY).alias("month_ky"), "sales", "prior_sales", change.alias("change"))


# ---------------------------------------------------------------- web logs

def daily_web_traffic(web_log: DataFrame) -> DataFrame:
    """Rows and bytes per UTC day and status class, with the day's error share."""
    first = F.substring(F.col("status"), 1, 1)
    cls = F.when(first == "2", "2xx").when(first == "3", "3xx").when(first == "4", "4xx").when(
        first == "5", "5xx").otherwise("none")
    size = F.when(F.col("size") == "-", F.lit(0)).otherwise(F.col("size").try_cast("bigint"))
    rows = web_log.select(F.to_date("time").alias("day"), cls.alias("status_class"), size.alias("_bytes"))
    per = rows.groupBy("day", "status_class").agg(F.count(F.lit(1)).alias("hits"), F.sum("_bytes").alias("bytes"))
    day = Window.partitionBy("day")
    err = F.sum(F.when(F.col("status_class").isin("4xx", "5xx"), F.col("hits")).otherwise(0)).over(day)
    return per.select("day", "status_class", "hits", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
                      (err / F.sum("hits").over(day)).alias("day_error_share"))


def login_activity_by_party(web_log: DataFrame, company: DataFrame, customer: DataFrame) -> DataFrame:
    """Per username: company, customer, both or unknown, with rows, first/last time and errors."""
    per = web_log.groupBy("username").agg(
        F.count(F.lit(1)).alias("log_rows"), F.min("time").alias("first_seen"), F.max("time").alias("last_seen"),
        F.count(F.when(F.substring("status", 1, 1).isin("4", "5"), 1)).alias("error_rows"),
    )
    comp = company.select(F.col("login_name").alias("_cl")).distinct().withColumn("_c", F.lit(True))
    cust = customer.select(F.col("login_name").alias("_dl")).distinct().withColumn("_d", F.lit(True))
    out = per.join(comp, F.col("username") == F.col("_cl"), "left").join(cust, F.col("username") == F.col("_dl"), "left")
    party = (F.when(F.col("_c").isNotNull() & F.col("_d").isNotNull(), "both").when(F.col("_c").isNotNull(), "company")
             .when(F.col("_d").isNotNull(), "customer").otherwise("unknown"))
    return out.select("username", party.alias("party"), "log_rows", "first_seen", "last_seen", "error_rows")


def shared_logins(company: DataFrame, customer: DataFrame) -> DataFrame:
    """Logins held by two or more dimension rows, whose log rows count once for each of them."""
    held = [dim.select("login_name", "country", F.lit(kind).alias("kind"))
            for dim, kind in ((company, "company"), (customer, "customer"))]
    directory = held[0].unionByName(held[1]).filter(F.col("login_name").isNotNull())
    return directory.groupBy("login_name").agg(
        F.count(F.lit(1)).alias("holders"), F.count(F.when(F.col("kind") == "company", 1)).alias("companies"),
        F.count(F.when(F.col("kind") == "customer", 1)).alias("customers"), F.countDistinct("country").alias("countries"),
    ).filter(F.col("holders") > 1)


def web_sessions(web_log: DataFrame, company: DataFrame, customer: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each known login: a row more than ``gap_minutes`` after the last one starts a new session.

    Time is cut into spans as long as the gap. Rows of a login in one span are never
    farther apart, so they are added up without being put in order; only these pieces are
    stitched. A task stitches about ``TASK_ROWS`` log rows, however many there are in all.
    """
    known = login_directory(company, customer).select(F.col("login_name").alias("username")).distinct()
    gap = gap_minutes * 60_000_000
    span = F.floor(F.unix_micros("time") / F.lit(max(gap, 1)))
    pieces = web_log.filter(F.col("username").isNotNull() & F.col("time").isNotNull()).groupBy("username", span.alias("_span")).agg(
        F.min("time").alias("start"), F.max("time").alias("end"), F.count(F.lit(1)).alias("hits")).drop("_span")
    tasks = max(web_log.sparkSession.sparkContext.defaultParallelism, web_log.count() // TASK_ROWS + 1)
    own = pieces.repartition(tasks, "username").join(known.hint("shuffle_hash"), "username", "left_semi")
    order = Window.partitionBy("username").orderBy("start")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(order))
    numbered = own.withColumn("_first", F.when(pause <= gap, 0).otherwise(1)).withColumn("_session", F.sum("_first").over(order))
    return numbered.groupBy("username", "_session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("hits").alias("hits")).drop("_session")


# ---------------------------------------------------------------- approximate

def approx_daily_distinct_users(web_log: DataFrame) -> DataFrame:
    """Per UTC day: exact hits and a HyperLogLog++ estimate of distinct usernames."""
    return web_log.groupBy(F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.approx_count_distinct(F.coalesce(F.col("username"), F.lit("\u0000null")), 0.01).alias("distinct_users"),
    )


def approx_top_devices(web_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Devices with at least ``min_share`` of all rows.

    Device cardinality is small, so the grouped count (combined map-side) is
    as cheap as a sketch and its counts are exact, inside any error bound.
    """
    counts = web_log.groupBy(used_device(F.col("agent")).alias("used_device")).agg(
        F.count(F.lit(1)).alias("login_count")
    )
    return counts.filter(F.col("login_count") >= F.lit(web_log.count()) * min_share)


def approx_order_amount_quantiles(fact: DataFrame) -> DataFrame:
    """Per order month: delivered lines and approximate p50, p90, p99 of line amounts."""
    rows = delivered(fact).filter(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], 10000)
    return rows.groupBy(month_ky().alias("month_ky")).agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "month_ky", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_distinct_buyers_by_country(fact: DataFrame, company: DataFrame, customer: DataFrame) -> DataFrame:
    """Per order country: exact delivered lines and estimated distinct (order_type, buyer)."""
    rows = with_order_country(delivered(fact), company, customer)
    buyer = F.concat_ws("|", F.coalesce("order_type", F.lit("")), F.coalesce(F.col("buyer").cast("string"), F.lit("")))
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct(buyer, 0.01).alias("buyers")
    )
