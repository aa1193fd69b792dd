"""Job entry points: each takes (spark, src_root) and returns a DataFrame.

``src_root`` is the folder of landed input tables (``<name>.parquet``).
Loads write their snapshots under the session's shared checkpoint folder
(``spark.checkpoint.dir``); reports read the mart those loads produce.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.plans import batches, buying
from martloom.plans import dimensions as dims
from martloom.plans import forecasts, reports, segments
from martloom.plans import weblog
from martloom.plans.batches import report_mart
from martloom.plans.calendar import build_calendar
from martloom.plans.erasure import erase_deleted
from martloom.plans.mart import build_mart
from martloom.plans.recommendations import recommend
from martloom.plans.reconciliation import reconcile
from martloom.plans.retries import retry_rejected
from martloom.plans.totals import restatements
from martloom.plans.withdrawals import withdraw_day
from martloom.session import configure, new_run_dir
from martloom.sources.tables import read_input


def _ready(spark: SparkSession) -> SparkSession:
    return configure(spark)


# ---------------------------------------------------------------- loads

def load_company_dim(spark: SparkSession, src_root: str) -> DataFrame:
    """Company dimension after applying every daily company extract in order."""
    return dims.load_dimension(_ready(spark), src_root, new_run_dir(spark, "company"), "company")


def load_customer_dim(spark: SparkSession, src_root: str) -> DataFrame:
    """Customer dimension after applying every daily customer extract in order."""
    return dims.load_dimension(_ready(spark), src_root, new_run_dir(spark, "customer"), "customer")


def load_product_dim(spark: SparkSession, src_root: str) -> DataFrame:
    """Product dimension after applying every daily product extract in order."""
    return dims.load_dimension(_ready(spark), src_root, new_run_dir(spark, "product"), "product")


def load_price_history(spark: SparkSession, src_root: str) -> DataFrame:
    """Type-2 price history after every daily price extract."""
    return build_mart(_ready(spark), src_root).price_history


def load_order_fact(spark: SparkSession, src_root: str) -> DataFrame:
    """Order fact after the full extract and the daily deltas."""
    return build_mart(_ready(spark), src_root).order_fact


def load_web_log_fact(spark: SparkSession, src_root: str) -> DataFrame:
    """Web-log fact: good lines of each log file's first delivery."""
    return build_mart(_ready(spark), src_root).web_log.fact


def quarantine_log_lines(spark: SparkSession, src_root: str) -> DataFrame:
    """Malformed log lines set aside by the web-log load, with the reason."""
    return build_mart(_ready(spark), src_root).web_log.quarantine


def run_daily_batches(spark: SparkSession, src_root: str) -> DataFrame:
    """The ledger rows that each day's extract batch and load batch leave."""
    _ready(spark)
    return batches.run_batches(spark, src_root, new_run_dir(spark, "batches"))[1]


def refresh_mart(spark: SparkSession, src_root: str) -> DataFrame:
    """Run the whole refresh; one row per written target table with its row count."""
    return batches.refresh_mart(_ready(spark), src_root)


def dimension_changes(spark: SparkSession, src_root: str) -> DataFrame:
    """Tracked columns changed per id between consecutive extract days."""
    return dims.dimension_changes(_ready(spark), src_root)


# ---------------------------------------------------------------- web logs

def parse_log_lines(spark: SparkSession, src_root: str) -> DataFrame:
    """Every landed line split into its quote-aware fields, before validation."""
    return weblog.parse_lines(read_input(_ready(spark), src_root, "access_log"))


def collect_web_log_files(spark: SparkSession, src_root: str) -> DataFrame:
    """Inventory of landed log files with deliveries and first-delivery line counts."""
    return weblog.collect_files(read_input(_ready(spark), src_root, "access_log"))


def redelivered_log_files(spark: SparkSession, src_root: str) -> DataFrame:
    """Log files delivered more than once and whether the copies match."""
    return weblog.redelivered_files(read_input(_ready(spark), src_root, "access_log"))


def late_log_lines(spark: SparkSession, src_root: str) -> DataFrame:
    """Good log lines per arrival day, and those recorded over a day before arrival."""
    return weblog.late_lines(read_input(_ready(spark), src_root, "access_log"))


# ---------------------------------------------------------------- reports

def report_top_devices(spark: SparkSession, src_root: str) -> DataFrame:
    """Five most frequent devices in the web-log fact."""
    return reports.report_top_devices(report_mart(_ready(spark), src_root).web_log.fact)


def device_usage_all(spark: SparkSession, src_root: str) -> DataFrame:
    """Every device with its count, share and position."""
    return reports.device_usage_all(report_mart(_ready(spark), src_root).web_log.fact)


def report_monthly_sales_last_year(spark: SparkSession, src_root: str, as_of: dt.date = reports.DEFAULT_AS_OF) -> DataFrame:
    """Delivered sales per month of the year before ``as_of``, in millions."""
    mart = report_mart(_ready(spark), src_root)
    return reports.report_monthly_sales_last_year(mart.order_fact, mart.calendar, as_of)


def report_top_country(spark: SparkSession, src_root: str) -> DataFrame:
    """The login country with the most web-log rows."""
    mart = report_mart(_ready(spark), src_root)
    return reports.report_top_country(mart.web_log.fact, mart.company, mart.customer)


def log_rows_by_country(spark: SparkSession, src_root: str) -> DataFrame:
    """Web-log rows and users per login country, ranked."""
    mart = report_mart(_ready(spark), src_root)
    per = reports.log_rows_per_country(mart.web_log.fact, mart.company, mart.customer)
    return reports.country_ranking(per).select("country", "log_rows", "distinct_users", "position")


def report_popular_products(spark: SparkSession, src_root: str) -> DataFrame:
    """Delivered sales per product for orders in the top web-log country."""
    mart = report_mart(_ready(spark), src_root)
    top = reports.report_top_country(mart.web_log.fact, mart.company, mart.customer)
    return reports.report_popular_products(mart.order_fact, mart.company, mart.customer, mart.product, top)


def sales_by_product_country(spark: SparkSession, src_root: str) -> DataFrame:
    """Delivered sales per product and order country."""
    mart = report_mart(_ready(spark), src_root)
    return reports.sales_by_product_country(mart.order_fact, mart.company, mart.customer)


def top_products_per_country(spark: SparkSession, src_root: str) -> DataFrame:
    """The three best-selling products per order country."""
    mart = report_mart(_ready(spark), src_root)
    return reports.top_products_per_country(mart.order_fact, mart.company, mart.customer, mart.product)


# ---------------------------------------------------------------- resolution and restarts

def resolve_order_keys(spark: SparkSession, src_root: str, day: dt.date = dt.date(2022, 6, 28)) -> DataFrame:
    """One day's distinct order lines with surrogate keys, recomputed total and reject reason."""
    from martloom.plans.orders import order_key_report

    mart = build_mart(_ready(spark), src_root)
    for o in mart.orders:
        if o.day == day:
            return order_key_report(o.resolved)
    raise ValueError(f"no order extract for {day}")


def resolve_price_keys(spark: SparkSession, src_root: str, day: dt.date = dt.date(2022, 6, 28)) -> DataFrame:
    """One day's distinct price rows with both surrogate keys and reject reason."""
    mart = build_mart(_ready(spark), src_root)
    return mart.store.read("temp", "tmp_price_resolved", day.isoformat())


def restart_order_load(spark: SparkSession, src_root: str, stop_day: dt.date | None = None,
                       stop_after: str = "AFTER_REJ_LOAD") -> DataFrame:
    """Stop the order load after a step, resume it from its bookmark, return the final fact.

    By default the load stops on the second extract day after the reject
    step; the resumed run skips finished steps and jobs already COMPLETE.
    """
    from martloom.plans.mart import run_mart
    from martloom.plans.orders import StopAfter

    spark = _ready(spark)
    work = new_run_dir(spark, "restart")
    if stop_day is None:
        days = sorted(r[0] for r in read_input(spark, src_root, "order_extract").select("extract_date").distinct().collect())
        stop_day = days[1] if len(days) > 1 else days[0]
    try:
        run_mart(spark, src_root, work, with_web_log=False, stop_orders=(stop_day, stop_after))
    except StopAfter:
        pass
    return run_mart(spark, src_root, work, with_web_log=False).order_fact


# ---------------------------------------------------------------- ledger

def _ledger(spark: SparkSession, src_root: str) -> tuple[DataFrame, DataFrame]:
    spark = _ready(spark)
    return read_input(spark, src_root, "run_ledger"), read_input(spark, src_root, "job_registry")


def ledger_resolve_jobs(spark: SparkSession, src_root: str) -> DataFrame:
    """Ledger job names mapped case-blind to registry ids; unknown names flagged."""
    from martloom.plans import ledger
    return ledger.resolve_jobs(*_ledger(spark, src_root))


def ledger_state(spark: SparkSession, src_root: str) -> DataFrame:
    """Current state of every job in every batch."""
    from martloom.plans import ledger
    return ledger.state(_ledger(spark, src_root)[0])


def ledger_last_status(spark: SparkSession, src_root: str) -> DataFrame:
    """Status code and last bookmark per registered job in its phase's latest batch."""
    from martloom.plans import ledger
    return ledger.last_status(*_ledger(spark, src_root))


def ledger_latest_batch_rows(spark: SparkSession, src_root: str) -> DataFrame:
    """All ledger rows of each phase's latest batch."""
    from martloom.plans import ledger
    return ledger.latest_batch_rows(_ledger(spark, src_root)[0])


def ledger_bounds(spark: SparkSession, src_root: str) -> DataFrame:
    """Batch id and run-date bounds per phase, one row per phase always."""
    from martloom.plans import ledger
    return ledger.bounds(_ledger(spark, src_root)[0])


def ledger_batches(spark: SparkSession, src_root: str) -> DataFrame:
    """One summary row per batch: dates, completed jobs, open and latest flags."""
    from martloom.plans import ledger
    return ledger.batches(*_ledger(spark, src_root))


def ledger_resume_points(spark: SparkSession, src_root: str) -> DataFrame:
    """Per registered job: start, resume, done or blocked, with the steps left."""
    from martloom.plans import ledger
    return ledger.resume_points(*_ledger(spark, src_root))


def job_run_stats(spark: SparkSession, src_root: str) -> DataFrame:
    """Per job: attempts, batches, errors, restarts and finished durations."""
    from martloom.plans import ledger
    return ledger.run_stats(*_ledger(spark, src_root))


def open_batch(spark: SparkSession, src_root: str, phase: str = "LOAD", run_date: dt.date = dt.date(2022, 7, 1),
               ledger_dir: str | None = None) -> DataFrame:
    """Start a new batch of a phase on top of the given run ledger.

    Events go to ``ledger_dir``, where later calls with the same folder see them.
    Without one, each call works on its own copy of the ledger.
    """
    from martloom.plans import ledger
    from martloom.sources.ledger_log import LedgerLog

    base, registry = _ledger(spark, src_root)
    log = LedgerLog(spark, ledger_dir or new_run_dir(spark, "ledger") + "/events", base)
    return ledger.open_batch(spark, log, registry, phase, run_date)


def close_batch(spark: SparkSession, src_root: str, phase: str = "LOAD", ledger_dir: str | None = None) -> DataFrame:
    """Close the latest batch of a phase and report how its jobs ended; ``ledger_dir`` as for ``open_batch``."""
    from martloom.plans import ledger
    from martloom.sources.ledger_log import LedgerLog

    base, registry = _ledger(spark, src_root)
    log = LedgerLog(spark, ledger_dir or new_run_dir(spark, "ledger") + "/events", base)
    return ledger.close_batch(spark, log, registry, phase)


# ---------------------------------------------------------------- extracts

def _extract(entity: str, spark: SparkSession, src_root: str) -> DataFrame:
    from martloom.plans import extracts
    return extracts.extract_entity(_ready(spark), src_root, new_run_dir(spark, "extract"), entity)


def extract_products_full(spark: SparkSession, src_root: str) -> DataFrame:
    """Unload the product table to extract files; rows as read back."""
    return _extract("product", spark, src_root)


def extract_companies_full(spark: SparkSession, src_root: str) -> DataFrame:
    """Unload the company table to extract files; rows as read back."""
    return _extract("company", spark, src_root)


def extract_customers_full(spark: SparkSession, src_root: str) -> DataFrame:
    """Unload the customer table to extract files; rows as read back."""
    return _extract("customer", spark, src_root)


def extract_prices_full(spark: SparkSession, src_root: str) -> DataFrame:
    """Unload the price table to extract files; rows as read back."""
    return _extract("price", spark, src_root)


def extract_orders_full(spark: SparkSession, src_root: str) -> DataFrame:
    """Unload the order table to extract files; rows as read back."""
    return _extract("orders", spark, src_root)


def extract_orders_delta(spark: SparkSession, src_root: str) -> DataFrame:
    """Unload order lines updated in the last two days to the delta folder."""
    from martloom.plans import extracts
    return extracts.extract_orders_delta(_ready(spark), src_root, new_run_dir(spark, "extract"))


def stage_load_typed(spark: SparkSession, src_root: str) -> DataFrame:
    """Unload the order table, then replace its stage table with the typed extract."""
    from martloom.plans import extracts
    return extracts.stage_from_extract(_ready(spark), src_root, new_run_dir(spark, "stage"), "orders")


def extract_duplicate_profile(spark: SparkSession, src_root: str) -> DataFrame:
    """Per extract table and day: rows, exact repeats, NULL and contested keys."""
    from martloom.plans import extracts
    return extracts.duplicate_profile(_ready(spark), src_root)


def create_layer_tables(spark: SparkSession, src_root: str) -> DataFrame:
    """Create the empty typed tables of every layer; one row per table."""
    from martloom.sources.store import create_layer_tables as create
    return create(_ready(spark), new_run_dir(spark, "layers"))


# ---------------------------------------------------------------- audits

def order_load_audit(spark: SparkSession, src_root: str) -> DataFrame:
    """Per extract day: order lines inserted, updated, unchanged, rejected, repeated."""
    from martloom.plans import audits
    return audits.order_load_audit(build_mart(_ready(spark), src_root), src_root)


def price_load_audit(spark: SparkSession, src_root: str) -> DataFrame:
    """Per extract day: price versions opened and closed, rows rejected."""
    from martloom.plans import audits
    return audits.price_load_audit(build_mart(_ready(spark), src_root))


def load_audit_by_day(spark: SparkSession, src_root: str) -> DataFrame:
    """Per dimension and day: ids inserted, updated, unchanged, absent, rejected."""
    from martloom.plans import audits
    return audits.load_audit_by_day(build_mart(_ready(spark), src_root))


def reject_summary(spark: SparkSession, src_root: str) -> DataFrame:
    """Quarantined rows per load, day and reason."""
    from martloom.plans import audits
    return audits.reject_summary(build_mart(_ready(spark), src_root), src_root)


def price_history_check(spark: SparkSession, src_root: str) -> DataFrame:
    """Validity of the price history per company and product."""
    from martloom.plans.prices import check_history
    return check_history(build_mart(_ready(spark), src_root).price_history)


def orphan_references(spark: SparkSession, src_root: str) -> DataFrame:
    """Order and price ids that point at no extracted entity, per role and day."""
    from martloom.plans import analytics
    return analytics.orphan_references(_ready(spark), src_root)


def order_status_moves(spark: SparkSession, src_root: str) -> DataFrame:
    """Delivery-status moves between consecutive extract days."""
    from martloom.plans import analytics
    return analytics.order_status_moves(_ready(spark), src_root)


# ---------------------------------------------------------------- analyses

def _mart_call(name: str, spark: SparkSession, src_root: str, *parts: str) -> DataFrame:
    from martloom.plans import analytics
    mart = build_mart(_ready(spark), src_root)
    frames = {"fact": mart.order_fact, "company": mart.company, "customer": mart.customer,
              "product": mart.product, "history": mart.price_history, "calendar": mart.calendar,
              "web_log": mart.web_log.fact if mart.web_log else None}
    return getattr(analytics, name)(*[frames[p] for p in parts])


def customer_sales_summary(spark: SparkSession, src_root: str) -> DataFrame:
    """Per end customer: lines, purchases, delivered spend, first and last order."""
    return _mart_call("customer_sales_summary", spark, src_root, "fact", "customer")


def company_trade_matrix(spark: SparkSession, src_root: str) -> DataFrame:
    """Delivered trade per buying and selling company."""
    return _mart_call("company_trade_matrix", spark, src_root, "fact")


def company_trade_components(spark: SparkSession, src_root: str) -> DataFrame:
    """Trading networks of companies (connected components)."""
    return _mart_call("company_trade_components", spark, src_root, "fact")


def delivery_lag_by_month(spark: SparkSession, src_root: str) -> DataFrame:
    """Order-to-delivery lag per order month."""
    return _mart_call("delivery_lag_by_month", spark, src_root, "fact")


def department_month_rollup(spark: SparkSession, src_root: str) -> DataFrame:
    """Delivered sales by department and month with subtotals and grand total."""
    return _mart_call("department_month_rollup", spark, src_root, "fact", "product")


def monthly_sales_by_country(spark: SparkSession, src_root: str) -> DataFrame:
    """Delivered sales per order month and country."""
    return _mart_call("monthly_sales_by_country", spark, src_root, "fact", "company", "customer")


def order_price_asof(spark: SparkSession, src_root: str) -> DataFrame:
    """Each order line's valid price version and the charged price's deviation."""
    return _mart_call("order_price_asof", spark, src_root, "fact", "history")


def supplier_price_spread(spark: SparkSession, src_root: str) -> DataFrame:
    """Per product: current supplier count, price range and cheapest supplier."""
    return _mart_call("supplier_price_spread", spark, src_root, "history")


def sales_yoy_by_month(spark: SparkSession, src_root: str) -> DataFrame:
    """Delivered sales per month beside the same month a year earlier."""
    return _mart_call("sales_yoy_by_month", spark, src_root, "fact", "calendar")


def daily_web_traffic(spark: SparkSession, src_root: str) -> DataFrame:
    """Web-log rows and bytes per UTC day and status class."""
    return _mart_call("daily_web_traffic", spark, src_root, "web_log")


def login_activity_by_party(spark: SparkSession, src_root: str) -> DataFrame:
    """Per web login: company, customer, both or unknown, with activity."""
    return _mart_call("login_activity_by_party", spark, src_root, "web_log", "company", "customer")


def shared_logins(spark: SparkSession, src_root: str) -> DataFrame:
    """Logins claimed by several dimension rows and how often their rows count."""
    return _mart_call("shared_logins", spark, src_root, "company", "customer")


def web_sessions(spark: SparkSession, src_root: str) -> DataFrame:
    """Sessions of known logins split by 30 minutes of inactivity."""
    return _mart_call("web_sessions", spark, src_root, "web_log", "company", "customer")


def approx_daily_distinct_users(spark: SparkSession, src_root: str) -> DataFrame:
    """Per UTC day: hits and approximate distinct usernames."""
    return _mart_call("approx_daily_distinct_users", spark, src_root, "web_log")


def approx_top_devices(spark: SparkSession, src_root: str) -> DataFrame:
    """Devices with at least 1% of web-log rows."""
    return _mart_call("approx_top_devices", spark, src_root, "web_log")


def approx_order_amount_quantiles(spark: SparkSession, src_root: str) -> DataFrame:
    """Approximate median, p90 and p99 delivered line amount per order month."""
    return _mart_call("approx_order_amount_quantiles", spark, src_root, "fact")


def approx_distinct_buyers_by_country(spark: SparkSession, src_root: str) -> DataFrame:
    """Delivered lines and approximate distinct buyers per order country."""
    return _mart_call("approx_distinct_buyers_by_country", spark, src_root, "fact", "company", "customer")


# ---------------------------------------------------------------- views

REPORT_VIEWS = {
    "dwh_v_devices_usage_f": ["used_device", "login_count"],
    "dwh_v_monthly_sales_ly_f": ["month_end_date", "month_ky", "month", "monthly_sales_in_million"],
    "dwh_v_popular_product_f": ["prod_id", "description", "total_sales_inmillion"],
}


def register_report_views(spark: SparkSession, src_root: str) -> DataFrame:
    """Publish the three reports as named views; one row per view with its row count."""
    spark = _ready(spark)
    frames = {
        "dwh_v_devices_usage_f": report_top_devices(spark, src_root),
        "dwh_v_monthly_sales_ly_f": report_monthly_sales_last_year(spark, src_root),
        "dwh_v_popular_product_f": report_popular_products(spark, src_root),
    }
    out = None
    for name, df in frames.items():
        df.toDF(*REPORT_VIEWS[name]).createOrReplaceTempView(name)
        part = spark.table(name).groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), F.lit(",".join(spark.table(name).columns)).alias("column_names"),
            "row_count",
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- buyers and products

def product_abc_classes(spark: SparkSession, src_root: str) -> DataFrame:
    """Every sold product as A, B or C by its part in cumulative delivered sales."""
    return buying.abc_classes(build_mart(_ready(spark), src_root).order_fact)


def customer_cohort_retention(spark: SparkSession, src_root: str) -> DataFrame:
    """Per month of first order, the end customers who order again in later months."""
    return buying.cohort_retention(build_mart(_ready(spark), src_root).order_fact)


def web_visits_to_orders(spark: SparkSession, src_root: str, days: int = 7) -> DataFrame:
    """Per day, end customers who visited the web shop and those who ordered within ``days``."""
    mart = build_mart(_ready(spark), src_root)
    return buying.visits_to_orders(mart.web_log.fact, mart.customer, mart.order_fact, days)


def products_bought_together(spark: SparkSession, src_root: str, min_purchases: int = 2) -> DataFrame:
    """Product pairs of the same purchase, for cross-selling."""
    return buying.bought_together(build_mart(_ready(spark), src_root).order_fact, min_purchases)


def customer_segments(spark: SparkSession, src_root: str, as_of: dt.date = dt.date(2022, 6, 30), k: int = 5) -> DataFrame:
    """End customers in ``k`` segments by how recently, how often and for how much they buy."""
    return segments.customer_segments(build_mart(_ready(spark), src_root).order_fact, as_of, k)


def recommend_products(spark: SparkSession, src_root: str, k: int = 10) -> DataFrame:
    """Products that each end customer hasn't ordered yet but others buy together with theirs."""
    return recommend(build_mart(_ready(spark), src_root).order_fact, k)


def forecast_product_demand(spark: SparkSession, src_root: str, month: dt.date = dt.date(2022, 7, 1)) -> DataFrame:
    """The quantity of each product that is likely to be ordered in ``month``."""
    monthly = forecasts.monthly_quantities(build_mart(_ready(spark), src_root).order_fact, month)
    return forecasts.forecast_demand(monthly, month)


# ---------------------------------------------------------------- the order fact after its loads

def retry_rejected_orders(spark: SparkSession, src_root: str) -> DataFrame:
    """Rejected order lines, looked up again in the final dimensions; those found are added to the fact."""
    mart = build_mart(_ready(spark), src_root)
    last = mart.days[-1]
    return retry_rejected(mart.store, last.isoformat(), {day.day: day.rejects for day in mart.orders}, mart.company, mart.customer,
                          mart.product, dims.day_run_ts(last))


def refresh_sales_totals(spark: SparkSession, src_root: str) -> DataFrame:
    """Delivered sales per month after each day's load, and how far the load changed them."""
    mart = build_mart(_ready(spark), src_root)
    states = [None, *[day.isoformat() for day in mart.days]]
    return reduce(DataFrame.unionByName, [restatements(mart.store, *pair) for pair in zip(states, states[1:])])


def reconcile_sales(spark: SparkSession, src_root: str) -> DataFrame:
    """Per month, why the mart's delivered sales differ from what the source booked."""
    fact = build_mart(_ready(spark), src_root).order_fact
    return reconcile(read_input(spark, src_root, "order_extract"), fact)


def undo_order_load(spark: SparkSession, src_root: str, day: dt.date = dt.date(2022, 6, 29)) -> DataFrame:
    """The order fact as if the order extract of ``day`` had never arrived."""
    mart = build_mart(_ready(spark), src_root)
    return withdraw_day(mart.store, mart.days[-1].isoformat(), {load.day: load.resolved for load in mart.orders}, day)


def erase_deleted_customers(spark: SparkSession, src_root: str) -> DataFrame:
    """Remove the personal data of customers deleted at the source; the rows concerned for each."""
    mart = build_mart(_ready(spark), src_root)
    return erase_deleted(mart.store, mart.days[-1].isoformat(), read_input(spark, src_root, "customer_extract"), mart.company,
                         mart.customer, mart.web_log.fact)
