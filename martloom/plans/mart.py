"""The daily refresh: every extract day in order, then web logs and calendar.

For each extract day: products, companies, customers (the dimensions
first, because prices and orders look them up), then prices, then orders.
Each load writes a new snapshot version per day; the next day reads it
back. After the days, the web-log fact and the calendar are written. Every
job is recorded in the run ledger with its status and bookmark.

``build_mart`` keeps the finished mart per session and input folder, so that
jobs over the same mart do not reload it. New or changed extracts are loaded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martloom import schemas
from martloom.plans import dimensions as dims
from martloom.plans import orders as orders_plan
from martloom.plans import prices as prices_plan
from martloom.plans import weblog as weblog_plan
from martloom.plans.calendar import build_calendar
from martloom.session import new_run_dir
from martloom.sources.ledger_log import LedgerLog
from martloom.sources.store import MartStore
from martloom.sources.tables import read_input, rows_of_day

LOAD_JOBS = {"product": (2, "products_in"), "company": (3, "companies_in"), "customer": (4, "customers_in"),
             "price": (5, "prices_in"), "order": (6, "orders_in"), "web_log": (7, "weblog_in")}


@dataclass
class WebLogLoad:
    fact: DataFrame
    quarantine: DataFrame
    appended: int


def load_web_log(store: MartStore, access_log: DataFrame, run_ts: dt.datetime = weblog_plan.DEFAULT_RUN_TS,
                 version: str = "current") -> WebLogLoad:
    """Parse considered lines once, write the fact and the quarantine next to it."""
    screened = store.write(
        weblog_plan.screen_lines(weblog_plan.considered_lines(access_log)), "stage", "stg_web_log_screened",
        version,
    )
    obs = Observation(f"web_log_{version}_{id(screened)}")
    fact = store.write(
        weblog_plan.to_fact(screened, run_ts).observe(obs, F.count(F.lit(1)).alias("appended")),
        "target", "web_log_fact", version,
    )
    quarantine = store.write(weblog_plan.to_quarantine(screened), "rej", "rej_web_log", version)
    return WebLogLoad(fact, quarantine, int(obs.get["appended"]))


@dataclass
class Mart:
    spark: SparkSession
    store: MartStore
    ledger: LedgerLog
    days: list[dt.date]
    dims: dict[str, list[dims.DayResult]] = field(default_factory=dict)
    prices: list[prices_plan.PriceDay] = field(default_factory=list)
    orders: list[orders_plan.OrderDay] = field(default_factory=list)
    web_log: WebLogLoad | None = None
    calendar: DataFrame | None = None

    def dim(self, entity: str) -> DataFrame:
        results = self.dims.get(entity) or []
        if not results:
            return self.store.empty(dims.SPECS[entity].target)
        return results[-1].snapshot

    @property
    def company(self) -> DataFrame:
        return self.dim("company")

    @property
    def customer(self) -> DataFrame:
        return self.dim("customer")

    @property
    def product(self) -> DataFrame:
        return self.dim("product")

    @property
    def price_history(self) -> DataFrame:
        return self.prices[-1].history if self.prices else self.store.empty(schemas.PRICE_HISTORY)

    @property
    def order_fact(self) -> DataFrame:
        return self.orders[-1].fact if self.orders else self.store.empty(schemas.ORDER_FACT)


EXTRACT_TABLES = {"product": "product_extract", "company": "company_extract", "customer": "customer_extract",
                  "price": "price_extract", "order": "order_extract"}
DayRows = Callable[[str, dt.date], DataFrame]


def all_days(spark: SparkSession, src_root: str) -> list[dt.date]:
    frames = [read_input(spark, src_root, t).select("extract_date") for t in EXTRACT_TABLES.values()]
    return [r[0] for r in reduce(DataFrame.unionByName, frames).distinct().orderBy("extract_date").collect()]


def source_rows(spark: SparkSession, src_root: str) -> DayRows:
    """The rows of an entity's extract on a day, read from the input tables."""
    columns = {entity: spec.source_columns for entity, spec in dims.SPECS.items()}
    columns |= {"price": prices_plan.PRICE_COLUMNS, "order": orders_plan.ORDER_COLUMNS}
    extracts = {entity: read_input(spark, src_root, table) for entity, table in EXTRACT_TABLES.items()}
    return lambda entity, day: rows_of_day(extracts[entity], day, columns[entity])


def load_day(mart: Mart, rows: DayRows, day: dt.date, batch_id: int, pool: ThreadPoolExecutor,
             stop_orders_after: str | None = None) -> None:
    """Apply one extract day to the mart: the three dimensions side by side, then prices and orders.

    What an earlier attempt finished in this store is taken as it is.
    """
    store, version = mart.store, day.isoformat()

    def record(entity: str, status: str, bookmark: str) -> None:
        job_id, job_name = LOAD_JOBS[entity]
        mart.ledger.append("LOAD", batch_id, job_id, job_name, status, bookmark, run_date=day,
                           end_tms=dt.datetime.now() if status == "COMPLETE" else None)

    def dimension_day(entity: str) -> dims.DayResult:
        spec, known = dims.SPECS[entity], mart.dim(entity)
        if store.exists("target", spec.table, version):
            snap = store.read("target", spec.table, version, spec.target)
            return dims.DayResult(day, snap, store.read("rej", spec.reject_table, version),
                                  store.read("temp", f"accepted_{entity}", version))
        stage = store.write(rows(entity, day), "stage", spec.stage_table, version)
        record(entity, "RUNNING", "AFTER_STG_LOAD")
        result = dims.merge_day(store, spec, stage, known, day, dims.day_run_ts(day))
        record(entity, "COMPLETE", "COMPLETE")
        return result

    def price_day() -> prices_plan.PriceDay:
        if store.exists("target", "price_history", version):
            snap = store.read("target", "price_history", version, schemas.PRICE_HISTORY)
            return prices_plan.PriceDay(day, snap, store.read("rej", "rej_price", version), {})
        result = prices_plan.load_price_day(store, rows("price", day), mart.price_history, mart.company, mart.product,
                                            day, dims.day_run_ts(day))
        record("price", "COMPLETE", "COMPLETE")
        return result

    def order_day() -> orders_plan.OrderDay:
        return orders_plan.load_order_day(store, mart.ledger, batch_id, rows("order", day), mart.company, mart.customer,
                                          mart.product, day, dims.day_run_ts(day), stop_after=stop_orders_after)

    found = {entity: pool.submit(dimension_day, entity) for entity in ("product", "company", "customer")}
    for entity, result in found.items():
        mart.dims.setdefault(entity, []).append(result.result())
    prices, orders = pool.submit(price_day), pool.submit(order_day)
    try:
        mart.orders.append(orders.result())
    finally:
        mart.prices.append(prices.result())


def run_mart(
    spark: SparkSession,
    src_root: str,
    work_root: str | None = None,
    *,
    with_web_log: bool = True,
    stop_orders: tuple[dt.date, str] | None = None,
    ledger_base: DataFrame | None = None,
) -> Mart:
    """Load all extract days into ``work_root`` (a new shared folder by default).

    ``stop_orders=(day, bookmark)`` stops the order load after that step on
    that day (raising ``StopAfter``); calling again with the same
    ``work_root`` resumes from the bookmarks in its ledger.
    """
    work_root = work_root or new_run_dir(spark, "mart")
    days, rows = all_days(spark, src_root), source_rows(spark, src_root)
    mart = Mart(spark, MartStore(spark, work_root), LedgerLog(spark, f"{work_root}/ledger/events", ledger_base), days)
    with ThreadPoolExecutor(max_workers=4) as pool:
        # The web-log load depends on nothing else and runs alongside the days.
        web_log = pool.submit(load_web_log, mart.store, read_input(spark, src_root, "access_log")) if with_web_log else None
        for i, day in enumerate(days):
            load_day(mart, rows, day, i + 1, pool, stop_orders[1] if stop_orders and stop_orders[0] == day else None)
        if web_log is not None:
            mart.web_log = web_log.result()
    if with_web_log:
        job_id, job_name = LOAD_JOBS["web_log"]
        mart.ledger.append("LOAD", len(days) or 1, job_id, job_name, "COMPLETE", "COMPLETE", end_tms=dt.datetime.now())
    mart.calendar = mart.store.write(build_calendar(spark), "target", "calendar", "current")
    return mart


MARTS: dict[tuple[str, ...], tuple[list[tuple], Mart]] = {}
INPUTS = ("company_extract", "customer_extract", "product_extract", "price_extract", "order_extract", "access_log")


def input_state(spark: SparkSession, src_root: str) -> list[tuple]:
    """Change time, bytes and number of files of every input table."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    state = []
    for table in INPUTS:
        path = jvm.org.apache.hadoop.fs.Path(f"{src_root.rstrip('/')}/{table}.parquet")
        files = path.getFileSystem(conf)
        summary = files.getContentSummary(path)
        state.append((table, files.getFileStatus(path).getModificationTime(), summary.getLength(), summary.getFileCount()))
    return state


def build_mart(spark: SparkSession, src_root: str) -> Mart:
    """The mart over ``src_root``, built once per session and state of the inputs."""
    key = (spark.sparkContext.applicationId, src_root.rstrip("/"))
    state = input_state(spark, src_root)
    seen, mart = MARTS.get(key, (None, None))
    if mart is None or seen != state:
        mart = run_mart(spark, src_root)
        MARTS[key] = state, mart
    return mart
