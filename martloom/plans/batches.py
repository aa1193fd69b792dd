"""The daily run as batches: unload the sources to files, then load the mart from those files only.

Each day has an extract batch and a load batch in one lasting ledger. A batch is opened with a
STARTED row of its marker job and closed with a COMPLETE one; in between, every job leaves its
rows with the bookmark it has reached. A string that is exactly ``NULL`` comes back from an
extract file as NULL.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom import schemas
from martloom.plans import ledger as ledger_plan
from martloom.plans import weblog
from martloom.plans.calendar import build_calendar
from martloom.plans.mart import MARTS, EXTRACT_TABLES, LOAD_JOBS, Mart, all_days, build_mart, input_state, load_day, load_web_log
from martloom.plans.orders import fact_table, latest_state
from martloom.session import new_run_dir
from martloom.sources import pipe_csv
from martloom.sources.ledger_log import LedgerLog
from martloom.sources.store import MartStore
from martloom.sources.tables import read_input

SCHEMAS = {"product": schemas.PRODUCT, "company": schemas.COMPANY, "customer": schemas.CUSTOMER, "price": schemas.PRICE,
           "order": schemas.ORDER}
# Extract jobs: the entity, and for orders the kind of extract. Each writes to a folder of its own.
EXTRACT_JOBS = {2: ("product", None), 3: ("company", None), 4: ("customer", None), 5: ("price", None), 6: ("order", "F"), 7: ("order", "D")}
COLLECT_JOB = 8
RESULT = "phase string, batch_id long, job_id long, row_count long"


def _files(root: str, day: dt.date, job_id: int) -> str:
    entity, kind = EXTRACT_JOBS[job_id]
    return f"{root}/extracts/{day}/{entity}{'_delta' if kind == 'D' else ''}"


def extract_day(spark: SparkSession, src_root: str, root: str, day: dt.date, job_id: int) -> int:
    """Unload what one job delivers on a day; the number of rows as counted in the files."""
    entity, kind = EXTRACT_JOBS[job_id]
    rows = read_input(spark, src_root, EXTRACT_TABLES[entity]).filter(F.col("extract_date") == F.lit(day))
    if kind:
        rows = rows.filter(F.col("extract_kind") == kind)
    return pipe_csv.extract_full(rows, _files(root, day, job_id), SCHEMAS[entity]).count()


def run_batches(spark: SparkSession, src_root: str, root: str) -> tuple[Mart, DataFrame]:
    """Run every day's two batches under ``root``; the mart, and the last ledger row of each job with its ``row_count``.

    The ledger goes on from ``run_ledger``. Web logs are collected and loaded with the last day.
    """
    registry = read_input(spark, src_root, "job_registry")
    names = {(row["phase"], row["job_id"]): row["job_name"] for row in ledger_plan.registry_jobs(registry).collect()}
    ledger = LedgerLog(spark, f"{root}/ledger/events", read_input(spark, src_root, "run_ledger"))
    access_log, days = read_input(spark, src_root, "access_log"), all_days(spark, src_root)
    mart, counts = Mart(spark, MartStore(spark, f"{root}/mart"), ledger, days), []

    def staged(entity: str, day: dt.date) -> DataFrame:
        jobs = [job_id for job_id, (name, _) in EXTRACT_JOBS.items() if name == entity]
        parts = [pipe_csv.read_extract(spark, _files(root, day, job_id), SCHEMAS[entity]) for job_id in jobs]
        return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]

    def open_batch(phase: str, day: dt.date) -> int:
        number = ledger.claim_batch(phase)
        ledger.append(phase, number, ledger_plan.MARKER_JOB, names[phase, ledger_plan.MARKER_JOB], "STARTED", run_date=day)
        return number

    def close_batch(phase: str, number: int, day: dt.date, rows: dict[int, int]) -> None:
        done = {"status": "COMPLETE", "bookmark": "COMPLETE", "run_date": day, "end_tms": dt.datetime.now()}
        # Jobs without work of their own today are complete as well.
        told = {row[0] for row in ledger.events().filter((F.col("phase") == phase) & (F.col("batch_id") == number)
                                                         & (F.col("status") == "COMPLETE")).select("job_id").collect()}
        ledger.append_all([ledger.event(phase, number, job_id, name, **done) for (job_phase, job_id), name in sorted(names.items(), reverse=True)
                           if job_phase == phase and job_id not in told])
        counts.extend((phase, number, job_id, rows.get(job_id, 0) if job_id != ledger_plan.MARKER_JOB else None)
                      for job_phase, job_id in names if job_phase == phase)

    with ThreadPoolExecutor(max_workers=4) as pool:
        for day in days:
            last = day == days[-1]
            number = open_batch("EXTRACT", day)
            unloaded = {job_id: pool.submit(extract_day, spark, src_root, root, day, job_id) for job_id in EXTRACT_JOBS}
            if last:
                unloaded[COLLECT_JOB] = pool.submit(
                    lambda: weblog.collect_files(access_log).agg(F.coalesce(F.sum("line_count"), F.lit(0))).first()[0])
            close_batch("EXTRACT", number, day, {job_id: rows.result() for job_id, rows in unloaded.items()})

            number = open_batch("LOAD", day)
            web_log = pool.submit(load_web_log, mart.store, access_log) if last else None
            load_day(mart, staged, day, number, pool)
            fact = fact_table(mart.store)
            targets = {LOAD_JOBS[entity][0]: mart.dim(entity).count() for entity in ("product", "company", "customer")}
            targets |= {LOAD_JOBS["price"][0]: mart.price_history.count(),
                        LOAD_JOBS["order"][0]: sum(rows for _, _, rows, _ in fact.entries(latest_state(fact)))}
            if web_log:
                mart.web_log = web_log.result()
                targets[LOAD_JOBS["web_log"][0]] = mart.web_log.appended
            close_batch("LOAD", number, day, targets)
    mart.calendar = mart.store.write(build_calendar(spark), "target", "calendar", "current")
    rows = spark.createDataFrame(counts, RESULT)
    return mart, ledger.current().join(F.broadcast(rows), ["phase", "batch_id", "job_id"]).select(
        "phase", "batch_id", "run_date", "job_id", "job_name", "status", "bookmark", "row_count")


def refresh_mart(spark: SparkSession, src_root: str) -> DataFrame:
    """Run all daily batches into a new folder; rows per written target table."""
    state = input_state(spark, src_root)
    mart, _ = run_batches(spark, src_root, new_run_dir(spark, "batches"))
    MARTS[spark.sparkContext.applicationId, src_root.rstrip("/"), "reports"] = state, mart
    tables = {"company_dim": mart.company, "customer_dim": mart.customer, "product_dim": mart.product,
              "price_history": mart.price_history, "order_fact": mart.order_fact, "web_log_fact": mart.web_log.fact,
              "calendar": mart.calendar}
    return spark.createDataFrame([(name, table.count()) for name, table in tables.items()], "table_name string, row_count long")


def report_mart(spark: SparkSession, src_root: str) -> Mart:
    """The refreshed mart if the inputs are still the same, else one built from them.

    The reports read no column in which the text ``NULL`` would matter.
    """
    seen, mart = MARTS.get((spark.sparkContext.applicationId, src_root.rstrip("/"), "reports"), (None, None))
    return mart if mart is not None and seen == input_state(spark, src_root) else build_mart(spark, src_root)
