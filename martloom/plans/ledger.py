"""Run-ledger questions answered for all jobs and batches at once.

The job runner asks these one job at a time; here each is one aggregate plan
over the ledger table. The registry is a small, fixed list of jobs (one row
per (phase, job_id)), the only input ever broadcast without a measured size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.sources.ledger_log import LOAD_STEPS, LedgerLog

PHASES = ("EXTRACT", "LOAD")
MARKER_JOB = 1  # the batch marker job of each phase
DEFAULT_RUN_DATE = dt.date(2022, 7, 1)


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def registry_jobs(registry: DataFrame) -> DataFrame:
    """One row per registry job (phase, job_id)."""
    return registry.dropDuplicates(["phase", "job_id"])


def resolve_jobs(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Each distinct (phase, job_name) of the ledger with its registry id, case-blind."""
    names = ledger.select("phase", "job_name").distinct()
    reg = registry_jobs(registry).select(
        F.col("phase").alias("_rp"), F.upper("job_name").alias("_rn"), F.col("job_id")
    )
    out = names.join(F.broadcast(reg), (F.col("phase") == F.col("_rp")) & (F.upper("job_name") == F.col("_rn")),
                     "left")
    return out.select("phase", "job_name", "job_id", F.col("job_id").isNotNull().alias("known"))


def state(ledger: DataFrame) -> DataFrame:
    """Current state per (phase, batch_id, job_id), exact repeats counted once.

    The last attempt is the row with the latest start; ties go to the latest
    end with an unfinished (NULL) end first, then status ascending. It is
    found with one partial ``min`` over a struct ordered that way, so a job
    with many attempts never gathers them in one place.
    """
    rows = ledger.distinct()
    last = F.struct(
        (-_micros(F.col("strt_tms"))).alias("a"),
        F.col("end_tms").isNotNull().alias("b"),
        (-_micros(F.col("end_tms"))).alias("c"),
        F.col("status").alias("status"),
        F.col("job_name").alias("job_name"),
        F.col("bookmark").alias("bookmark"),
        F.col("error_message").alias("error_message"),
        F.col("end_tms").alias("end_tms"),
    )
    agg = rows.groupBy("phase", "batch_id", "job_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("strt_tms").alias("first_start"), F.min(last).alias("_last")
    )
    return agg.select(
        "phase", "batch_id", "job_id", F.col("_last.job_name").alias("job_name"), "attempts", "first_start",
        F.col("_last.end_tms").alias("last_end"), F.col("_last.status").alias("status"),
        F.col("_last.bookmark").alias("bookmark"), F.col("_last.error_message").alias("error_message"),
    )


def latest_batches(ledger: DataFrame) -> DataFrame:
    """(phase, latest_batch_id): the highest batch id per phase present."""
    return ledger.groupBy("phase").agg(F.max("batch_id").alias("latest_batch_id"))


def latest_batch_rows(ledger: DataFrame) -> DataFrame:
    """Every ledger row of the latest batch of its own phase, repeats kept."""
    latest = latest_batches(ledger)
    return ledger.join(
        F.broadcast(latest),
        (ledger["phase"] == latest["phase"]) & (ledger["batch_id"] == latest["latest_batch_id"]),
        "left_semi",
    )


def bounds(ledger: DataFrame) -> DataFrame:
    """Exactly one row per phase with batch and run-date bounds (0 / NULL when empty)."""
    spark = ledger.sparkSession
    phases = spark.createDataFrame([(p,) for p in PHASES], "phase string")
    agg = ledger.groupBy("phase").agg(
        F.countDistinct("batch_id").alias("batches"), F.min("batch_id").alias("min_batch_id"),
        F.max("batch_id").alias("max_batch_id"), F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"), F.max("status").alias("max_status"),
    )
    out = phases.join(agg, "phase", "left")
    return out.select(
        "phase", F.coalesce("batches", F.lit(0)).cast("long").alias("batches"),
        F.coalesce("min_batch_id", F.lit(0)).cast("long").alias("min_batch_id"),
        F.coalesce("max_batch_id", F.lit(0)).cast("long").alias("max_batch_id"),
        "first_run_date", "last_run_date", "max_status",
    )


STATUS_SCORE = {"COMPLETE": -1, "RESTART": 1, "STARTED": 2}


def status_score(status: Column) -> Column:
    """COMPLETE -1, RESTART 1, STARTED 2, any other status 0."""
    expr = F.lit(0)
    for name, score in STATUS_SCORE.items():
        expr = F.when(status == F.lit(name), F.lit(score)).otherwise(expr)
    return expr


def last_status(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registry job: status code and last bookmark in its phase's latest batch."""
    jobs = registry_jobs(registry).select("phase", "job_id")
    latest = latest_batches(ledger)
    jobs = jobs.join(F.broadcast(latest), "phase", "left").withColumn(
        "batch_id", F.coalesce("latest_batch_id", F.lit(0)).cast("long")
    ).drop("latest_batch_id")
    rows = ledger.select(
        "phase", "job_id", "batch_id", status_score(F.col("status")).alias("_score"),
        F.struct("strt_tms", "bookmark").alias("_bm"),
    )
    per_job = rows.groupBy("phase", "job_id", "batch_id").agg(
        F.max("_score").alias("_code"), F.max("_bm").alias("_bm")
    )
    out = jobs.join(per_job, ["phase", "job_id", "batch_id"], "left")
    return out.select(
        "phase", "job_id", "batch_id",
        F.coalesce("_code", F.lit(0)).cast("int").alias("status_code"),
        F.when(F.col("_bm").isNull(), F.lit("NULL")).otherwise(F.col("_bm.bookmark")).alias("bookmark"),
    )


ACTIONS = {-1: "done", 1: "resume", 2: "blocked", 0: "start"}


def resume_points(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registry job: start, resume after the bookmark, skip as done, or hold."""
    st = last_status(ledger, registry)
    action = F.lit("start")
    for code, name in ACTIONS.items():
        action = F.when(F.col("status_code") == code, F.lit(name)).otherwise(action)
    steps = len(LOAD_STEPS)
    left_after = F.lit(steps)
    for i, bm in enumerate(LOAD_STEPS):
        left_after = F.when(F.col("bookmark") == F.lit(bm), F.lit(steps - 1 - i)).otherwise(left_after)
    st = st.withColumn("action", action)
    return st.select(
        "phase", "job_id", "action",
        F.when(F.col("action") == "resume", F.col("bookmark")).alias("resume_after"),
        F.when(F.col("action") == "start", F.lit(steps))
        .when(F.col("action") == "resume", left_after)
        .otherwise(F.lit(0)).cast("int").alias("steps_left"),
    )


def _complete_jobs(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """(phase, batch_id, job_id) of registry jobs with a COMPLETE row in the batch."""
    reg = registry_jobs(registry).select("phase", "job_id")
    done = ledger.filter(F.col("status") == "COMPLETE").select("phase", "batch_id", "job_id").distinct()
    return done.join(F.broadcast(reg), ["phase", "job_id"], "left_semi")


def batches(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per (phase, batch_id): dates, completed registry jobs, open and latest flags."""
    reg_count = registry_jobs(registry).groupBy("phase").agg(F.count(F.lit(1)).alias("_jobs"))
    dates = ledger.groupBy("phase", "batch_id").agg(
        F.min("run_date").alias("run_date"), F.min("strt_tms").alias("started"), F.max("end_tms").alias("ended")
    )
    complete = _complete_jobs(ledger, registry).groupBy("phase", "batch_id").agg(
        F.count(F.lit(1)).alias("jobs_complete")
    )
    latest = latest_batches(ledger)
    out = dates.join(complete, ["phase", "batch_id"], "left").join(F.broadcast(reg_count), "phase", "left")
    out = out.join(F.broadcast(latest), "phase", "left")
    jobs_complete = F.coalesce("jobs_complete", F.lit(0)).cast("long")
    return out.select(
        "phase", "batch_id", "run_date", "started", "ended", jobs_complete.alias("jobs_complete"),
        (jobs_complete < F.coalesce("_jobs", F.lit(0))).alias("is_open"),
        (F.col("batch_id") == F.col("latest_batch_id")).alias("is_latest"),
    )


def open_batch(spark: SparkSession, ledger: LedgerLog, registry: DataFrame, phase: str = "LOAD",
               run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Report the phase's latest batch and whether it is open, then start a new one.

    The start appends a STARTED row for the batch marker job; an open batch
    is reported, not refused.
    """
    rows = ledger.rows().filter(F.col("phase") == phase)
    latest = rows.agg(F.max("batch_id").alias("b")).first()["b"] or 0
    reg = registry_jobs(registry).filter(F.col("phase") == phase).select("job_id")
    done = rows.filter((F.col("batch_id") == latest) & (F.col("status") == "COMPLETE")).select("job_id").distinct()
    missing = reg.join(done, "job_id", "left_anti").count()
    latest_open = None if latest == 0 else missing > 0
    number = ledger.claim_batch(phase)
    ledger.append(phase, number, MARKER_JOB, "batch_marker", "STARTED", "NULL", run_date=run_date)
    return spark.createDataFrame(
        [(phase, int(latest), latest_open, number, run_date)],
        "phase string, latest_batch_id bigint, latest_open boolean, new_batch_id bigint, run_date date",
    )


def close_batch(spark: SparkSession, ledger: LedgerLog, registry: DataFrame, phase: str = "LOAD") -> DataFrame:
    """Close the phase's latest batch: count complete, failed and missing jobs, then
    mark the batch marker job COMPLETE with an end time."""
    rows = ledger.rows().filter(F.col("phase") == phase)
    latest = rows.agg(F.max("batch_id").alias("b")).first()["b"] or 0
    reg = registry_jobs(registry).filter((F.col("phase") == phase) & (F.col("job_id") != MARKER_JOB)).select("job_id")
    per_job = rows.filter(F.col("batch_id") == latest).groupBy("job_id").agg(
        F.max((F.col("status") == "COMPLETE").cast("int")).alias("c"),
        F.max((F.col("status") == "ERROR").cast("int")).alias("e"), F.count(F.lit(1)).alias("n"),
    )
    j = reg.join(per_job, "job_id", "left")
    result = j.agg(
        F.count(F.when(F.col("c") == 1, 1)).alias("jobs_complete"),
        F.count(F.when((F.col("e") == 1) & (F.coalesce("c", F.lit(0)) == 0), 1)).alias("jobs_failed"),
        F.count(F.when(F.col("n").isNull(), 1)).alias("jobs_missing"),
    ).select(
        F.lit(phase).alias("phase"), F.lit(latest).cast("long").alias("batch_id"),
        "jobs_complete", "jobs_failed", "jobs_missing",
    )
    result = spark.createDataFrame(result.collect(), result.schema)
    now = dt.datetime.now()
    ledger.append(phase, int(latest), MARKER_JOB, "batch_marker", "COMPLETE", "COMPLETE", end_tms=now)
    return result


def run_stats(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (phase, job_id): attempts, batches, errors, restarts and finished durations."""
    rows = ledger.distinct()
    secs = (_micros(F.col("end_tms")) - _micros(F.col("strt_tms"))) / F.lit(1e6)
    agg = rows.groupBy("phase", "job_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.countDistinct("batch_id").alias("batches"),
        F.count(F.when(F.col("status") == "ERROR", 1)).alias("errors"),
        F.count(F.when(F.col("status").isin("RESTART", "RESTARTED"), 1)).alias("restarts"),
        F.avg(secs.cast("double")).alias("mean_seconds"), F.max(secs.cast("double")).alias("max_seconds"),
    )
    reg = registry_jobs(registry).select("phase", "job_id", "job_name")
    out = agg.join(F.broadcast(reg), ["phase", "job_id"], "left")
    return out.select("phase", "job_id", "job_name", "attempts", "batches", "errors", "restarts",
                      "mean_seconds", "max_seconds")


# ---- reference SQL (DuckDB) for the ledger questions ----

LEDGER_RESOLVE_JOBS_SQL = """
SELECT n.phase, n.job_name, r.job_id, r.job_id IS NOT NULL AS known
FROM (SELECT DISTINCT phase, job_name FROM run_ledger) n
LEFT JOIN (SELECT DISTINCT phase, job_id, job_name FROM job_registry) r
  ON r.phase = n.phase AND upper(r.job_name) = upper(n.job_name)
"""

LEDGER_STATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_ledger),
ranked AS (
  SELECT *, count(*) OVER g AS attempts, min(strt_tms) OVER g AS first_start,
         row_number() OVER (PARTITION BY phase, batch_id, job_id
                            ORDER BY strt_tms DESC, end_tms DESC NULLS FIRST, status, job_name NULLS FIRST,
                                     bookmark NULLS FIRST, error_message NULLS FIRST) AS rn
  FROM d WINDOW g AS (PARTITION BY phase, batch_id, job_id))
SELECT phase, batch_id, job_id, job_name, attempts, first_start, end_tms AS last_end, status, bookmark, error_message
FROM ranked WHERE rn = 1
"""

LEDGER_LATEST_BATCH_ROWS_SQL = """
SELECT l.* FROM run_ledger l
WHERE l.batch_id = (SELECT max(batch_id) FROM run_ledger m WHERE m.phase = l.phase)
"""

LEDGER_BOUNDS_SQL = """
SELECT p.phase, count(DISTINCT l.batch_id) AS batches, coalesce(min(l.batch_id), 0) AS min_batch_id,
       coalesce(max(l.batch_id), 0) AS max_batch_id, min(l.run_date) AS first_run_date,
       max(l.run_date) AS last_run_date, max(l.status) AS max_status
FROM (VALUES ('EXTRACT'), ('LOAD')) p(phase) LEFT JOIN run_ledger l ON l.phase = p.phase
GROUP BY p.phase
"""

LEDGER_LAST_STATUS_SQL = """
WITH latest AS (SELECT phase, max(batch_id) AS b FROM run_ledger GROUP BY phase),
jobs AS (SELECT DISTINCT r.phase, r.job_id, coalesce(latest.b, 0) AS batch_id
         FROM job_registry r LEFT JOIN latest ON latest.phase = r.phase),
rows AS (SELECT j.phase, j.job_id, j.batch_id, l.status, l.bookmark, l.strt_tms
         FROM jobs j LEFT JOIN run_ledger l
           ON l.phase = j.phase AND l.job_id = j.job_id AND l.batch_id = j.batch_id)
SELECT phase, job_id, batch_id,
       CAST(coalesce(max(CASE WHEN status = 'COMPLETE' THEN -1 WHEN status = 'RESTART' THEN 1
                              WHEN status = 'STARTED' THEN 2 WHEN status IS NOT NULL THEN 0 END), 0) AS INTEGER)
         AS status_code,
       coalesce(arg_max(bookmark, (strt_tms, bookmark)) FILTER (WHERE strt_tms IS NOT NULL), 'NULL') AS bookmark
FROM rows GROUP BY phase, job_id, batch_id
"""

LEDGER_BATCHES_SQL = """
WITH reg AS (SELECT DISTINCT phase, job_id FROM job_registry),
n AS (SELECT phase, count(*) AS jobs FROM reg GROUP BY phase),
done AS (SELECT DISTINCT l.phase, l.batch_id, l.job_id FROM run_ledger l
         JOIN reg ON reg.phase = l.phase AND reg.job_id = l.job_id WHERE l.status = 'COMPLETE'),
c AS (SELECT phase, batch_id, count(*) AS jobs_complete FROM done GROUP BY phase, batch_id),
b AS (SELECT phase, batch_id, min(run_date) AS run_date, min(strt_tms) AS started, max(end_tms) AS ended
      FROM run_ledger GROUP BY phase, batch_id)
SELECT b.phase, b.batch_id, b.run_date, b.started, b.ended, coalesce(c.jobs_complete, 0) AS jobs_complete,
       coalesce(c.jobs_complete, 0) < coalesce(n.jobs, 0) AS is_open,
       b.batch_id = max(b.batch_id) OVER (PARTITION BY b.phase) AS is_latest
FROM b LEFT JOIN c USING (phase, batch_id) LEFT JOIN n USING (phase)
"""

JOB_RUN_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_ledger),
reg AS (SELECT DISTINCT phase, job_id, job_name FROM job_registry)
SELECT d.phase, d.job_id, reg.job_name, count(*) AS attempts, count(DISTINCT d.batch_id) AS batches,
       count(*) FILTER (WHERE d.status = 'ERROR') AS errors,
       count(*) FILTER (WHERE d.status IN ('RESTART', 'RESTARTED')) AS restarts,
       avg(epoch(d.end_tms) - epoch(d.strt_tms)) AS mean_seconds,
       max(epoch(d.end_tms) - epoch(d.strt_tms)) AS max_seconds
FROM d LEFT JOIN reg ON reg.phase = d.phase AND reg.job_id = d.job_id
GROUP BY d.phase, d.job_id, reg.job_name
"""
