"""Append-only run ledger: one event row per job attempt and per finished step.

Plain files have no in-place update, so every status change is a new event
row; the current state of a (phase, batch, job) is its latest event. The
rows are job-status records made on the driver (a few per job), never table
data.
"""

from __future__ import annotations

import datetime as dt
import itertools
import threading

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom import schemas
from martloom.schemas import StructField, StructType
from martloom.sources.files import create_new
from pyspark.sql.types import LongType

EVENT = StructType(list(schemas.RUN_LEDGER.fields) + [StructField("event_seq", LongType())])
LEDGER_COLUMNS = [f.name for f in schemas.RUN_LEDGER.fields]

# The load steps of a job, each named by the bookmark written after it.
LOAD_STEPS = ["AFTER_STG_LOAD", "AFTER_TMP_LOAD", "AFTER_REJ_LOAD", "AFTER_TARGET_UPDATE", "COMPLETE"]

_seq = itertools.count(1)
_seq_lock = threading.Lock()


def _next_seq(now: dt.datetime) -> int:
    """Event order: wall-clock microseconds, then a process-wide counter."""
    with _seq_lock:
        return int(now.timestamp() * 1_000_000) * 1000 + next(_seq) % 1000


class LedgerLog:
    """Run ledger events stored under ``path``; ``base`` holds earlier history."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base

    def append(self, *row, **named) -> None:
        """Add one event; the arguments are those of ``event``."""
        self.append_all([self.event(*row, **named)])

    def append_all(self, rows: list[tuple]) -> None:
        """Add several events with one write."""
        # One folder per write: concurrent jobs never share an output folder.
        self.spark.createDataFrame(rows, EVENT).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/event={rows[0][-1]}")

    @staticmethod
    def event(
        phase: str,
        batch_id: int,
        job_id: int,
        job_name: str,
        status: str,
        bookmark: str = "NULL",
        run_date: dt.date | None = None,
        strt_tms: dt.datetime | None = None,
        end_tms: dt.datetime | None = None,
        error_message: str | None = None,
        logfile: str | None = None,
    ) -> tuple:
        now = dt.datetime.now()
        return (
            batch_id, job_id, job_name, run_date or now.date(), strt_tms or now, end_tms, status,
            error_message, bookmark, logfile, phase, _next_seq(now),
        )

    def events(self) -> DataFrame:
        stored = StructType(list(EVENT.fields) + [StructField("event", LongType())])
        try:
            own = self.spark.read.schema(stored).parquet(self.path).drop("event")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            own = self.spark.createDataFrame([], EVENT)
        if self.base is None:
            return own
        return self.base.select(*LEDGER_COLUMNS, F.lit(None).cast("long").alias("event_seq")).unionByName(own)

    def rows(self) -> DataFrame:
        """Ledger rows in the declared schema."""
        return self.events().select(*LEDGER_COLUMNS)

    def current(self) -> DataFrame:
        """The latest row of every job in every batch."""
        order = F.struct(F.col("event_seq"), F.col("strt_tms"), F.struct(*LEDGER_COLUMNS).alias("row"))
        return self.events().groupBy("phase", "batch_id", "job_id").agg(F.max(order).alias("last")).select("last.row.*")

    def claim_batch(self, phase: str) -> int:
        """The next batch id of a phase. Of several that ask at once, each gets an id of its own."""
        number = 1 + (self.events().filter(F.col("phase") == phase).agg(F.max("batch_id")).first()[0] or 0)
        while not create_new(self.spark, f"{self.path}-claims/{phase}-{number}"):
            number += 1
        return number

    def last_bookmark(self, phase: str, batch_id: int, job_id: int) -> tuple[str | None, str]:
        """(status, bookmark) of the job's latest event in the batch; (None, 'NULL') if none."""
        row = (
            self.events()
            .filter((F.col("phase") == phase) & (F.col("batch_id") == batch_id) & (F.col("job_id") == job_id))
            .orderBy(F.col("event_seq").desc_nulls_last(), F.col("strt_tms").desc())
            .select("status", "bookmark")
            .first()
        )
        if row is None:
            return None, "NULL"
        return row[0], row[1]
