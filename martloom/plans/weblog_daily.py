"""Load raw web log files from a landing folder, day by day, into a fact that only grows.

A run takes the log files that no earlier run has loaded. It writes their good lines to a
folder of its own in the fact, the malformed ones to one in the quarantine, and at last its
entry in the register: the names of its files and their numbers of lines. Only registered
runs count, so a run that broke off leaves nothing behind, and its next attempt replaces what
it had written. Files that are done with move to the archive.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martloom.plans import weblog
from martloom.sources.files import file_names, move

PATTERN = "weblog_*.log"
FILES = "file_name string, appended long, quarantined long, load_date date, run int"
QUARANTINE = "file_name string, line string, reason string"


@dataclass
class WebLogArchive:
    """The web-log fact, its quarantine and the register of loaded files under ``root``."""

    spark: SparkSession
    root: str

    def register(self) -> DataFrame:
        """One row for each loaded file."""
        try:
            return self.spark.read.schema(FILES).parquet(f"{self.root}/files")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], FILES)

    def _read(self, table: str, empty: DataFrame) -> DataFrame:
        runs = self.register().select("load_date", "run").distinct().collect()
        paths = [f"{self.root}/{table}/load_date={day}/run={run}" for day, run in runs]
        return self.spark.read.schema(empty.schema).parquet(*paths) if paths else empty

    def fact(self) -> DataFrame:
        lines = self.spark.createDataFrame([], "file_name string, line string, received_at timestamp")
        return self._read("fact", weblog.to_fact(weblog.screen_lines(lines)))

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", self.spark.createDataFrame([], QUARANTINE))


def raw_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every line of some text files with the name of its file. Only a line feed ends a line."""
    text = spark.read.option("lineSep", "\n").text(paths)
    return text.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"),
                       F.lit(None).cast("timestamp").alias("received_at"))


def load_day(spark: SparkSession, landing: str, root: str, day: dt.date, run_ts: dt.datetime = weblog.DEFAULT_RUN_TS) -> dict:
    """Load what has landed and was not loaded yet; returns the run's counts.

    ``skipped_files`` are those that an earlier day loaded. A second run of a day finds no new
    file and appends nothing.
    """
    archive = WebLogArchive(spark, root)
    landed = file_names(spark, landing, PATTERN)
    register = archive.register()
    names = spark.createDataFrame([(name,) for name in landed], "file_name string")
    known = dict(register.join(F.broadcast(names), "file_name").select("file_name", "load_date").collect())
    new = [name for name in landed if name not in known]
    counts = {"appended": 0, "quarantined": 0}
    if new:
        run = 1 + (register.filter(F.col("load_date") == F.lit(day)).agg(F.max("run")).first()[0] or 0)
        own = lambda table: f"{root}/{table}/load_date={day}/run={run}"
        weblog.screen_lines(raw_lines(spark, [f"{landing}/{name}" for name in new])).write.mode("overwrite").parquet(own("screened"))
        screened = spark.read.parquet(own("screened"))
        weblog.to_fact(screened, run_ts).write.mode("overwrite").parquet(own("fact"))
        weblog.to_quarantine(screened).write.mode("overwrite").parquet(own("quarantine"))
        good = F.col("reason").isNull()
        lines = screened.groupBy("file_name").agg(F.count(F.when(good, 1)).alias("appended"), F.count(F.when(~good, 1)).alias("quarantined"))
        # A file without a line is registered too. This write is what makes the run count.
        total = Observation()
        spark.createDataFrame([(name,) for name in new], "file_name string").join(lines, "file_name", "left").fillna(0).select(
            "file_name", "appended", "quarantined", F.lit(day).alias("load_date"), F.lit(run).alias("run")).observe(
                total, *[F.sum(c).alias(c) for c in counts]).write.mode("append").parquet(f"{root}/files")
        counts = dict(total.get)
    for name in landed:
        move(spark, f"{landing}/{name}", f"{root}/archive/{day}")
    return {"load_date": day, "new_files": len(new), "skipped_files": sum(loaded < day for loaded in known.values()), **counts}


REPORT = "load_date date, new_files long, skipped_files long, appended long, quarantined long, fact_rows long"


def report_day(spark: SparkSession, landing: str, root: str, day: dt.date) -> tuple:
    """Run one day and add the size of the fact afterwards, summed from the register."""
    done = load_day(spark, landing, root, day)
    rows = WebLogArchive(spark, root).register().agg(F.coalesce(F.sum("appended"), F.lit(0))).first()[0]
    return (*done.values(), rows)
