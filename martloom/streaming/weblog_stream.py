"""Incremental web-log ingest as a Structured Streaming job.

Landed access-log rows (file_name, line, received_at) arrive as Parquet files
in a landing folder, in arrival order. Each micro-batch:

1. keeps log files (``weblog_*.log``) only;
2. picks each file's first delivery: the delivery already registered by an
   earlier batch, else the earliest delivery second in this batch; lines of
   any later delivery (a redelivered copy) are dropped;
3. screens and parses the lines like the batch load, and writes them once;
4. from these writes fact rows, quarantined lines and newly registered files
   to folders named after the batch id.

Writes overwrite their own batch folder, so a batch that is re-run after a
crash (same id, same input, same earlier registry) replaces its partial
output instead of duplicating it: the sink is exactly-once. The checkpoint
keeps the source offsets across stops and restarts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from martloom import schemas
from martloom.plans import weblog

REGISTRY = StructType([StructField("file_name", schemas.StringType()), StructField("reached", schemas.TimestampType())])


class StopStream(Exception):
    """Raised inside a micro-batch to stop the stream after it (to exercise restarts)."""


def _read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def _has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def process_batch(batch: DataFrame, batch_id: int, out_root: str, run_ts: dt.datetime) -> None:
    """Ingest one micro-batch of landed rows (see module doc)."""
    spark = batch.sparkSession
    files_path = f"{out_root}/files"
    prior = (_read_partitioned(spark, files_path, REGISTRY).filter(F.col("batch_id") < batch_id)
             if _has_data(spark, files_path) else spark.createDataFrame([], REGISTRY))
    prior = prior.groupBy("file_name").agg(F.max("reached").alias("_reached"))
    logs = batch.filter(weblog.is_log_file(F.col("file_name")))
    # A first delivery may go on in a later batch; what starts after a longer pause is a copy.
    pause = F.unix_micros("delivery") - F.unix_micros("_reached")
    chosen = weblog.first_delivery_seconds(logs).join(prior.hint("shuffle_hash"), "file_name", "left").filter(
        F.col("_reached").isNull() | (pause <= weblog.DELIVERY_GAP_SECONDS * 1_000_000))
    # Read back, since a filter on parsed lines would parse each of them again. Only bad lines are needed whole.
    parsed = weblog.screen_lines(weblog.lines_arrived_in(logs, chosen)).withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line")))
    parsed.write.mode("overwrite").parquet(f"{out_root}/screened/batch_id={batch_id}")
    screened = spark.read.schema(parsed.schema).parquet(f"{out_root}/screened/batch_id={batch_id}")
    weblog.to_fact(screened, run_ts).write.mode("overwrite").parquet(f"{out_root}/fact/batch_id={batch_id}")
    weblog.to_quarantine(screened).write.mode("overwrite").parquet(f"{out_root}/quarantine/batch_id={batch_id}")
    screened.groupBy("file_name").agg(F.max("received_at").alias("reached")).write.mode("overwrite").parquet(
        f"{files_path}/batch_id={batch_id}")


def ingest_web_logs_stream(
    spark: SparkSession,
    landing: str,
    out_root: str,
    checkpoint: str,
    run_ts: dt.datetime = weblog.DEFAULT_RUN_TS,
    max_files_per_trigger: int = 1,
    stop_after_batch: int | None = None,
    also: Callable[[DataFrame, int], None] | None = None,
) -> bool:
    """Run the ingest over everything landed so far (``availableNow``).

    ``also`` gets the new fact rows and the number of each batch before the batch counts as
    done. After a stop it may get the last batch again.

    Returns True when all input was processed, False when the run was stopped
    after ``stop_after_batch`` (restart with the same ``checkpoint``).
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, out_root, run_ts)
        if also is not None:
            also(spark.read.schema(schemas.WEB_LOG_FACT).parquet(f"{out_root}/fact/batch_id={batch_id}"), batch_id)
        if stop_after_batch is not None and batch_id >= stop_after_batch:
            raise StopStream(f"stopped after batch {batch_id}")

    stream = (spark.readStream.schema(schemas.ACCESS_LOG)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))
    query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except Exception as exc:
        if "StopStream" in str(exc) or "stopped after batch" in str(exc):
            return False
        raise
    return True


def stream_fact(spark: SparkSession, out_root: str) -> DataFrame:
    """The web-log fact written by the stream so far (all batches)."""
    return _read_partitioned(spark, f"{out_root}/fact", schemas.WEB_LOG_FACT).drop("batch_id")


def stream_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    return _read_partitioned(spark, f"{out_root}/quarantine", schemas.LOG_QUARANTINE).drop("batch_id")
