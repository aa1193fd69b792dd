"""Running aggregates kept by Structured Streaming.

Each runs a stateful streaming aggregation and writes every epoch to its own
folder, and a restarted query (same checkpoint) continues from its state. Small
results are written whole (``complete`` mode), so the latest epoch is the current
answer. Of the hourly counts per user, which are many, an epoch writes only those
that changed (``update`` mode). State is one row per group (device, login, hour, job), bounded by
the number of groups, not by the rows seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from martloom import schemas
from martloom.functions.logline import used_device
from martloom.plans import ledger as ledger_plan
from martloom.plans.reports import login_directory


def run_aggregate(
    stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] = lambda result: result, mode: str = "complete",
) -> None:
    """Run ``aggregate(stream)`` over all available input; write each epoch's ``finish(result)``."""
    def write_epoch(result: DataFrame, epoch: int) -> None:
        finish(result).write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch:012d}")

    query = (aggregate(stream).writeStream.outputMode(mode).foreachBatch(write_epoch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_epoch(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The result of the newest epoch written under ``out_dir``."""
    full = StructType(list(schema.fields) + [StructField("epoch", LongType())])
    df = spark.read.schema(full).parquet(out_dir)
    last = df.agg(F.max("epoch")).first()[0]
    return df.filter(F.col("epoch") == last).drop("epoch")


def fact_stream(spark: SparkSession, fact_dir: str, max_files_per_trigger: int = 50) -> DataFrame:
    """The web-log fact folder read as a stream of newly written rows."""
    full = StructType(list(schemas.WEB_LOG_FACT.fields) + [StructField("batch_id", LongType())])
    return (spark.readStream.schema(full).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(fact_dir).drop("batch_id"))


def device_counts(stream: DataFrame) -> DataFrame:
    return stream.groupBy(used_device(F.col("agent")).alias("used_device")).agg(F.count(F.lit(1)).alias("login_count"))


DEVICE_COUNTS = StructType([StructField("used_device", schemas.StringType()), StructField("login_count", LongType())])


def user_counts(stream: DataFrame) -> DataFrame:
    return stream.groupBy("username").agg(F.count(F.lit(1)).alias("rows"))


def country_counts(directory: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Per login country, log rows whose username matches a login, from the counts per user.

    A login that several companies or customers share counts for each of them. They are
    counted before the join, so that it never pairs log rows with them.
    """
    logins = directory.groupBy(F.col("login_name").alias("username"), "country").agg(F.count(F.lit(1)).alias("parties"))

    def per_country(users: DataFrame) -> DataFrame:
        return users.join(logins.hint("merge"), "username").groupBy("country").agg(F.sum(F.col("rows") * F.col("parties")).alias("log_rows"))
    return per_country


COUNTRY_COUNTS = StructType([StructField("country", schemas.StringType()), StructField("log_rows", LongType())])


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Hits per user and UTC hour of the recorded time; late lines still count (no watermark)."""
    return stream.groupBy(F.date_trunc("hour", F.col("time")).alias("window_start"), "username").agg(
        F.count(F.lit(1)).alias("hits"), F.count(F.when(F.substring("status", 1, 1).isin("4", "5"), 1)).alias("errors"))


HOURLY_COUNTS = StructType([StructField("window_start", schemas.TimestampType()), StructField("username", schemas.StringType()),
                            StructField("hits", LongType()), StructField("errors", LongType())])


def run_hourly_counts(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep ``hourly_counts`` over all available input; an epoch writes those that it changed."""
    run_aggregate(stream, hourly_counts, out_dir, checkpoint, mode="update")


def current_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts after the newest epoch. They only grow, so that the largest are the newest."""
    return spark.read.schema(HOURLY_COUNTS).parquet(out_dir).groupBy("window_start", "username").agg(
        F.max("hits").alias("hits"), F.max("errors").alias("errors"))


def hourly_totals(counts: DataFrame) -> DataFrame:
    """Hits, users with a name and errors of each hour, from its counts per user."""
    return counts.groupBy("window_start").agg(
        F.sum("hits").alias("hits"), F.count("username").alias("users"), F.sum("errors").alias("errors"))


def ledger_state_stream(stream: DataFrame) -> DataFrame:
    """Current state per (phase, batch, job) from ledger rows arriving as a stream."""
    return ledger_plan.state(stream)


def directory_of(company: DataFrame, customer: DataFrame) -> DataFrame:
    return login_directory(company, customer)
