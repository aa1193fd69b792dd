"""Web sessions kept up to date while log files arrive.

The sessions lie in parts by the day of their last hit. A batch of new log rows can only
lengthen, join or precede sessions that end after its first row, less the pause. So it reads the
parts from that day on, and writes those in which a session changes. Rows that come days
late take the same way; they only reach further back.

Each batch leaves a state of the table named by its number. A batch that is run again after a
stop starts from the state before it, so no row counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from martloom import schemas
from martloom.plans import analytics
from martloom.sources.parts import PartedTable

SESSIONS = StructType([StructField("username", schemas.StringType()), StructField("session_start", schemas.TimestampType()),
                       StructField("session_end", schemas.TimestampType()), StructField("hits", LongType()),
                       StructField("last_day", LongType())])
PAUSE_MINUTES = 30


def session_table(spark: SparkSession, root: str) -> PartedTable:
    return PartedTable(spark, root, SESSIONS, "last_day", "last_day", 1)


def current_sessions(table: PartedTable) -> DataFrame:
    """All sessions after the last finished batch."""
    return table.read(max(table.states(), default=None)).drop("last_day")


def merge(pieces: DataFrame) -> DataFrame:
    """Join pieces of sessions that overlap or lie within the pause.

    ``last_day`` is NULL for new pieces. The result has it for the whole session, and in
    ``replaces`` the days under which its earlier pieces are stored; ``changed`` tells whether it
    holds a new one.
    """
    order = Window.partitionBy("username").orderBy("session_start", "session_end")
    reached = F.max(F.unix_micros("session_end")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    joins = F.unix_micros("session_start") - reached <= PAUSE_MINUTES * 60_000_000
    numbered = pieces.withColumn("_first", F.when(joins, 0).otherwise(1)).withColumn("_session", F.sum("_first").over(order))
    whole = numbered.groupBy("username", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("hits").alias("hits"),
        F.bool_or(F.col("last_day").isNull()).alias("changed"), F.collect_set("last_day").alias("replaces"))
    return whole.drop("_session").withColumn("last_day", F.unix_date(F.to_date("session_end")).cast("long"))


def add_rows(table: PartedTable, web_log: DataFrame, company: DataFrame, customer: DataFrame, batch_id: int) -> None:
    """Bring the sessions up to date with a batch of web-log rows."""
    spark, name = table.spark, f"{batch_id:012d}"

    def written(rows: DataFrame, step: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{table.root}/{step}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{table.root}/{step}/{name}")

    new = written(analytics.web_sessions(web_log, company, customer, PAUSE_MINUTES), "new")
    reach = F.to_date(F.col("session_start") - F.make_dt_interval(mins=F.lit(PAUSE_MINUTES)))
    first_day = new.agg(F.min(F.unix_date(reach))).first()[0]
    if first_day is None:
        return
    before = max((state for state in table.states() if state < name), default=None)
    near = {entry[0] for entry in table.entries(before) if entry[0] >= first_day}
    merged = written(merge(table.read(before, near).unionByName(new, allowMissingColumns=True)), "merged")
    replaced = {row[0] for row in merged.filter("changed").select(F.explode("replaces")).distinct().collect()}
    table.change(before, name, merged.filter(F.col("changed") | F.col("last_day").isin(*replaced)), replaced)
