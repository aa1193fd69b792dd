"""Order-fact upsert driven by order extracts arriving as a stream.

Each micro-batch holds whole extract days. For every day in it, in date
order, ``foreachBatch`` runs the same five-step order load as the batch
refresh, against the dimension snapshots of that day. The load records its
bookmarks in the run ledger, so a micro-batch re-run after a crash skips
the steps (and days) already complete: the sink is exactly-once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom import schemas
from martloom.plans import orders as orders_plan
from martloom.plans.dimensions import day_run_ts
from martloom.sources.ledger_log import LedgerLog
from martloom.sources.store import MartStore

EXTRACT = orders_plan.schemas.StructType(
    list(schemas.ORDER.fields)
    + [schemas.StructField("extract_date", schemas.DateType()), schemas.StructField("extract_kind", schemas.StringType())]
)

DimsForDay = Callable[[dt.date], tuple[DataFrame, DataFrame, DataFrame]]


def upsert_orders_stream(
    spark: SparkSession, landing: str, work_root: str, checkpoint: str, dims_for_day: DimsForDay,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Apply landed order extracts day by day; return the latest fact snapshot."""
    store = MartStore(spark, work_root)
    ledger = LedgerLog(spark, f"{work_root}/ledger/events")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select("extract_date").distinct().orderBy("extract_date").collect()]
        for day in days:
            company, customer, product = dims_for_day(day)
            orders_plan.load_order_day(
                store, ledger, _day_batch(day), batch.filter(F.col("extract_date") == F.lit(day)),
                company, customer, product, day, day_run_ts(day),
            )

    stream = spark.readStream.schema(EXTRACT).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    table = orders_plan.fact_table(store)
    return table.read(orders_plan.latest_state(table))


def _day_batch(day: dt.date) -> int:
    """Ledger batch id of an extract day (its ordinal date)."""
    return day.toordinal()
