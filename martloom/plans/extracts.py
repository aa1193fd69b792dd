"""Unload source tables to extract files, stage them, and profile extracts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom import schemas
from martloom.operators.quality import order_struct
from martloom.sources import pipe_csv
from martloom.sources.tables import read_input

DEFAULT_DAY = dt.date(2022, 6, 30)
DEFAULT_DELTA_AS_OF = dt.date(2022, 6, 28)

ENTITY_TABLES = {
    "product": ("product_extract", schemas.PRODUCT),
    "company": ("company_extract", schemas.COMPANY),
    "customer": ("customer_extract", schemas.CUSTOMER),
    "price": ("price_extract", schemas.PRICE),
    "orders": ("order_extract", schemas.ORDER),
}


def source_table(spark: SparkSession, src_root: str, entity: str, day: dt.date | None = None) -> DataFrame:
    """The source table an extract job unloads.

    Daily full extracts stand for the source table on their day; for orders
    the first day's full extract (``extract_kind = 'F'``) is the source.
    """
    table, schema = ENTITY_TABLES[entity]
    df = read_input(spark, src_root, table)
    if entity == "orders":
        df = df.filter(F.col("extract_kind") == "F")
    else:
        df = df.filter(F.col("extract_date") == F.lit(day or DEFAULT_DAY))
    return df.select(*[f.name for f in schema.fields])


def extract_entity(spark: SparkSession, src_root: str, out_dir: str, entity: str,
                   day: dt.date | None = None) -> DataFrame:
    """Unload one entity to ``<out_dir>/DATA_<entity>`` and return the typed read-back."""
    _, schema = ENTITY_TABLES[entity]
    src = source_table(spark, src_root, entity, day)
    return pipe_csv.extract_full(src, f"{out_dir}/DATA_{entity}", schema)


def extract_orders_delta(spark: SparkSession, src_root: str, out_dir: str,
                         as_of: dt.date = DEFAULT_DELTA_AS_OF, days: int = 2) -> DataFrame:
    """Unload order lines updated after ``as_of - days`` to their own delta folder."""
    src = source_table(spark, src_root, "orders")
    return pipe_csv.extract_delta(src, f"{out_dir}/DATA_orders_delta", schemas.ORDER, "last_update_dt", as_of, days)


def stage_from_extract(spark: SparkSession, src_root: str, out_dir: str, entity: str) -> DataFrame:
    """Unload an entity, then replace its stage table with the typed extract content."""
    _, schema = ENTITY_TABLES[entity]
    extract_entity(spark, src_root, out_dir, entity)
    return pipe_csv.stage_load(spark, f"{out_dir}/DATA_{entity}", schema, f"{out_dir}/stage/stg_{entity}")


KEYS = {
    "company_extract": ["cu_id"],
    "customer_extract": ["do_id"],
    "product_extract": ["prod_id"],
    "price_extract": ["cu_id", "prod_id"],
    "order_extract": ["order_num"],
}


def duplicate_profile(spark: SparkSession, src_root: str) -> DataFrame:
    """Per extract table and day: rows, distinct rows, NULL keys, contested keys.

    A key is contested when it has two or more distinct rows that day. All
    counts come from two aggregations per table (distinct rows, then per
    key), both combined on the map side.
    """
    parts = []
    for table, keys in KEYS.items():
        df = read_input(spark, src_root, table)
        cols = df.columns
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        totals = df.groupBy("extract_date").agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(any_null, 1)).alias("null_keys")
        )
        distinct = df.select(*cols).distinct()
        dcount = distinct.groupBy("extract_date").agg(F.count(F.lit(1)).alias("distinct_rows"))
        per_key = distinct.filter(~any_null).groupBy("extract_date", *keys).agg(F.count(F.lit(1)).alias("n"))
        contested = per_key.groupBy("extract_date").agg(F.count(F.when(F.col("n") >= 2, 1)).alias("contested_keys"))
        out = totals.join(dcount, "extract_date", "left").join(contested, "extract_date", "left")
        parts.append(out.select(
            F.lit(table).alias("table_name"), "extract_date", "rows",
            F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"),
            "null_keys", F.coalesce("contested_keys", F.lit(0)).cast("long").alias("contested_keys"),
        ))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _profile_sql(table: str, keys: list[str]) -> str:
    null_key = " OR ".join(f"{k} IS NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""
SELECT '{table}' AS table_name, t.extract_date, t.rows, d.distinct_rows, t.null_keys,
       coalesce(c.contested_keys, 0) AS contested_keys
FROM (SELECT extract_date, count(*) AS rows, count(*) FILTER (WHERE {null_key}) AS null_keys
      FROM {table} GROUP BY extract_date) t
JOIN (SELECT extract_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table}) GROUP BY extract_date) d
  USING (extract_date)
LEFT JOIN (SELECT extract_date, count(*) AS contested_keys FROM (
             SELECT extract_date, {key_list} FROM (SELECT DISTINCT * FROM {table}) WHERE NOT ({null_key})
             GROUP BY extract_date, {key_list} HAVING count(*) >= 2) GROUP BY extract_date) c
  USING (extract_date)"""


EXTRACT_DUPLICATE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t, k) for t, k in KEYS.items())
