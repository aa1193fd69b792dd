"""Type-1 dimension loads for companies, customers and products.

One generic loader, driven by a small spec per entity, replaces five
near-identical scripts. Per extract day:

1. stage the day's typed rows;
2. drop exact repeats, reject NULL natural keys (``null_key``), keep the first
   row per natural key by all columns ascending with NULLs last and reject
   the rest (``duplicate_key``);
3. merge into the previous snapshot: new ids get ``max(key) + rank``, changed
   ids (null-safe comparison of the tracked columns) take the new values and
   a new ``rcd_update_dt``, ids missing from the extract stay;
4. write the day's snapshot and rejects as new versions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martloom import schemas
from martloom.operators.quality import split_first_per_key
from martloom.operators.scd import ACTION, scd1_merge
from martloom.sources.store import MartStore
from martloom.sources.tables import extract_days, read_input, rows_of_day


@dataclass(frozen=True)
class DimensionSpec:
    entity: str
    extract: str
    source: StructType
    key: str
    surrogate: str
    tracked: tuple[str, ...]
    target: StructType
    table: str
    stage_table: str
    reject_table: str

    @property
    def source_columns(self) -> list[str]:
        return [f.name for f in self.source.fields]

    @property
    def target_columns(self) -> list[str]:
        return [f.name for f in self.target.fields]


COMPANY = DimensionSpec(
    "company", "company_extract", schemas.COMPANY, "cu_id", "cu_key",
    ("name", "supplier_flag", "login_name", "country", "location"),
    schemas.COMPANY_DIM, "company_dim", "stg_company", "rej_company",
)
CUSTOMER = DimensionSpec(
    "customer", "customer_extract", schemas.CUSTOMER, "do_id", "do_key",
    ("first_name", "full_name", "last_name", "dob", "login_name", "country", "location"),
    schemas.CUSTOMER_DIM, "customer_dim", "stg_customer", "rej_customer",
)
PRODUCT = DimensionSpec(
    "product", "product_extract", schemas.PRODUCT, "prod_id", "prod_key",
    ("description", "department", "class"),
    schemas.PRODUCT_DIM, "product_dim", "stg_product", "rej_product",
)
SPECS = {"company": COMPANY, "customer": CUSTOMER, "product": PRODUCT}


def screen_rows(stage: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, DataFrame]:
    """Split a day's staged rows into accepted (one per key) and rejects."""
    distinct = stage.distinct()
    key = F.col(spec.key)
    null_keys = distinct.filter(key.isNull()).withColumn("reject_reason", F.lit("null_key"))
    kept, losers = split_first_per_key(distinct.filter(key.isNotNull()), [spec.key], spec.source_columns)
    rejects = null_keys.unionByName(losers.withColumn("reject_reason", F.lit("duplicate_key")))
    return kept, rejects


@dataclass
class DayResult:
    day: dt.date
    snapshot: DataFrame
    rejects: DataFrame
    accepted: DataFrame
    counts: dict = field(default_factory=dict)


def merge_day(
    store: MartStore,
    spec: DimensionSpec,
    stage: DataFrame,
    target: DataFrame,
    day: dt.date,
    run_ts: dt.datetime,
) -> DayResult:
    """Screen one day's staged rows and write the next dimension snapshot."""
    version = day.isoformat()
    kept, rejects = screen_rows(stage, spec)
    accepted = store.write(kept, "temp", f"accepted_{spec.entity}", version)
    merged = scd1_merge(target, accepted, spec.key, spec.surrogate, list(spec.tracked), run_ts,
                        spec.target_columns)
    obs = Observation(f"{spec.entity}_{version}_{id(merged)}")
    merged = merged.observe(
        obs,
        *[F.count(F.when(F.col(ACTION) == a, 1)).alias(a) for a in ("insert", "update", "unchanged", "absent")],
    )
    # The snapshot comes last: a restart takes a day that has one as finished.
    rej_obs = Observation(f"{spec.entity}_rej_{version}_{id(rejects)}")
    rej = store.write(rejects.observe(rej_obs, F.count(F.lit(1)).alias("rejected")), "rej", spec.reject_table, version)
    snapshot = store.write(merged.drop(ACTION), "target", spec.table, version)
    counts = dict(obs.get)
    counts.update(rej_obs.get)
    return DayResult(day, snapshot, rej, accepted, counts)


def day_run_ts(day: dt.date) -> dt.datetime:
    """The load clock of an extract day: the day at 00:00:00."""
    return dt.datetime(day.year, day.month, day.day)


def run_dimension(
    spark: SparkSession,
    spec: DimensionSpec,
    extract: DataFrame,
    store: MartStore,
    days: list[dt.date] | None = None,
) -> list[DayResult]:
    """Apply every extract day in order, starting from an empty dimension."""
    days = days if days is not None else extract_days(extract)
    target = store.empty(spec.target)
    results = []
    for day in days:
        stage = store.write(rows_of_day(extract, day, spec.source_columns), "stage", spec.stage_table,
                            day.isoformat())
        result = merge_day(store, spec, stage, target, day, day_run_ts(day))
        results.append(result)
        target = result.snapshot
    return results


def load_dimension(spark: SparkSession, src_root: str, work_root: str, entity: str) -> DataFrame:
    """Final dimension after applying all extract days of ``entity``."""
    spec = SPECS[entity]
    store = MartStore(spark, work_root)
    results = run_dimension(spark, spec, read_input(spark, src_root, spec.extract), store)
    if not results:
        return store.empty(spec.target)
    return results[-1].snapshot


def dimension_changes(spark: SparkSession, src_root: str) -> DataFrame:
    """Tracked columns that changed per id between consecutive extract days.

    Compares the rows each load accepts: an id accepted on a day and on the
    previous extract day, with at least one tracked column differing
    null-safely, yields one row listing those columns in table order.
    """
    from martloom.operators.quality import changed_columns

    out = None
    for spec in SPECS.values():
        extract = read_input(spark, src_root, spec.extract)
        cols = spec.source_columns + ["extract_date"]
        distinct = extract.select(*cols).distinct()
        nonnull = distinct.filter(F.col(spec.key).isNotNull())
        kept, _ = split_first_per_key(nonnull, [spec.key, "extract_date"], cols)
        # One row per extract day (a handful), so the unpartitioned lag is tiny.
        days = extract.select("extract_date").distinct()
        prev_day = days.select(
            "extract_date", F.lag("extract_date").over(Window.orderBy("extract_date")).alias("prev_date")
        ).filter(F.col("prev_date").isNotNull())
        cur = kept.join(F.broadcast(prev_day), "extract_date", "inner")
        prev = kept.select(
            F.col(spec.key).alias("p_key"),
            F.col("extract_date").alias("p_date"),
            *[F.col(c).alias(f"p_{c}") for c in spec.tracked],
        )
        both = cur.join(
            prev, (F.col(spec.key) == F.col("p_key")) & (F.col("prev_date") == F.col("p_date")), "inner"
        )
        changed = changed_columns(list(spec.tracked), "p_", "")
        rows = both.select(
            F.lit(spec.entity).alias("entity"),
            F.col(spec.key).alias("natural_id"),
            F.col("extract_date"),
            changed.alias("changed_columns"),
        ).filter(F.col("changed_columns") != "")
        out = rows if out is None else out.unionByName(rows)
    return out


def dimension_sql(spec: DimensionSpec) -> str:
    """DuckDB SQL for the final dimension, written as one windowed query.

    Per day the accepted row of an id is its first distinct row by all
    columns (NULLs last). An id's key orders it by the first day it was
    accepted, then by id, because each day's new ids get the next keys. Its
    attributes are its last accepted row; its update time is the last day its
    accepted row differed from its previous accepted row.
    """
    cols = spec.source_columns
    order = ", ".join(f"{c} NULLS LAST" for c in cols)
    changed = " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in spec.tracked)
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in spec.tracked)
    plain = ", ".join(cols)
    last_cols = ", ".join(f"l.{c}" for c in cols)
    return f"""
WITH d AS (SELECT DISTINCT {plain}, extract_date FROM {spec.extract} WHERE {spec.key} IS NOT NULL),
a AS (SELECT {plain}, extract_date FROM d
      QUALIFY row_number() OVER (PARTITION BY {spec.key}, extract_date ORDER BY {order}) = 1),
s AS (SELECT *, {lags}, row_number() OVER w AS k FROM a
      WINDOW w AS (PARTITION BY {spec.key} ORDER BY extract_date)),
f AS (SELECT {spec.key}, min(extract_date) AS first_day,
             max(CASE WHEN k = 1 OR {changed} THEN extract_date END) AS upd_day
      FROM s GROUP BY {spec.key}),
l AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY {spec.key} ORDER BY extract_date DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY f.first_day, f.{spec.key}) AS BIGINT) AS {spec.surrogate}, {last_cols},
       'Y' AS current_flg, CAST(f.first_day AS TIMESTAMP) AS rcd_insert_dt, CAST(f.upd_day AS TIMESTAMP) AS rcd_update_dt
FROM f JOIN l ON f.{spec.key} = l.{spec.key}
"""


COMPANY_DIM_SQL = dimension_sql(COMPANY)
CUSTOMER_DIM_SQL = dimension_sql(CUSTOMER)
PRODUCT_DIM_SQL = dimension_sql(PRODUCT)
