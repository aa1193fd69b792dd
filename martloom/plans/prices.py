"""Type-2 price history per (company, product).

Per extract day: drop exact repeats, resolve both surrogate keys, reject rows
whose company or product does not resolve (``no_company``, ``no_product``),
keep the first row per (cu_id, prod_id) by all columns ascending with NULLs
last (``duplicate_key`` for the rest), stage the resolved rows, then close
changed open versions at ``as_of`` and open a version for every kept key
left without one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martloom import schemas
from martloom.operators.lookup import lookup_key
from martloom.operators.quality import rank_first_per_key
from martloom.operators.scd import ACTION, OPEN_END, scd2_merge
from martloom.sources.store import MartStore

PRICE_COLUMNS = [f.name for f in schemas.PRICE.fields]
RESOLVED_COLUMNS = ["row_id", "cu_id", "cu_key", "prod_id", "prod_key", "unit_price", "supplier_flag",
                    "reject_reason"]


def resolve_prices(day_rows: DataFrame, company_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """One row per distinct price row with both keys and its reject reason (NULL = accepted)."""
    rows = day_rows.select(*PRICE_COLUMNS).distinct()
    rows = lookup_key(rows, company_dim, "cu_id", "cu_id", "cu_key", "cu_key")
    rows = lookup_key(rows, product_dim, "prod_id", "prod_id", "prod_key", "prod_key")
    key_reason = F.when(F.col("cu_key").isNull(), F.lit("no_company")).when(
        F.col("prod_key").isNull(), F.lit("no_product")
    )
    rows = rows.withColumn("_key_reason", key_reason)
    ok = rows.filter(F.col("_key_reason").isNull())
    ok = rank_first_per_key(ok, ["cu_id", "prod_id"], PRICE_COLUMNS, "_first")
    ok = ok.withColumn("reject_reason", F.when(~F.col("_first"), F.lit("duplicate_key")))
    bad = rows.filter(F.col("_key_reason").isNotNull()).withColumn("reject_reason", F.col("_key_reason"))
    return ok.select(*RESOLVED_COLUMNS).unionByName(bad.select(*RESOLVED_COLUMNS))


@dataclass
class PriceDay:
    day: dt.date
    history: DataFrame
    rejects: DataFrame
    counts: dict


def load_price_day(
    store: MartStore,
    day_rows: DataFrame,
    history: DataFrame,
    company_dim: DataFrame,
    product_dim: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
) -> PriceDay:
    """Apply one day's price extract to the history and write the new snapshot."""
    version = as_of.isoformat()
    resolved = store.write(resolve_prices(day_rows, company_dim, product_dim), "temp", "tmp_price_resolved",
                           version)
    accepted = resolved.filter(F.col("reject_reason").isNull()).select(
        *[f.name for f in schemas.RESOLVED_PRICE.fields]
    )
    store.write(accepted, "temp", "tmp_price", version)
    rej_obs = Observation(f"price_rej_{version}_{id(resolved)}")
    rejects = store.write(
        resolved.filter(F.col("reject_reason").isNotNull())
        .select(*PRICE_COLUMNS, "reject_reason")
        .observe(rej_obs, F.count(F.lit(1)).alias("rejected")),
        "rej", "rej_price", version,
    )
    out_cols = [f.name for f in schemas.PRICE_HISTORY.fields]
    merged = scd2_merge(history, accepted, ["cu_id", "prod_id"], ["unit_price", "supplier_flag"], as_of, run_ts,
                        out_cols)
    obs = Observation(f"price_{version}_{id(merged)}")
    merged = merged.observe(
        obs,
        F.count(F.when(F.col(ACTION) == "close", 1)).alias("closed"),
        F.count(F.when(F.col(ACTION) == "open", 1)).alias("opened"),
        F.count(F.when(F.col("to_date") == F.lit(OPEN_END), 1)).alias("open_after"),
    )
    snapshot = store.write(merged.drop(ACTION), "target", "price_history", version)
    counts = dict(obs.get)
    counts.update(rej_obs.get)
    counts["accepted"] = accepted.count()
    return PriceDay(as_of, snapshot, rejects, counts)


def check_history(history: DataFrame) -> DataFrame:
    """Per (cu_id, prod_id): versions, open versions, overlaps, gaps, first start, price changes.

    Overlapping pairs are counted exactly with a sweep instead of comparing
    all pairs: each version's start and end become events sorted by time
    (an end before a start on the same day, as intervals are half-open).
    At a version's start, the versions that started before it minus those
    already ended are exactly the ones it overlaps.
    """
    from pyspark.sql import Window

    key = ["cu_id", "prod_id"]
    order = Window.partitionBy(*key).orderBy("from_date", "to_date", "row_key")
    h = history.select(
        *key, "row_key", "from_date", "to_date", "unit_price",
        F.lag("to_date").over(order).alias("prev_to"),
        F.lag("unit_price").over(order).alias("prev_price"),
        F.row_number().over(order).alias("_n"),
    )
    events = history.select(*key, F.col("from_date").alias("t"), F.lit(1).alias("kind"), "row_key").unionByName(
        history.select(*key, F.col("to_date").alias("t"), F.lit(0).alias("kind"), "row_key")
    )
    sweep = Window.partitionBy(*key).orderBy("t", "kind", "row_key").rowsBetween(Window.unboundedPreceding, -1)
    events = events.select(
        *key, "kind",
        F.coalesce(F.sum(F.col("kind")).over(sweep), F.lit(0)).alias("started_before"),
        F.coalesce(F.sum(1 - F.col("kind")).over(sweep), F.lit(0)).alias("ended_before"),
    ).filter(F.col("kind") == 1)
    overlaps = events.groupBy(*key).agg(
        F.sum(F.col("started_before") - F.col("ended_before")).cast("long").alias("overlaps")
    )
    stats = h.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("to_date") == F.lit(OPEN_END), 1)).alias("open_versions"),
        F.count(F.when((F.col("_n") > 1) & (F.col("from_date") != F.col("prev_to")), 1)).alias("gaps"),
        F.min("from_date").alias("first_from"),
        F.count(F.when((F.col("_n") > 1) & ~F.col("unit_price").eqNullSafe(F.col("prev_price")), 1)).alias(
            "price_changes"
        ),
    )
    return stats.join(overlaps, key, "inner").select(
        *key, "versions", "open_versions", "overlaps", "gaps", "first_from", "price_changes"
    )
