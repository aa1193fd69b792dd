"""Order fact: resolve keys, quarantine, update changed lines, insert new ones.

The load of one extract day runs five steps, each writing its output as a
new version and then recording the bookmark named after it:

=====================  ===============================================
step                   output
=====================  ===============================================
stage                  typed stage copy of the day's order lines
resolve                resolved lines (keys, recomputed total, reason)
reject                 the day's rejects
update                 parts of the fact with changed known lines
insert                 unseen accepted lines, added to the fact
=====================  ===============================================

The fact lies in parts by order number. A day reads and replaces only the parts
that its lines belong to, and adds new lines beside them.

A stopped load restarts from its last bookmark: finished steps are skipped
because their outputs are already written, so the final fact equals an
uninterrupted run row for row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martloom import schemas
from martloom.operators.keys import assign_keys
from martloom.operators.lookup import lookup_key, lookup_polymorphic
from martloom.operators.quality import any_changed, rank_first_per_key
from martloom.operators.scd import ACTION
from martloom.sources.ledger_log import LOAD_STEPS, LedgerLog
from martloom.sources.parts import PartedTable
from martloom.sources.store import MartStore

ORDER_COLUMNS = [f.name for f in schemas.ORDER.fields]
RESOLVED_COLUMNS = [f.name for f in schemas.RESOLVED_ORDER.fields]
FACT_COLUMNS = [f.name for f in schemas.ORDER_FACT.fields]
# Columns compared to detect a changed order line (everything but the keys and audit).
COMPARED = [c for c in RESOLVED_COLUMNS if c != "order_num"]
# Order numbers in one part of the fact, about a gigabyte of lines.
PART_ORDERS = 5_000_000
ORDER_JOB = ("LOAD", 6, "orders_in")


class StopAfter(Exception):
    """Raised to stop a load after a given step (used to exercise restarts)."""


def resolve_orders(day_rows: DataFrame, company: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    """Distinct order lines with surrogate keys, recomputed total and reject reason.

    ``buyer_key`` is the company key when ``order_type`` is exactly
    ``COMPANY_PO``, the customer key when exactly ``COMPANY_SALES``, else
    NULL. ``total_amount = qty * unit_price``; the source total is ignored.
    Reasons, first that applies: ``null_order_num``, ``no_buyer``,
    ``no_seller``, ``no_product``; then ``duplicate_key`` for all but the
    first line per order number by all source columns, NULLs last.
    """
    rows = day_rows.select(*ORDER_COLUMNS).distinct()
    rows = lookup_polymorphic(
        rows, "order_type", "buyer", "buyer_key",
        {"COMPANY_PO": (company, "cu_id", "cu_key"), "COMPANY_SALES": (customer, "do_id", "do_key")},
    )
    rows = lookup_key(rows, company, "seller", "cu_id", "cu_key", "seller_key")
    rows = lookup_key(rows, product, "prod_id", "prod_id", "prod_key", "prod_key")
    rows = rows.withColumn("source_total", F.col("total_amount")).withColumn(
        "total_amount", F.col("qty") * F.col("unit_price")
    )
    key_reason = (
        F.when(F.col("order_num").isNull(), F.lit("null_order_num"))
        .when(F.col("buyer_key").isNull(), F.lit("no_buyer"))
        .when(F.col("seller_key").isNull(), F.lit("no_seller"))
        .when(F.col("prod_key").isNull(), F.lit("no_product"))
    )
    rows = rows.withColumn("_key_reason", key_reason)
    # Duplicates are ranked on the source columns, including the source total.
    rank_cols = [c if c != "total_amount" else "source_total" for c in ORDER_COLUMNS]
    ok = rank_first_per_key(rows.filter(F.col("_key_reason").isNull()), ["order_num"], rank_cols, "_first")
    ok = ok.withColumn("reject_reason", F.when(~F.col("_first"), F.lit("duplicate_key"))).drop("_first")
    bad = rows.filter(F.col("_key_reason").isNotNull()).withColumn("reject_reason", F.col("_key_reason"))
    out = RESOLVED_COLUMNS + ["source_total", "last_update_dt", "reject_reason"]
    return ok.select(*out).unionByName(bad.select(*out))


def order_key_report(resolved: DataFrame) -> DataFrame:
    """The resolved lines in the shape of the key-resolution report."""
    return resolved.select(
        "order_num", "order_type", "buyer", "buyer_key", "seller", "seller_key", "prod_id", "prod_key",
        "qty", "unit_price", "total_amount", "reject_reason",
    )


def update_fact(fact: DataFrame, accepted: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rewrite known lines whose compared columns changed; keep all others."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    s = accepted.select(*[F.col(c).alias(f"s_{c}") for c in RESOLVED_COLUMNS])
    j = fact.join(s.hint("merge"), F.col("order_num") == F.col("s_order_num"), "left")
    matched = F.col("s_order_num").isNotNull()
    changed = matched & any_changed(COMPARED, "", "s_")
    j = j.withColumn(
        ACTION,
        F.when(~matched, F.lit("absent")).when(changed, F.lit("update")).otherwise(F.lit("unchanged")),
    )
    take = F.col(ACTION) == "update"
    cols = []
    for c in FACT_COLUMNS:
        if c in COMPARED:
            cols.append(F.when(take, F.col(f"s_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "rcd_update_dt":
            cols.append(F.when(take, ts).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols, ACTION)


def new_lines(fact: DataFrame, accepted: DataFrame, top_key: int, run_ts: dt.datetime) -> DataFrame:
    """Accepted lines whose order number is not in ``fact``, keyed ``top_key + rank``."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    fresh = accepted.select(*RESOLVED_COLUMNS).join(fact.select("order_num").hint("merge"), "order_num", "left_anti")
    fresh = assign_keys(fresh, ["order_num"], "order_key", top_key)
    return fresh.select(*[ts.alias(c) if c in ("rcd_insert_dt", "rcd_update_dt") else F.col(c) for c in FACT_COLUMNS])


def fact_table(store: MartStore) -> PartedTable:
    """The order fact. Its states are named by extract day; those between two steps end in ``.updated``."""
    return PartedTable(store.spark, f"{store.root}/target/order_fact", schemas.ORDER_FACT, "order_num", "order_key", PART_ORDERS)


def latest_state(table: PartedTable, before: str | None = None) -> str | None:
    """The state after the last finished day, or after the last one before a given day."""
    days = [name for name in table.states() if not name.endswith(".updated") and (before is None or name < before)]
    return days[-1] if days else None


@dataclass
class OrderDay:
    day: dt.date
    fact: DataFrame
    resolved: DataFrame
    rejects: DataFrame
    counts: dict = field(default_factory=dict)


def load_order_day(
    store: MartStore,
    ledger: LedgerLog,
    batch_id: int,
    day_rows: DataFrame,
    company: DataFrame,
    customer: DataFrame,
    product: DataFrame,
    day: dt.date,
    run_ts: dt.datetime,
    stop_after: str | None = None,
) -> OrderDay:
    """Run (or resume) the five-step order load of one extract day."""
    phase, job_id, job_name = ORDER_JOB
    version = day.isoformat()
    status, bookmark = ledger.last_bookmark(phase, batch_id, job_id)
    done = LOAD_STEPS.index(bookmark) + 1 if bookmark in LOAD_STEPS else 0
    if status == "COMPLETE":
        done = len(LOAD_STEPS)
    started = dt.datetime.now()
    counts: dict = {}

    def mark(step: str) -> None:
        status_now = "COMPLETE" if step == "COMPLETE" else "RUNNING"
        ledger.append(phase, batch_id, job_id, job_name, status_now, step, run_date=day, strt_tms=started,
                      end_tms=dt.datetime.now() if step == "COMPLETE" else None)
        if stop_after == step:
            raise StopAfter(step)

    if done == 0:
        ledger.append(phase, batch_id, job_id, job_name, "STARTED", bookmark, run_date=day, strt_tms=started)
    try:
        if done < 1:
            obs = Observation(f"orders_src_{version}_{id(day_rows)}")
            store.write(day_rows.select(*ORDER_COLUMNS).observe(obs, F.count(F.lit(1)).alias("source_rows")),
                        "stage", "stg_orders", version)
            counts.update(obs.get)
            mark(LOAD_STEPS[0])
        stage = store.read("stage", "stg_orders", version, schemas.ORDER)
        if done < 2:
            store.write(resolve_orders(stage, company, customer, product), "temp", "tmp_orders_f", version)
            mark(LOAD_STEPS[1])
        resolved = store.read("temp", "tmp_orders_f", version)
        if done < 3:
            store.write(
                resolved.filter(F.col("reject_reason").isNotNull()).select(
                    *[c if c != "total_amount" else F.col("source_total").alias("total_amount") for c in ORDER_COLUMNS],
                    "reject_reason",
                ),
                "rej", "rej_orders_f", version,
            )
            mark(LOAD_STEPS[2])
        rejects = store.read("rej", "rej_orders_f", version)
        accepted = resolved.filter(F.col("reject_reason").isNull())
        table = fact_table(store)
        before, between = latest_state(table, version), f"{version}.updated"
        if done < 5:
            touched = table.touched_by(accepted)
        if done < 4:
            updated = update_fact(table.read(before, touched), accepted, run_ts)
            if touched.isdisjoint(entry[0] for entry in table.entries(before)):
                counts |= {"update": 0, "unchanged": 0}
            else:
                obs = Observation()
                updated = updated.observe(obs, *[F.count(F.when(F.col(ACTION) == a, 1)).alias(a) for a in ("update", "unchanged")])
            table.change(before, between, updated, touched)
            if "update" not in counts:
                counts.update(obs.get)
            mark(LOAD_STEPS[3])
        if done < 5:
            fresh = new_lines(table.read(between, touched), accepted, table.top_key(between), run_ts)
            table.change(between, version, fresh)
            counts["insert"] = sum(rows for _, folder, rows, _ in table.entries(version) if f"/rows/{version}/" in folder)
            mark(LOAD_STEPS[4])
    except StopAfter:
        raise
    except Exception as exc:
        _, last = ledger.last_bookmark(phase, batch_id, job_id)
        ledger.append(phase, batch_id, job_id, job_name, "ERROR", last, run_date=day, strt_tms=started,
                      end_tms=dt.datetime.now(), error_message=str(exc))
        raise
    return OrderDay(day, table.read(version), resolved, rejects, counts)
