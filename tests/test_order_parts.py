"""The order fact in parts: what a day's lines change, and what they leave alone."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martloom import schemas
from martloom.plans import orders
from martloom.sources.ledger_log import LedgerLog
from martloom.sources.parts import PartedTable
from martloom.sources.store import MartStore


def files_of(table, state):
    return {folder: sorted(os.listdir(folder)) for _, folder, _, _ in table.entries(state)}


def line(num, qty, status="Pending", buyer=1):
    day = dt.date(2022, 6, 1)
    return (num, 9, "COMPANY_PO", buyer, 1, 1, None, qty, 2.5, 0.0, day, "A street", "Someone", status, None, day)


@pytest.fixture()
def dims(spark):
    company = spark.createDataFrame([(7, 1)], "cu_key long, cu_id long")
    customer = spark.createDataFrame([], "do_key long, do_id long")
    return company, customer, spark.createDataFrame([(3, 1)], "prod_key long, prod_id long")


def test_a_day_replaces_only_its_parts(spark, dims, tmp_path, monkeypatch):
    monkeypatch.setattr(orders, "PART_ORDERS", 100)
    store, ledger = MartStore(spark, str(tmp_path)), LedgerLog(spark, f"{tmp_path}/ledger")

    def load(day, lines, **how):
        rows = spark.createDataFrame(lines, schemas.ORDER)
        date = dt.date(2022, 6, day)
        return orders.load_order_day(store, ledger, day, rows, *dims, date, dt.datetime(2022, 6, day), **how)

    load(1, [line(5, 1.0), line(6, 1.0), line(150, 2.0), line(950, 3.0), line(951, 1.0, buyer=404)])
    table = orders.fact_table(store)
    first = files_of(table, "2022-06-01")
    with pytest.raises(orders.StopAfter):
        load(2, [line(150, 4.0, "Shipped"), line(151, 1.0), line(300, 1.0)], stop_after="AFTER_TARGET_UPDATE")
    done = load(2, [line(150, 4.0, "Shipped"), line(151, 1.0), line(300, 1.0)])
    fact = {row["order_num"]: row for row in done.fact.collect()}
    assert {num: (row["order_key"], row["total_amount"], row["rcd_insert_dt"].day, row["rcd_update_dt"].day) for num, row in fact.items()} == {
        5: (1, 2.5, 1, 1), 6: (2, 2.5, 1, 1), 150: (3, 10.0, 1, 2), 950: (4, 7.5, 1, 1), 151: (5, 2.5, 2, 2), 300: (6, 2.5, 2, 2)}
    second = files_of(table, "2022-06-02")
    assert {f: second[f] for f in first if f.endswith(("part=0", "part=9"))} == {f: names for f, names in first.items() if not f.endswith("part=1")}
    again = load(3, [line(150, 4.0, "Shipped")])
    assert again.counts["unchanged"] == 1 and again.counts["update"] == again.counts["insert"] == 0
    assert table.read("2022-06-01").filter("order_num = 150").first()["qty"] == 2.0


def test_an_empty_table_and_negative_keys(spark, tmp_path):
    schema = schemas.StructType([schemas.StructField(c, schemas.LongType()) for c in ("id", "row_key")])
    table = PartedTable(spark, str(tmp_path / "table"), schema, "id", "row_key", 10)
    assert table.states() == [] and table.read(None).count() == table.top_key(None) == 0
    table.change(None, "a", table.read(None))
    table.change("a", "b", spark.createDataFrame([(-1, 5), (1, 2), (11, 3)], schema))
    assert {part for part, *_ in table.entries("b")} == {-1, 0, 1} and table.top_key("b") == 5
    table.change("b", "c", spark.createDataFrame([(2, 9)], schema), {0})
    assert sorted(map(tuple, table.read("c").collect())) == [(-1, 5), (2, 9), (11, 3)]
    assert table.read("c", {1}).agg(F.max("id")).first()[0] == 11 and table.states() == ["a", "b", "c"]
