"""Edge cases of each operator on tiny frames built in the test."""

import datetime as dt

from pyspark.sql import functions as F

from martloom import schemas
from martloom.functions.logline import split_fields, used_device
from martloom.operators.keys import assign_keys
from martloom.operators.scd import OPEN_END, scd2_merge
from martloom.plans import dimensions as dims
from martloom.plans import weblog
from martloom.plans.ledger import last_status, resume_points
from martloom.plans.orders import resolve_orders
from martloom.plans.prices import check_history
from martloom.session import new_run_dir
from martloom.sources import pipe_csv
from martloom.sources.store import MartStore

D1, D2, D3 = dt.date(2022, 6, 28), dt.date(2022, 6, 29), dt.date(2022, 6, 30)


def ts(d):
    return dt.datetime(d.year, d.month, d.day)


# ---------------------------------------------------------------- log lines

def test_split_fields(spark):
    lines = ["a b", "", "a  b", 'x "GET / HTTP" "" "-"', 'q "open x']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    assert got == [["a", "b"], [""], ["a", "", "b"], ["x", "GET / HTTP", None, "-"], ["q", '"open', "x"]]


def test_screen_lines_quarantine(spark):
    # made-up log lines for the test
    good = '192.0.2.1 - cu_7 [05/Mar/2021:01:02:03 +0545] - 200 512 - "Mozilla/5.0 (X11; Linux x86_64) Gecko"'
    rows = [
        good,
        '192.0.2.1 - cu_7 [05/Mar/2021:01:02:03 +0545] 200 512',
        '192.0.2.1 - cu 7 [05/Mar/2021:01:02:03 +0545] - 200 512 - "a"',
        '192.0.2.1 - cu_7 [31/Feb/2021:01:02:03 +0545] - 200 512 - "a"',
        '192.0.2.1 - cu_7 [5/Mar/2021:01:02:03 +0545] - 200 512 - "a"',
        '192.0.2.1 - cu_7 [05/Mar/2021:01:02:03 +0545] "GET /a b HTTP/1.1" - 512 - ""',
    ]
    df = spark.createDataFrame([("weblog_1.log", r, dt.datetime(2021, 3, 5)) for r in rows], schemas.ACCESS_LOG)
    out = weblog.screen_lines(df).orderBy("line").collect()
    reasons = {r["line"]: r["reason"] for r in out}
    assert reasons[good] is None
    assert reasons[rows[1]] == "field_count"
    assert reasons[rows[2]] == "field_count"
    assert reasons[rows[3]] == "bad_time"
    assert reasons[rows[4]] == "bad_time"
    assert reasons[rows[5]] is None
    first = [r for r in out if r["line"] == good][0]
    assert first["time"].replace(tzinfo=None) == dt.datetime(2021, 3, 4, 19, 17, 3)
    assert first["tz_offset"] == "+0545"
    last = [r for r in out if r["line"] == rows[5]][0]
    assert last["agent"] is None and last["request"] == "GET /a b HTTP/1.1" and last["status"] == "-"


def test_used_device(spark):
    df = spark.createDataFrame([(None,), ("curl/8",), ("M (a (b) c)",), ("x (X11; Linux x64 )",)], "agent string")
    got = [r[0] for r in df.select(used_device(F.col("agent"))).collect()]
    assert got == ["Unknown", "", "a ", "X11; Linux x64 "]


def test_first_delivery_only(spark):
    t0, t1 = dt.datetime(2022, 5, 1, 8, 0, 0, 100), dt.datetime(2022, 5, 2, 8, 0, 0, 5)
    rows = [("weblog_a.log", "l1", t0), ("weblog_a.log", "l1", t0.replace(microsecond=900)),
            ("weblog_a.log", "l1", t1), ("weblog_a.log.partial", "p", t0), ("access_b.txt", "x", t0)]
    df = spark.createDataFrame(rows, schemas.ACCESS_LOG)
    got = weblog.considered_lines(df).collect()
    assert len(got) == 2 and {r["file_name"] for r in got} == {"weblog_a.log"}
    inv = weblog.collect_files(df).collect()
    assert [(r["file_name"], r["deliveries"], r["line_count"]) for r in inv] == [("weblog_a.log", 2, 2)]


# ---------------------------------------------------------------- keys

def test_assign_keys_equals_row_number(spark):
    from pyspark.sql import Window

    df = spark.range(0, 5000, 7).select((F.col("id") * 37 % 10007).alias("k")).repartition(5)
    got = assign_keys(df, ["k"], "key", 100, partitions=6)
    expected = df.withColumn("key", F.row_number().over(Window.orderBy("k")) + 100)
    assert sorted(got.collect()) == sorted(expected.collect())


# ---------------------------------------------------------------- type 1

def _company(rows):
    return [(r[0], r[1], "Y", f"co_{r[0]}", r[2], "EAST") for r in rows]


def test_dimension_reload_changes_nothing(spark):
    store = MartStore(spark, new_run_dir(spark, "t"))
    stage = spark.createDataFrame(_company([(1, "A", "X"), (2, "B", None)]), schemas.COMPANY)
    day1 = dims.merge_day(store, dims.COMPANY, stage, store.empty(schemas.COMPANY_DIM), D1, ts(D1))
    store2 = MartStore(spark, new_run_dir(spark, "t"))
    again = dims.merge_day(store2, dims.COMPANY, stage, day1.snapshot, D1, ts(D2))
    assert sorted(again.snapshot.collect()) == sorted(day1.snapshot.collect())
    assert again.counts["unchanged"] == 2 and again.counts["update"] == 0


def test_dimension_null_safe_change_dedupe_and_keys(spark):
    store = MartStore(spark, new_run_dir(spark, "t"))
    day1 = dims.merge_day(store, dims.COMPANY, spark.createDataFrame(
        _company([(5, "A", None), (3, "B", "X")]), schemas.COMPANY), store.empty(schemas.COMPANY_DIM), D1, ts(D1))
    rows2 = _company([(5, "A", "?"), (3, "B", "X"), (9, "C", "Y"), (9, "B", "Y"), (None, "Z", "Z"), (3, "B", "X")])
    day2 = dims.merge_day(store, dims.COMPANY, spark.createDataFrame(rows2, schemas.COMPANY), day1.snapshot, D2, ts(D2))
    snap = {r["cu_id"]: r for r in day2.snapshot.collect()}
    assert [snap[i]["cu_key"] for i in (3, 5, 9)] == [1, 2, 3]
    assert snap[5]["country"] == "?" and snap[5]["rcd_update_dt"] == ts(D2) and snap[5]["rcd_insert_dt"] == ts(D1)
    assert snap[3]["rcd_update_dt"] == ts(D1)
    assert snap[9]["name"] == "B"
    rej = sorted(((r["cu_id"], r["reject_reason"]) for r in day2.rejects.collect()), key=repr)
    assert rej == sorted([(None, "null_key"), (9, "duplicate_key")], key=repr)


# ---------------------------------------------------------------- type 2

def _history_after(spark, prices_by_day):
    cols = [f.name for f in schemas.PRICE_HISTORY.fields]
    history = spark.createDataFrame([], schemas.PRICE_HISTORY)
    for day, price in prices_by_day:
        src = spark.createDataFrame([(10, 1, 20, 2, price, "Y")], schemas.RESOLVED_PRICE)
        history = scd2_merge(history, src, ["cu_id", "prod_id"], ["unit_price", "supplier_flag"], day, ts(day), cols)
        history = spark.createDataFrame(history.drop("_action").collect(), schemas.PRICE_HISTORY)
    return sorted(history.collect(), key=lambda r: r["from_date"])


def test_price_versions_half_open(spark):
    h = _history_after(spark, [(D1, 10.0), (D2, 12.0)])
    assert [(r["from_date"], r["to_date"], r["unit_price"]) for r in h] == [(D1, D2, 10.0), (D2, OPEN_END, 12.0)]


def test_price_change_on_opening_day_waits(spark):
    h = _history_after(spark, [(D1, 10.0), (D1, 11.0)])
    assert [(r["from_date"], r["to_date"], r["unit_price"]) for r in h] == [(D1, OPEN_END, 10.0)]


def test_price_back_and_forth_three_versions(spark):
    h = _history_after(spark, [(D1, 10.0), (D2, 12.0), (D3, 10.0)])
    assert [r["unit_price"] for r in h] == [10.0, 12.0, 10.0]
    check = check_history(spark.createDataFrame(h, schemas.PRICE_HISTORY)).collect()[0]
    assert (check["versions"], check["open_versions"], check["overlaps"], check["gaps"], check["price_changes"]) == (3, 1, 0, 0, 2)


def test_history_check_counts_overlapping_pairs(spark):
    rows = [(1, 1, D1, OPEN_END, 1, 1, 1, 1.0, "Y", None, None), (2, 1, D2, OPEN_END, 1, 1, 1, 2.0, "Y", None, None),
            (3, 1, D3, OPEN_END, 1, 1, 1, 3.0, "Y", None, None)]
    check = check_history(spark.createDataFrame(rows, schemas.PRICE_HISTORY)).collect()[0]
    assert check["overlaps"] == 3 and check["open_versions"] == 3


# ---------------------------------------------------------------- orders

def test_order_buyer_polymorphism_and_rejects(spark):
    company = spark.createDataFrame([(11, 5), (12, 7)], "cu_key bigint, cu_id bigint")
    customer = spark.createDataFrame([(21, 5)], "do_key bigint, do_id bigint")
    product = spark.createDataFrame([(31, 100)], "prod_key bigint, prod_id bigint")
    base = dict(parent_order_num=1, seller=7, prod_id=100, ordered_by=1, unit_price=2.0, total_amount=99.0,
                order_date=D1, shipping_address="a", delivery_contact="c", delivery_status="Delivered",
                delivered_date=D1, last_update_dt=D1)
    lines = [
        dict(order_num=1, order_type="COMPANY_PO", buyer=5, qty=3.0),
        dict(order_num=2, order_type="COMPANY_SALES", buyer=5, qty=None),
        dict(order_num=3, order_type="company_po", buyer=5, qty=1.0),
        dict(order_num=4, order_type=None, buyer=5, qty=1.0),
        dict(order_num=5, order_type="COMPANY_PO", buyer=5, qty=1.0, prod_id=999),
    ]
    cols = [f.name for f in schemas.ORDER.fields]
    data = [tuple({**base, **ln}[c] for c in cols) for ln in lines]
    out = {r["order_num"]: r for r in resolve_orders(spark.createDataFrame(data, schemas.ORDER), company, customer,
                                                     product).collect()}
    assert out[1]["buyer_key"] == 11 and out[1]["total_amount"] == 6.0 and out[1]["reject_reason"] is None
    assert out[2]["buyer_key"] == 21 and out[2]["total_amount"] is None and out[2]["reject_reason"] is None
    assert out[3]["reject_reason"] == "no_buyer" and out[4]["reject_reason"] == "no_buyer"
    assert out[5]["reject_reason"] == "no_product"


# ---------------------------------------------------------------- files

def test_pipe_csv_round_trip(spark):
    # made-up awkward values for the round trip
    rows = [(1, "Hale|Sons", " pad ", "a\nb", "", "O'Neil\r\nRoad"), (2, "NULL", "'", "''", "Ása Nguyễn", None),
            (None, "back\\slash", '"q"', "-", " ", "x")]
    df = spark.createDataFrame(rows, schemas.COMPANY)
    back = pipe_csv.extract_full(df, new_run_dir(spark, "csv"), schemas.COMPANY).collect()
    expected = [tuple(None if v == "NULL" else v for v in r) for r in rows]
    assert sorted(map(tuple, back), key=repr) == sorted(expected, key=repr)


def test_delta_window(spark):
    as_of = dt.date(2022, 6, 28)
    days = [as_of - dt.timedelta(days=2), as_of - dt.timedelta(days=1), as_of + dt.timedelta(days=1), None]
    data = [tuple([i] + [None] * 14 + [d]) for i, d in enumerate(days)]
    df = spark.createDataFrame(data, schemas.ORDER)
    out = pipe_csv.extract_delta(df, new_run_dir(spark, "delta"), schemas.ORDER, "last_update_dt", as_of)
    assert sorted(r["order_num"] for r in out.collect()) == [1, 2]


# ---------------------------------------------------------------- ledger

def test_status_codes(spark):
    registry = spark.createDataFrame([(j, f"job{j}", "1", "F", "LOAD") for j in range(1, 6)], schemas.JOB_REGISTRY)
    t = dt.datetime(2022, 1, 1)
    rows = [(3, j, f"job{j}", t.date(), t, None, s, None, "AFTER_TMP_LOAD", None, "LOAD")
            for j, s in [(2, "ERROR"), (3, "RESTART"), (4, "STARTED"), (5, "COMPLETE")]]
    ledger = spark.createDataFrame(rows, schemas.RUN_LEDGER)
    codes = {r["job_id"]: (r["status_code"], r["bookmark"]) for r in last_status(ledger, registry).collect()}
    assert codes == {1: (0, "NULL"), 2: (0, "AFTER_TMP_LOAD"), 3: (1, "AFTER_TMP_LOAD"), 4: (2, "AFTER_TMP_LOAD"),
                     5: (-1, "AFTER_TMP_LOAD")}
    points = {r["job_id"]: (r["action"], r["steps_left"]) for r in resume_points(ledger, registry).collect()}
    assert points == {1: ("start", 5), 2: ("start", 5), 3: ("resume", 3), 4: ("blocked", 0), 5: ("done", 0)}
    empty = spark.createDataFrame([], schemas.RUN_LEDGER)
    assert {r["status_code"] for r in last_status(empty, registry).collect()} == {0}
