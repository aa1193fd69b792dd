"""Withdrawn extracts, erased customers, reconciled sales, recommendations and forecasts on made-up rows."""

import datetime as dt
import math
import random
from decimal import Decimal
from itertools import combinations

import pytest

from martloom import schemas
from martloom.plans import forecasts, orders
from martloom.plans.dimensions import day_run_ts
from martloom.plans.erasure import erase_deleted
from martloom.plans.reconciliation import reconcile
from martloom.plans.withdrawals import withdraw_day
from martloom.sources.ledger_log import LedgerLog
from martloom.sources.store import MartStore

DAYS = [dt.date(2022, 6, day) for day in (1, 2, 3)]


def line(num, qty=1.0, seller=1, status="Delivered", buyer=1, kind="COMPANY_PO", ordered_by=None, total=0.0, date=DAYS[0]):
    return (num, num, kind, buyer, seller, 1, ordered_by, qty, 2.0, total, date, "street", "phone", status, None, date)


def load_days(spark, root, days):
    """The store and the resolved lines of each day after loading them in order."""
    store, ledger = MartStore(spark, str(root)), LedgerLog(spark, f"{root}/ledger")
    company = spark.createDataFrame([(10, 1)], "cu_key long, cu_id long")
    customer = spark.createDataFrame([(70, 7), (80, 8)], "do_key long, do_id long")
    product = spark.createDataFrame([(100, 1)], "prod_key long, prod_id long")
    return store, {day: orders.load_order_day(store, ledger, n, spark.createDataFrame(lines, schemas.ORDER), company, customer, product,
                                              day, day_run_ts(day)).resolved for n, (day, lines) in enumerate(days.items())}


@pytest.mark.parametrize("day", DAYS)
def test_a_withdrawn_day_leaves_the_fact_of_the_other_days(spark, tmp_path, monkeypatch, day):
    monkeypatch.setattr(orders, "PART_ORDERS", 10)
    days = {
        DAYS[0]: [line(1), line(2), line(3), line(41), line(51, seller=9)],
        # Line 2 changes and later changes back, 3 stays changed, 4 is new, 51 finds its seller only now.
        DAYS[1]: [line(2, 5.0), line(3, 5.0), line(4), line(51), line(None)],
        DAYS[2]: [line(2), line(3, 5.0), line(61), line(1, 7.0)]}
    store, resolved = load_days(spark, tmp_path / "all", days)
    other, _ = load_days(spark, tmp_path / "others", {d: lines for d, lines in days.items() if d != day})
    columns = [c for c in orders.FACT_COLUMNS if c != "order_key"]
    rows = lambda fact: sorted(map(tuple, fact.select(columns).collect()))
    last = DAYS[-1].isoformat()
    fact = orders.fact_table(store)
    keys = {r["order_num"]: r["order_key"] for r in fact.read(last).collect()}
    for _ in range(2):
        found = withdraw_day(store, last, resolved, day)
        assert rows(found) == rows(orders.fact_table(other).read(max(d for d in DAYS if d != day).isoformat()))
        assert all(keys[r["order_num"]] == r["order_key"] for r in found.collect())
    kept = {entry[1] for entry in fact.entries(last)} & {entry[1] for entry in fact.entries(f"{last}.without-{day}")}
    assert {folder[-6:] for folder in kept} == {DAYS[0]: {"part=5", "part=6"}, DAYS[1]: {"part=4", "part=6"}, DAYS[2]: {"part=4", "part=5"}}[day]
    without = {d: lines for d, lines in resolved.items() if d != day}
    assert rows(withdraw_day(store, f"{last}.without-{day}", without, day)) == rows(found)


def test_personal_data_of_deleted_customers(spark, tmp_path):
    sales = lambda num, buyer, ordered_by=None: line(num, buyer=buyer, kind="COMPANY_SALES", ordered_by=ordered_by)
    store, _ = load_days(spark, tmp_path, {DAYS[0]: [sales(1, 7, 7), sales(2, 8, 7), sales(3, 8), line(4, ordered_by=8), line(5)]})
    person = lambda do_id, login: (do_id, "Ann", "Ann#Lee", "Lee", DAYS[0], login, "NP", "x")
    extract = spark.createDataFrame(
        [(*person(7, "old"), DAYS[0]), (*person(7, "seven"), DAYS[1]), (*person(7, "shared"), DAYS[1]), (*person(8, "eight"), DAYS[2]),
         (*person(9, None), DAYS[0])], schemas.CUSTOMER.simpleString()[7:-1] + ",extract_date:date")
    customer = spark.createDataFrame([person(7, "seven"), person(8, "eight"), person(9, None)], schemas.CUSTOMER)
    company = spark.createDataFrame([("shared",), (None,)], "login_name string")
    log = spark.createDataFrame([("1.1.1.1", user, str(n)) for n, user in enumerate(["old", "old", "seven", "shared", "eight", None, "OLD"])],
                                "ip string, username string, agent string")
    state = DAYS[0].isoformat()
    found = erase_deleted(store, state, extract, company, customer, log)
    assert {tuple(r) for r in found.collect()} == {(7, 2, 3), (9, 0, 0)}
    people = {r["do_id"]: tuple(r) for r in store.read("target", "customer_dim", f"{state}.erased").select(customer.columns).collect()}
    assert people == {7: (7, *[None] * 5, "NP", "x"), 8: person(8, "eight"), 9: (9, *[None] * 5, "NP", "x")}
    fact = orders.fact_table(store)
    assert {r["order_num"]: r["shipping_address"] for r in fact.read(f"{state}.erased").collect()} == {
        1: None, 2: None, 3: "street", 4: "street", 5: "street"}
    hidden = store.read("target", "web_log_fact", f"{state}.erased").filter("ip is null and username is null")
    assert sorted(r["agent"] for r in hidden.collect()) == ["0", "1", "2"]


def test_sales_reconcile_to_the_cent(spark):
    june, may = dt.date(2022, 6, 5), dt.date(2022, 5, 5)
    rows = [(*line(1, total=10.004, date=june), DAYS[0]), (*line(1, total=10.005, date=june), DAYS[1]), (*line(2, total=5.0, date=june), DAYS[0]),
            (*line(3, total=4.0, date=may), DAYS[0]), (*line(3, total=3.0, date=may), DAYS[0]), (*line(4, total=None, date=None), DAYS[0]),
            (*line(None, total=99.0), DAYS[0]), (*line(5, status="Pending", total=8.0, date=june), DAYS[1])]
    extract = spark.createDataFrame(rows, schemas.ORDER.simpleString()[7:-1] + ",extract_date:date")
    fact = spark.createDataFrame([(1, june, "Delivered", 12.0), (3, may, "Shipped", 3.0), (5, june, "Delivered", 8.0)],
                                 "order_num long, order_date date, delivery_status string, total_amount double")
    money = lambda *amounts: tuple(map(Decimal, amounts))
    assert {r[0]: tuple(r)[1:] for r in reconcile(extract, fact).collect()} == {
        "202206": (Decimal("15.01"), 1, *money("5.00", "9.99", "20.00")), "202205": (Decimal("3.00"), 0, *money("0.00", "-3.00", "0.00")),
        None: (Decimal("0.00"), 1, *money("0.00", "0.00", "0.00"))}


def test_forecasts_beat_the_month_before(spark):
    rng, rows, actual = random.Random(1), [], {}
    for product in range(20):
        for month in range(37):
            qty = (5 + product) * (1 + 0.6 * math.sin(month * math.pi / 6)) * rng.uniform(0.8, 1.2)
            if month == 36:
                actual[product] = qty
            else:
                rows.append((product, dt.date(2019 + month // 12, month % 12 + 1, 15), qty))
    rows += [(99, dt.date(2019, 1, 1), None), (None, dt.date(2019, 1, 1), 1.0), (3, None, 1.0)]
    fact, month = spark.createDataFrame(rows, "prod_id long, order_date date, qty double"), dt.date(2022, 1, 1)
    found = {r["prod_id"]: r for r in forecasts.forecast_demand(forecasts.monthly_quantities(fact, month), month).collect()}
    assert set(found) == {*range(20), 99} and found[99]["forecast"] == 0 and found[99]["months_known"] == 36
    error = lambda column: sum(abs(found[p][column] - qty) for p, qty in actual.items())
    assert error("forecast") < 0.7 * error("last_month")
    assert forecasts.forecast_demand(forecasts.monthly_quantities(fact.filter("false"), month), month).count() == 0
