"""Retried order lines, monthly totals, product pairs and customer segments, worked out by hand."""

import datetime as dt
import math
from decimal import Decimal

from martloom import schemas
from martloom.plans import orders, segments
from martloom.plans.retries import retry_rejected
from martloom.plans.totals import restatements
from martloom.sources.ledger_log import LedgerLog
from martloom.sources.store import MartStore

FACT = "order_type string, buyer long, parent_order_num long, prod_id long, order_date date, delivery_status string, total_amount double"


def line(num, seller=1, product=1, qty=1.0, month=6, status="Delivered"):
    day = dt.date(2022, month, 1)
    return (num, num, "COMPANY_PO", 1, seller, product, None, qty, 2.0, 0.0, day, None, None, status, None, day)


def test_retries_and_totals_follow_the_loads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(orders, "PART_ORDERS", 10)
    store, ledger = MartStore(spark, str(tmp_path)), LedgerLog(spark, f"{tmp_path}/ledger")
    company = lambda *ids: spark.createDataFrame([(10 * i, i) for i in ids], "cu_key long, cu_id long")
    customer = spark.createDataFrame([], "do_key long, do_id long")
    product = lambda *ids: spark.createDataFrame([(100 * i, i) for i in ids], "prod_key long, prod_id long")

    def load(day, lines, companies, products):
        date = dt.date(2022, 6, day)
        return date, orders.load_order_day(store, ledger, day, spark.createDataFrame(lines, schemas.ORDER), companies, customer, products,
                                           date, dt.datetime(2022, 6, day)).rejects

    rejects = dict([
        load(1, [line(1), line(2, month=5), line(31, seller=2), line(32, product=7, qty=3.0), line(33, seller=9), line(34, seller=9)],
             company(1), product(1)),
        load(2, [line(1, qty=5.0), line(2, month=5, status="Cancelled"), line(34), line(32, product=7, qty=4.0), line(32, product=7, qty=4.5)],
             company(1, 2), product(1))])

    totals = [tuple(r) for pair in ((None, "2022-06-01"), ("2022-06-01", "2022-06-02"))
              for r in restatements(store, *pair).orderBy("month_ky").collect()]
    assert totals == [
        (dt.date(2022, 6, 1), "202205", 1, Decimal("2.00"), Decimal("2.00")), (dt.date(2022, 6, 1), "202206", 1, Decimal("2.00"), Decimal("2.00")),
        (dt.date(2022, 6, 2), "202205", 0, Decimal("0.00"), Decimal("-2.00")), (dt.date(2022, 6, 2), "202206", 2, Decimal("12.00"), Decimal("10.00"))]

    for _ in range(2):
        found = retry_rejected(store, "2022-06-02", rejects, company(1, 2), customer, product(1, 7), dt.datetime(2022, 6, 2))
        assert {r["order_num"]: tuple(r)[1:] for r in found.collect()} == {
            31: (dt.date(2022, 6, 1), True, 4, 10, 20, 100, 2.0, None), 32: (dt.date(2022, 6, 2), True, 5, 10, 10, 700, 8.0, None),
            33: (dt.date(2022, 6, 1), False, None, 10, None, 100, 2.0, "no_seller")}
        fact = orders.fact_table(store).read("2022-06-02.retried")
        assert sorted((r["order_num"], r["order_key"]) for r in fact.collect()) == [(1, 1), (2, 2), (31, 4), (32, 5), (34, 3)]
        assert store.read("rej", "rej_orders_waiting", "2022-06-02.retried").count() == 1


def test_segments_are_stable_and_numbered_by_amount(spark):
    day = dt.date(2022, 6, 1)
    rows = [("COMPANY_SALES", b, b * 100 + n, 1, day - dt.timedelta(days=b // 10), "Delivered", 10.0 ** (1 + b // 10))
            for b in range(30) for n in range(1 + b // 10)]
    rows += [("COMPANY_PO", 99, 1, 1, day, "Delivered", 5.0), ("COMPANY_SALES", 98, 1, 1, None, "Delivered", 5.0)]
    fact = spark.createDataFrame(rows, FACT)
    found = segments.customer_segments(fact, day, 3).collect()
    assert {r["buyer"]: r["segment"] for r in found} == {b: 3 - b // 10 for b in range(30)}
    assert {r["buyer"]: (r["recency_days"], r["purchases"], r["amount"]) for r in found}[29] == (2, 3, Decimal("3000.00"))
    few = segments.customer_segments(fact.filter("buyer in (1, 4, 29)"), day, 5).collect()
    assert sorted((r["buyer"], r["segment"]) for r in few) == [(1, 2), (4, 2), (29, 1)]
    assert segments.customer_segments(fact.filter("false"), day, 5).count() == 0


def test_nearly_all_customers_are_nearest_to_their_own_segment(spark, data_dir):
    from martloom import jobs

    rows = jobs.customer_segments(spark, data_dir.replace("sf0.01", "sf0.001")).toPandas()
    points = rows[["recency_days", "purchases", "amount"]].astype(float).clip(lower=0).map(math.log1p)
    points = (points - points.mean()) / points.std(ddof=0).replace(0, 1)
    means = points.groupby(rows["segment"]).mean()
    nearest = points.apply(lambda p: ((means - p) ** 2).sum(axis=1).idxmin(), axis=1)
    assert len(means) == 5 and (nearest == rows["segment"]).mean() >= 0.99
