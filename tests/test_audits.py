"""What audits and price comparisons tell about two small extract days, worked out by hand."""

import datetime as dt

import pytest

from martloom import jobs, schemas
from martloom.session import new_run_dir

ONE, TWO = dt.date(2022, 6, 28), dt.date(2022, 6, 29)


@pytest.fixture(scope="module")
def source(spark):
    """Made-up extracts: a company changes, one goes and one comes; a price rises; a line moves on."""
    folder = new_run_dir(spark, "audited")
    company = lambda cu_id, name: (cu_id, name, "Y", f"login{cu_id}", "NP", "x")
    customer = (7, "Ann", "Ann#Lee", "Lee", ONE, "ann", "NP", "x")
    line = lambda num, seller, status, date: (num, num, "COMPANY_PO", 1, seller, 1, 7, 2.0, 3.0, 6.0, date, None, None, status, None, date)
    first, last = line(11, 1, "Shipped", ONE), line(11, 1, "Delivered", ONE)
    tables = {
        "company": (schemas.COMPANY, [(*company(1, "A"), ONE), (*company(2, "B"), ONE), (*company(None, "C"), ONE),
                                      (*company(1, "AA"), TWO), (*company(3, "D"), TWO)], ""),
        "customer": (schemas.CUSTOMER, [(*customer, ONE), (*customer, TWO)], ""),
        "product": (schemas.PRODUCT, [(1, "p", "d", "c", ONE), (1, "p", "d", "c", TWO)], ""),
        "price": (schemas.PRICE, [(1, 1, 1, 2.0, "Y", ONE), (2, 9, 1, 5.0, "Y", ONE), (1, 1, 1, 3.0, "Y", TWO)], ""),
        "order": (schemas.ORDER, [(*first, ONE, "F"), (*first, ONE, "F"), (*line(12, 9, "Shipped", ONE), ONE, "F"),
                                  (*last, TWO, "D"), (*line(13, 1, "Delivered", TWO), TWO, "D")], ",extract_kind:string")}
    for name, (schema, rows, more) in tables.items():
        kind = f"{schema.simpleString()[7:-1]},extract_date:date{more}"
        spark.createDataFrame(rows, kind).write.parquet(f"{folder}/{name}_extract.parquet")
    good = '1.1.1.1 - ann [26/Jun/2022:08:00:00 +0000] "GET /" 200 5 "-" "x (Mac) y"'
    arrived = dt.datetime(2022, 6, 28, 8), dt.datetime(2022, 6, 29, 8)
    log = [("weblog_1.log", text, at) for at in arrived for text in (good, "cut short")]
    log += [("weblog_2.log", good, arrived[0]), ("weblog_2.log", "other", arrived[1]), ("weblog_3.log", good, arrived[1])]
    spark.createDataFrame(log, schemas.ACCESS_LOG).write.parquet(f"{folder}/access_log.parquet")
    return folder


def rows(frame):
    return {tuple(row) for row in frame.collect()}


def test_loads_are_counted_by_day(spark, source):
    assert {r for r in rows(jobs.load_audit_by_day(spark, source)) if r[0] == "company"} == {
        ("company", ONE, 2, 0, 0, 0, 1), ("company", TWO, 1, 1, 0, 1, 0)}
    assert {r for r in rows(jobs.load_audit_by_day(spark, source)) if r[0] == "customer"} == {
        ("customer", ONE, 1, 0, 0, 0, 0), ("customer", TWO, 0, 0, 1, 0, 0)}
    assert rows(jobs.price_load_audit(spark, source)) == {(ONE, 1, 1, 0, 1, 1), (TWO, 1, 0, 1, 1, 1)}
    assert rows(jobs.order_load_audit(spark, source)) == {(ONE, "F", 3, 1, 1, 1, 0, 0), (TWO, "D", 2, 0, 0, 1, 1, 0)}


def test_rejects_are_counted_by_reason(spark, source):
    found = rows(jobs.reject_summary(spark, source))
    assert {(load, day, n) for load, day, _, n in found} == {
        ("company", ONE, 1), ("price", ONE, 1), ("order", ONE, 1), ("web_log", ONE, 1)}
    assert ("order", ONE, "no_seller", 1) in found


def test_lines_are_compared_with_the_price_of_their_day(spark, source):
    assert rows(jobs.order_price_asof(spark, source)) == {(11, 2.0, ONE, 0.5), (13, 3.0, TWO, 0.0)}


def test_late_and_repeated_log_files(spark, source):
    assert rows(jobs.late_log_lines(spark, source)) == {(ONE, 2, 2, 48.0), (TWO, 1, 1, 72.0)}
    repeated = {r["file_name"]: r["identical"] for r in jobs.redelivered_log_files(spark, source).collect()}
    assert repeated == {"weblog_1.log": True, "weblog_2.log": False}


def test_views_hold_the_rows_of_their_reports(spark, source):
    counts = {r["view_name"]: r["row_count"] for r in jobs.register_report_views(spark, source).collect()}
    for view, report in {"dwh_v_devices_usage_f": jobs.report_top_devices, "dwh_v_popular_product_f": jobs.report_popular_products,
                         "dwh_v_monthly_sales_ly_f": jobs.report_monthly_sales_last_year}.items():
        expected = rows(report(spark, source))
        assert rows(spark.table(view)) == expected and counts[view] == len(expected)
    assert rows(spark.table("dwh_v_devices_usage_f")) == {("Mac", 3)}
