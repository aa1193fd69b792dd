"""Each report over a few made-up rows, with the answer worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from martloom.plans import reports
from martloom.plans.calendar import build_calendar

FACT = ("order_num string, order_type string, buyer long, seller long, prod_id long, qty long, total_amount double, "
        "order_date date, delivery_status string")


def rows(frame, *columns):
    return [tuple(r) for r in frame.select(*columns or frame.columns).collect()]


@pytest.fixture(scope="module")
def company(spark):
    return spark.createDataFrame([(1, "ann", "Chile"), (2, "bob", "Peru"), (3, "cat", None)],
                                 "cu_id long, login_name string, country string")


@pytest.fixture(scope="module")
def customer(spark):
    # Company 2 and customer 2 share an id but not a country, and ann is a login of both kinds.
    return spark.createDataFrame([(2, "dan", "Chile"), (4, "ann", "Peru"), (5, "eve", None)],
                                 "do_id long, login_name string, country string")


@pytest.fixture(scope="module")
def product(spark):
    return spark.createDataFrame([(10, "lamp"), (11, "desk")], "prod_id long, description string")


@pytest.fixture(scope="module")
def fact(spark):
    day = dt.date
    return spark.createDataFrame([
        ("a", "COMPANY_PO", 2, 1, 10, 2, 1_000_000.0, day(2021, 3, 1), "Delivered"),       # Peru, by the buying company
        ("b", "COMPANY_SALES", 2, 2, 10, 3, 2_005_000.0, day(2021, 3, 31), "Delivered"),   # Chile, by the customer
        ("c", "COMPANY_SALES", 5, 1, 11, 1, 4_000_000.0, day(2021, 12, 31), "Delivered"),  # Chile, by the seller
        ("d", "COMPANY_SALES", 2, 2, 99, 1, 500_000.0, day(2020, 12, 31), "Delivered"),    # Chile, unknown product
        ("e", "COMPANY_PO", 3, 3, 11, 1, None, day(2021, 5, 5), "Delivered"),              # no country, no amount
        ("f", "COMPANY_PO", 1, 2, 10, 7, 9_000_000.0, day(2021, 3, 2), "delivered"),       # another status
        ("g", "COMPANY_PO", 2, 1, 11, 1, 7_000_000.0, day(2018, 3, 2), "Delivered"),       # before the calendar, Peru
    ], FACT)


def test_top_devices_order_ties_by_text_and_keep_the_limit(spark):
    agents = ["X (b; 1) y", "X (b; 1) z", "X (a) y", "X (a)", "none", None, "X (c )"]
    log = spark.createDataFrame([(a,) for a in agents], "agent string")
    assert rows(reports.report_top_devices(log, 4)) == [("a", 2), ("b; 1", 2), ("", 1), ("Unknown", 1)]
    assert rows(reports.report_top_devices(log.limit(0))) == []


def test_monthly_sales_of_the_year_before(spark, fact):
    found = reports.report_monthly_sales_last_year(fact, build_calendar(spark), dt.date(2022, 6, 30)).orderBy("month_ky")
    # March is 3.005 million, which rounds half up.
    assert rows(found, "month_end_date", "month_ky", "month", "monthly_sales_in_million") == [
        (dt.date(2021, 3, 31), "202103", "2021 March", Decimal("3.01")),
        (dt.date(2021, 5, 31), "202105", "2021 May", None),
        (dt.date(2021, 12, 31), "202112", "2021 December", Decimal("4.00"))]
    earlier = reports.report_monthly_sales_last_year(fact, build_calendar(spark), dt.date(2019, 1, 1))
    assert rows(earlier) == []


@pytest.mark.parametrize("users, top, ranking", [
    # ann counts for both her countries.
    (["ann", "ann", "bob", "Ann", "nobody", None], "Peru", [("Peru", 3, 2, 1), ("Chile", 2, 1, 2)]),
    (["ann"], "Chile", [("Chile", 1, 1, 1), ("Peru", 1, 1, 2)]),
    (["cat", "eve", "eve", "dan"], None, [(None, 3, 2, 1), ("Chile", 1, 1, 2)]),
])
def test_countries_by_log_rows(spark, company, customer, users, top, ranking):
    log = spark.createDataFrame([(u,) for u in users], "username string")
    assert rows(reports.report_top_country(log, company, customer)) == [(top,)]
    ranked = reports.country_ranking(reports.log_rows_per_country(log, company, customer)).orderBy("position")
    assert rows(ranked, "country", "log_rows", "distinct_users", "position") == ranking


def test_popular_products_of_a_country(spark, fact, company, customer, product):
    def sold(country):
        top = spark.createDataFrame([(country,)], "country string")
        return set(rows(reports.report_popular_products(fact, company, customer, product, top)))

    assert sold("Chile") == {(10, "lamp", Decimal("2.01")), (11, "desk", Decimal("4.00")), (None, None, Decimal("0.50"))}
    assert sold("Peru") == {(10, "lamp", Decimal("1.00")), (11, "desk", Decimal("7.00"))}
    assert sold(None) == set()


def test_sales_and_best_products_per_country(fact, company, customer, product):
    sales = reports.sales_by_product_country(fact, company, customer)
    assert set(rows(sales, "country", "prod_id", "lines", "qty", "sales")) == {
        ("Peru", 10, 1, 2, Decimal("1000000.00")), ("Peru", 11, 1, 1, Decimal("7000000.00")),
        ("Chile", 10, 1, 3, Decimal("2005000.00")), ("Chile", 11, 1, 1, Decimal("4000000.00")),
        ("Chile", 99, 1, 1, Decimal("500000.00")), (None, 11, 1, 1, None)}
    best = reports.top_products_per_country(fact, company, customer, product, 1)
    assert set(rows(best, "country", "position", "prod_id", "description")) == {
        ("Peru", 1, 11, "desk"), ("Chile", 1, 11, "desk"), (None, 1, 11, "desk")}


def test_calendar_days(spark):
    days = build_calendar(spark, dt.date(2020, 2, 28), 126, dt.datetime(2022, 7, 1))
    found = {r["id"]: r for r in days.collect()}
    assert sorted(found) == [dt.date(2020, 2, 28) + dt.timedelta(n) for n in range(126)]
    leap = found[dt.date(2020, 2, 29)].asDict()
    assert leap == {
        "id": dt.date(2020, 2, 29), "day_ky": "20200229", "month_ky": "202002", "month_desc": "February",
        "month_start_date": dt.date(2020, 2, 1), "month_end_date": dt.date(2020, 2, 29), "quarter_ky": "202001",
        "year_ky": 2020, "half_year_ky": "202001", "day_start_time": "2020-02-29 07:00:00",
        "day_end_time": "2020-02-29 21:00:00", "open_close_cd": 1, "row_insrt_tms": dt.datetime(2022, 7, 1),
        "row_updt_tms": dt.datetime(2022, 7, 1)}
    assert [(found[d]["quarter_ky"], found[d]["half_year_ky"]) for d in (dt.date(2020, 6, 30), dt.date(2020, 7, 1))] == [
        ("202002", "202001"), ("202003", "202002")]
