"""Plan shape checks and the order-load restart law on the smallest tables."""

import os

import pytest

from martloom import jobs


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", [
    "report_popular_products", "report_monthly_sales_last_year", "log_rows_by_country", "parse_log_lines",
    "ledger_state", "order_price_asof", "web_sessions", "price_history_check", "monthly_sales_by_country",
])
def test_no_python_udf_or_cartesian(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans {word}"


def test_web_log_scan_prunes_columns(spark, small_dir):
    plan = jobs.parse_log_lines(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_name:string,line:string,received_at:timestamp>" in plan


def test_restart_equals_uninterrupted(spark, small_dir):
    uninterrupted = jobs.load_order_fact(spark, small_dir).collect()
    for step in ("AFTER_STG_LOAD", "AFTER_TARGET_UPDATE"):
        resumed = jobs.restart_order_load(spark, small_dir, stop_after=step).collect()
        assert sorted(resumed) == sorted(uninterrupted)


def test_refresh_counts_match_loads(spark, small_dir):
    counts = {r["table_name"]: r["row_count"] for r in jobs.refresh_mart(spark, small_dir).collect()}
    assert counts["order_fact"] == jobs.load_order_fact(spark, small_dir).count()
    assert counts["company_dim"] == jobs.load_company_dim(spark, small_dir).count()
    assert counts["calendar"] == 3650
