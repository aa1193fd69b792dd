"""Buyers, products and visits on small hand-computed inputs."""

import datetime as dt
from decimal import Decimal

from martloom import jobs
from martloom.plans import reports
from martloom.plans.mart import input_state
from martloom.session import new_run_dir

ORDER = "order_type string, buyer long, prod_id long, order_date date, delivery_status string, total_amount double"


def day(month, number):
    return dt.date(2021, month, number)


def test_devices_are_ranked_without_gaps(spark):
    agents = ["x (Mac) y"] * 3 + ["x (Win) y"] * 3 + [None, "plain"]
    got = reports.device_usage_all(spark.createDataFrame([(a,) for a in agents], "agent string")).collect()
    assert [(r["login_count"], r["share"]) for r in sorted(got, key=lambda r: r["position"])] == [
        (3, 0.375), (3, 0.375), (1, 0.125), (1, 0.125)]
    assert sorted(r["position"] for r in got) == [1, 2, 3, 4]


def test_a_later_batch_sees_the_one_before_in_the_same_ledger(spark, data_dir):
    folder = new_run_dir(spark, "ledger")
    first = jobs.open_batch(spark, data_dir, ledger_dir=folder).first()
    second = jobs.open_batch(spark, data_dir, ledger_dir=folder).first()
    assert second["latest_batch_id"] == first["new_batch_id"] and second["latest_open"]
    assert jobs.close_batch(spark, data_dir, ledger_dir=folder).first()["batch_id"] == second["new_batch_id"]


def test_changed_inputs_are_noticed(spark):
    src = new_run_dir(spark, "inputs")
    tables = ["company_extract", "customer_extract", "product_extract", "price_extract", "order_extract", "access_log"]
    for table in tables:
        spark.range(3).write.parquet(f"{src}/{table}.parquet")
    before = input_state(spark, src)
    assert input_state(spark, src) == before
    spark.range(1).write.mode("append").parquet(f"{src}/order_extract.parquet")
    assert input_state(spark, src) != before
