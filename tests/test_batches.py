"""Daily batches and the daily loading of web log files, on small inputs made up for the tests."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from martloom import jobs
from martloom.plans import weblog_daily
from martloom.sources.ledger_log import LedgerLog

GOOD = '1.1.1.1 - ann [01/Jun/2022:10:00:00 +0000] "GET /" 200 5 "-" "Mozilla (Linux)"'


def write(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as out:
        out.write("".join(f"{line}\n" for line in lines))


def test_log_files_are_loaded_once_and_archived(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "mart")
    first, second = dt.date(2022, 6, 1), dt.date(2022, 6, 2)
    assert weblog_daily.report_day(spark, landing, root, first) == (first, 0, 0, 0, 0, 0)
    write(landing, "weblog_1_a.log", GOOD, GOOD, "cut short", "", "with\ra return")
    write(landing, "weblog_2_a.log")
    write(landing, "weblog_3_a.log.partial", GOOD)
    write(landing, "WEBLOG_4_a.log", GOOD)
    assert weblog_daily.report_day(spark, landing, root, first) == (first, 2, 0, 2, 3, 2)
    before = {path: os.stat(path).st_mtime_ns for path in (os.path.join(d, f) for d, _, names in os.walk(f"{root}/fact") for f in names)}
    assert weblog_daily.report_day(spark, landing, root, first) == (first, 0, 0, 0, 0, 2)
    write(landing, "weblog_1_a.log", GOOD, GOOD)
    write(landing, "weblog_5_a.log", GOOD)
    assert weblog_daily.report_day(spark, landing, root, second) == (second, 1, 1, 1, 0, 3)
    assert all(os.stat(path).st_mtime_ns == time for path, time in before.items())
    assert sorted(n for n in os.listdir(landing) if not n.startswith(".")) == ["WEBLOG_4_a.log", "weblog_3_a.log.partial"]
    assert sorted(n for n in os.listdir(f"{root}/archive/{second}") if not n.startswith(".")) == ["weblog_1_a.log", "weblog_5_a.log"]
    archive = weblog_daily.WebLogArchive(spark, root)
    assert archive.fact().count() == 3 and archive.fact().filter("username = 'ann'").count() == 3
    assert sorted(row["line"] for row in archive.quarantine().collect()) == ["", "cut short", "with\ra return"]


def test_a_broken_off_run_leaves_nothing_behind(spark, tmp_path, monkeypatch):
    landing, root, day = str(tmp_path / "landing"), str(tmp_path / "mart"), dt.date(2022, 6, 1)
    write(landing, "weblog_1_a.log", GOOD)
    with monkeypatch.context() as broken:
        broken.setattr(weblog_daily.weblog, "to_quarantine", lambda rows: 1 / 0)
        try:
            weblog_daily.load_day(spark, landing, root, day)
        except ZeroDivisionError:
            pass
    assert weblog_daily.WebLogArchive(spark, root).fact().count() == 0
    assert weblog_daily.report_day(spark, landing, root, day) == (day, 1, 0, 1, 0, 1)
    assert weblog_daily.WebLogArchive(spark, root).fact().count() == 1


def test_openers_at_the_same_time_get_different_batches(spark, tmp_path):
    ledger = LedgerLog(spark, str(tmp_path / "ledger"))
    ledger.append("LOAD", 4, 1, "batch_marker", "COMPLETE")
    with ThreadPoolExecutor(8) as pool:
        assert sorted(pool.map(lambda _: ledger.claim_batch("LOAD"), range(8))) == list(range(5, 13))
    assert ledger.claim_batch("EXTRACT") == 1


def test_batches_leave_one_row_for_each_job_and_load_from_files(spark, data_dir):
    small = data_dir.replace("sf0.01", "sf0.001")
    rows = jobs.run_daily_batches(spark, small).collect()
    registry = spark.read.parquet(f"{small}/job_registry.parquet").count()
    known = dict(spark.read.parquet(f"{small}/run_ledger.parquet").groupBy("phase").agg(F.max("batch_id")).collect())
    assert len(rows) == 3 * registry == len({(r["phase"], r["batch_id"], r["job_id"]) for r in rows})
    assert {r["status"] for r in rows} == {r["bookmark"] for r in rows} == {"COMPLETE"}
    assert all(0 < r["batch_id"] - known.get(r["phase"], 0) <= 3 for r in rows)
    final = {r["job_name"]: r["row_count"] for r in rows if r["run_date"] == dt.date(2022, 6, 30)}
    assert final["orders_in"] == jobs.load_order_fact(spark, small).count() and final["batch_marker"] is None
    assert final["prices_in"] == jobs.load_price_history(spark, small).count()
    assert final["weblog_in"] == jobs.load_web_log_fact(spark, small).count()
    assert sum(r["row_count"] for r in rows if r["job_name"] == "orders_delta_out") == (
        spark.read.parquet(f"{small}/order_extract.parquet").filter("extract_kind = 'D'").count())
