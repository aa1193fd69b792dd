"""Joins, sessions and streams whose cost must follow the size of the tables."""

import datetime as dt

from pyspark.sql import functions as F

from martloom import schemas
from martloom.functions.logline import split_fields
from martloom.operators import quality, scd
from martloom.plans import analytics, orders, weblog
from martloom.streaming import counts, weblog_stream


def broadcasts(df) -> int:
    """Joins whose one side is sent whole to every executor."""
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin")


def test_order_keys_are_looked_up_without_broadcasts(spark):
    company = spark.createDataFrame([(1, 10)], "cu_id long, cu_key long")
    customer = spark.createDataFrame([(2, 20)], "do_id long, do_key long")
    product = spark.createDataFrame([(3, 30)], "prod_id long, prod_key long")
    rows = spark.createDataFrame([], schemas.ORDER)
    assert broadcasts(orders.resolve_orders(rows, company, customer, product)) == 0


def test_order_lines_are_updated_without_broadcasts(spark):
    fact, accepted = (spark.createDataFrame([], schema) for schema in (schemas.ORDER_FACT, schemas.RESOLVED_ORDER))
    assert broadcasts(orders.update_fact(fact, accepted, dt.datetime(2022, 6, 1))) == 0


def test_history_and_first_rows_are_merged_without_broadcasts(spark):
    rows = spark.createDataFrame([(1, 5.0)], "id long, price double")
    assert all(broadcasts(part) == 0 for part in quality.split_first_per_key(rows, ["id"], ["id", "price"]))
    history = spark.createDataFrame([], "row_key long, id long, price double, from_date date, to_date date, rcd_update_dt timestamp_ntz")
    merged = scd.scd2_merge(history, rows, ["id"], ["price"], dt.date(2022, 6, 1), dt.datetime(2022, 6, 1), history.columns)
    assert broadcasts(merged) == 1  # the sizes of the parts that new keys are numbered in


def test_sessions_are_cut_at_the_pause_and_without_broadcasts(spark):
    start = dt.datetime(2022, 6, 1, 9, 17)
    times = [start + dt.timedelta(seconds=s) for s in (0, 0, 1800, 3600, 5401, 5402)]
    rows = spark.createDataFrame([(user, time) for user in ("a", "guest") for time in times], "username string, time timestamp")
    known = spark.createDataFrame([("a", "x"), ("a", "y")], "login_name string, country string")
    found = analytics.web_sessions(rows, known, known)
    assert broadcasts(found) == 0
    assert sorted(map(tuple, found.select("username", "session_start", "session_end", "hits").collect())) == [
        ("a", times[0], times[3], 4), ("a", times[4], times[5], 2)]


def test_arriving_lines_are_parsed_once(spark, tmp_path, monkeypatch):
    read, screen = spark.sparkContext.accumulator(0), weblog.screen_lines

    def seen(line):
        read.add(1)
        return line

    monkeypatch.setattr(weblog, "screen_lines", lambda rows: screen(rows.withColumn("line", F.udf(seen)("line"))))
    # Log lines made up for this test.
    good = 'h - u [01/Jun/2022:10:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "x (phone)"'
    lines = [("weblog_1.log", line, dt.datetime(2022, 6, 1, 11)) for line in [good] * 5 + ["broken"] * 2]
    weblog_stream.process_batch(spark.createDataFrame(lines, schemas.ACCESS_LOG), 0, str(tmp_path), weblog.DEFAULT_RUN_TS)
    assert read.value == len(lines)
    assert weblog_stream.stream_fact(spark, str(tmp_path)).count() == 5
    assert weblog_stream.stream_quarantine(spark, str(tmp_path)).count() == 2


def test_shared_logins_count_for_each_party(spark):
    directory = spark.createDataFrame(
        [("a", "x"), ("a", "x"), ("a", "y"), ("b", None), ("c", "x"), (None, "x")], "login_name string, country string")
    users = counts.user_counts(spark.createDataFrame([("a",)] * 3 + [("b",), (None,), ("guest",)], "username string"))
    assert dict(map(tuple, counts.country_counts(directory)(users).collect())) == {"x": 6, "y": 3, None: 1}


def test_first_deliveries_are_taken_without_broadcasts(spark):
    # Log lines made up for this test.
    lines = [("weblog_1.log", text, dt.datetime(2022, 6, 1, hour)) for text, hour in [("a", 9), ("a", 9), ("b", 12)]]
    taken = weblog.considered_lines(spark.createDataFrame(lines, schemas.ACCESS_LOG))
    assert broadcasts(taken) == 0
    assert [row["line"] for row in taken.collect()] == ["a", "a"]


def test_fields_of_a_line_are_cut_out_once(spark):
    fields = spark.createDataFrame([], "line string").select(split_fields(F.col("line")).alias("fields"))
    assert fields._jdf.queryExecution().analyzed().toString().count("substring(") == 2  # the space before, the quotes around


def test_good_lines_are_kept_as_fields_only(spark, tmp_path):
    # Log lines made up for this test.
    good = 'h - u [01/Jun/2022:10:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "x (phone)"'
    lines = [("weblog_1.log", line, dt.datetime(2022, 6, 1, 11)) for line in [good, "broken"]]
    weblog_stream.process_batch(spark.createDataFrame(lines, schemas.ACCESS_LOG), 0, str(tmp_path), weblog.DEFAULT_RUN_TS)
    assert {row["line"] for row in spark.read.parquet(str(tmp_path / "screened")).collect()} == {None, "broken"}


def test_an_epoch_writes_only_the_hourly_counts_that_it_changes(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    hour = dt.datetime(2022, 6, 1, 9)
    for users in (["a", "a", "b", None], ["a"]):
        spark.createDataFrame([(user, hour, "404") for user in users], "username string, time timestamp, status string").write.mode(
            "append").parquet(landing)
        stream = spark.readStream.schema("username string, time timestamp, status string").parquet(landing)
        counts.run_hourly_counts(stream, out, str(tmp_path / "checkpoint"))
    assert spark.read.parquet(out).filter("epoch = 1").count() == 1
    totals = counts.hourly_totals(counts.current_hourly_counts(spark, out))
    assert [tuple(row)[1:] for row in totals.collect()] == [(5, 2, 5)]
