"""Surrogate keys, graph components, deliveries, sessions and stage loads on small inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martloom.functions.logline import split_fields
from martloom.operators.components import connected_components
from martloom.operators.keys import assign_keys
from martloom.plans.analytics import supplier_price_spread, web_sessions
from martloom.plans.weblog import DEFAULT_RUN_TS, considered_lines
from martloom.sources import pipe_csv
from martloom.streaming.weblog_stream import process_batch


def test_keys_are_ranks_even_when_rows_arrive_in_varying_order(spark):
    rows = spark.range(300_000, numPartitions=7).select(
        (F.col("id") % 1000).alias("a"), F.floor(F.col("id") / 1000).alias("b")).repartition(13).orderBy(F.rand())
    keyed = assign_keys(rows, ["a", "b"], "key", base=5, partitions=9)
    found = keyed.select("key", (F.col("a") * 300 + F.col("b") + 6).alias("rank"))
    assert found.filter("key <> rank").count() == 0
    assert found.count() == 300_000


def test_components_of_a_long_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 200), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "src long, dst long")).collect())
    assert found == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 130)}, 200: 200}


def test_line_fields_with_leading_spaces_and_very_long_quotes(spark):
    long = "x" * 100_000
    lines = spark.createDataFrame([(" a b",), ("",), (f'a "{long} y" c',), ('"a"b c" d',)], "line string")
    assert [row[0] for row in lines.select(split_fields(F.col("line"))).collect()] == [
        ["", "a", "b"], [""], ["a", f"{long} y", "c"], ['a"b c', "d"]]


def test_a_delivery_that_crosses_a_second_keeps_all_lines(spark):
    at = lambda s, us=0: dt.datetime(2022, 6, 1, 0, 0, 0, us) + dt.timedelta(seconds=s)
    rows = [("weblog_1.log", "a", at(0, 999_000)), ("weblog_1.log", "b", at(1)), ("weblog_1.log", "a", at(300))]
    logs = spark.createDataFrame(rows, "file_name string, line string, received_at timestamp")
    assert sorted(row["line"] for row in considered_lines(logs).collect()) == ["a", "b"]


def test_a_pause_of_exactly_thirty_minutes_stays_in_one_session(spark):
    at = lambda m, s=0: dt.datetime(2022, 6, 1, 23, 0) + dt.timedelta(minutes=m, seconds=s)
    log = spark.createDataFrame([("u", at(40)), ("u", at(70)), ("u", at(70)), ("u", at(100, 1))], "username string, time timestamp")
    people = spark.createDataFrame([("u", "NP")], "login_name string, country string")
    found = web_sessions(log, people, people).orderBy("session_start").collect()
    assert [row["hits"] for row in found] == [3, 1]


def test_cheapest_supplier_ignores_missing_prices(spark):
    end = dt.date(9999, 12, 30)
    rows = [(1, 7, 2.0, end), (1, 5, 2.0, end), (1, 4, None, end), (1, 3, 1.0, dt.date(2022, 1, 1)), (2, 4, None, end)]
    history = spark.createDataFrame(rows, "prod_id long, cu_id long, unit_price double, to_date date")
    assert [tuple(row) for row in supplier_price_spread(history).collect()] == [(1, 2, 2.0, 2.0, 2.0, 5)]


def test_failed_stage_load_leaves_the_old_table(spark, tmp_path):
    schema = "a int, b string"
    kind = spark.createDataFrame([], schema).schema
    pipe_csv.extract_full(spark.createDataFrame([(1, "x")], schema), str(tmp_path / "good"), kind)
    pipe_csv.stage_load(spark, str(tmp_path / "good"), kind, str(tmp_path / "stage"))
    pipe_csv.extract_full(spark.createDataFrame([("no number", "x")], "a string, b string"), str(tmp_path / "bad"),
                          spark.createDataFrame([], "a string, b string").schema)
    with pytest.raises(Exception):
        pipe_csv.stage_load(spark, str(tmp_path / "bad"), kind, str(tmp_path / "stage"))
    assert pipe_csv.read_stage(spark, kind, str(tmp_path / "stage")).collect() == [(1, "x")]


def test_a_delivery_split_over_two_batches_is_taken_whole_and_its_copy_is_not(spark, tmp_path):
    at = lambda s: dt.datetime(2022, 6, 1) + dt.timedelta(seconds=s)
    line = '1.1.1.1 - u [01/Jun/2022:00:00:00 +0000] "GET /{}" 200 5 - "agent"'
    batches = [[("a", at(0)), ("b", at(30))], [("c", at(60)), ("a", at(900))], [("a", at(1800))]]
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame([("weblog_1.log", line.format(x), t) for x, t in rows],
                                      "file_name string, line string, received_at timestamp")
        process_batch(batch, number, str(tmp_path), DEFAULT_RUN_TS)
    taken = sum(spark.read.parquet(f"{tmp_path}/{kind}/batch_id=*").count() for kind in ("fact", "quarantine"))
    assert taken == 3
