"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pytest

from martloom import jobs
from martloom.oracles import ORACLES


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(name, spark, data_dir, duck):
    got = getattr(jobs, name)(spark, data_dir)
    expected = duck.execute(ORACLES[name]).fetchall()
    assert _rows(got.collect()) == _rows(expected)
