"""Sessions from rows that arrive in batches equal those of all rows at once."""

import datetime as dt
import random

from martloom.plans import analytics
from martloom.streaming import web_sessions


def test_sessions_of_batches_with_late_and_repeated_ones(spark, tmp_path):
    rng, start = random.Random(4), dt.datetime(2022, 6, 1, 22)
    # "busy" never pauses for long, so that one session runs over several days.
    rows = [("busy", start + dt.timedelta(minutes=20 * n)) for n in range(250)]
    rows += [(rng.choice(["a", "b", "guest", None]), start + dt.timedelta(minutes=rng.randrange(5000))) for _ in range(400)]
    rows += [("a", None), rows[300], rows[300]]
    arrival = {row: (row[1] or start) + dt.timedelta(days=rng.choice([0, 0, 0, 0, 3])) for row in rows}
    rows.sort(key=arrival.get)
    frame = lambda part: spark.createDataFrame(part, "username string, time timestamp")
    company = spark.createDataFrame([("a", "x"), ("busy", "x")], "login_name string, country string")
    customer = spark.createDataFrame([("a", "x"), ("b", "x"), (None, "x")], "login_name string, country string")
    table = web_sessions.session_table(spark, str(tmp_path / "sessions"))
    assert web_sessions.current_sessions(table).count() == 0
    size = len(rows) // 3 + 1
    batches = [rows[at:at + size] for at in range(0, len(rows), size)]
    expected = lambda part: sorted(map(tuple, analytics.web_sessions(frame(part), company, customer).select(
        "username", "session_start", "session_end", "hits").collect()))
    found = lambda: sorted(map(tuple, web_sessions.current_sessions(table).collect()))
    for number, batch in [(0, batches[0]), (1, batches[1]), (1, batches[1]), (2, batches[2]), (3, [("guest", start)])]:
        web_sessions.add_rows(table, frame(batch), company, customer, number)
        if number == 1:
            assert found() == expected(batches[0] + batches[1])
    assert found() == expected(rows)
