"""The bucketed sessionizer agrees with a direct per-user scan on arbitrary event times."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from silverline.operators.sessions import sessions

GAP = 30 * 60
BASE = dt.datetime(2025, 1, 1)


def brute(events):
    out = {}
    by_user = {}
    for u, t, p in events:
        by_user.setdefault(u, []).append((t, p))
    for u, items in by_user.items():
        items.sort()
        start = prev = None
        for t, p in items:
            if prev is None or (t - prev).total_seconds() > GAP:
                start = t
                out[(u, start)] = [t, 0, 0]
            rec = out[(u, start)]
            rec[0] = t
            rec[1] += 1
            rec[2] += p
            prev = t
    return sorted((u, s, e, n, p) for (u, s), (e, n, p) in out.items())


seconds = st.one_of(
    st.integers(0, 6 * 3600),
    st.sampled_from([0, 1799, 1800, 1801, 3600, 5400, 7200]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 3), seconds, st.integers(0, 1)), min_size=1, max_size=40))
def test_matches_direct_scan(spark, raw):
    events = [(u, BASE + dt.timedelta(seconds=s), p) for u, s, p in raw]
    df = spark.createDataFrame(events, "user_id long, ts timestamp_ntz, p int")
    got = sessions(df, "user_id", "ts", GAP, [F.count(F.lit(1)).alias("n"), F.sum("p").alias("p")])
    rows = sorted((r["user_id"], r["session_start"], r["session_end"], r["n"], r["p"]) for r in got.collect())
    assert rows == brute(events)


def test_long_session_crossing_many_buckets(spark):
    # One made-up user active every 20 minutes for two days: a single session across ~100 buckets.
    events = [(7, BASE + dt.timedelta(minutes=20 * i), 0) for i in range(150)]
    events += [(7, BASE + dt.timedelta(minutes=20 * 149 + 31), 1)]
    df = spark.createDataFrame(events, "user_id long, ts timestamp_ntz, p int")
    got = sessions(df, "user_id", "ts", GAP, [F.count(F.lit(1)).alias("n"), F.sum("p").alias("p")]).collect()
    assert sorted((r["session_start"], r["n"]) for r in got) == [(BASE, 150), (BASE + dt.timedelta(minutes=20 * 149 + 31), 1)]
