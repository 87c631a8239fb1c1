"""Property tests: the skew-safe window algorithms against brute force on
generated rows, with tiny time buckets so every boundary case is crossed."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from rankfold.operators.sessions import assign_sessions

BASE = dt.datetime(2024, 3, 5)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

events_strategy = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 400)),  # (key, minute offset); key 0 is the hot one
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(events_strategy, st.integers(1, 60))
def test_sessions_match_brute_force(spark, rows, bucket_minutes):
    data = [(i, k, BASE + dt.timedelta(minutes=m)) for i, (k, m) in enumerate(rows)]
    df = spark.createDataFrame(data, "eid int, user_id int, timestamp timestamp")
    got = {r.eid: r.session_start for r in assign_sessions(df, "user_id", 1800, bucket_minutes * 60).collect()}
    expected = {}
    for k in {r[1] for r in data}:
        mine = sorted((r for r in data if r[1] == k), key=lambda r: r[2])
        start = prev = None
        for eid, _, ts in mine:
            if prev is None or (ts - prev).total_seconds() >= 1800:
                start = ts
            expected[eid] = start
            prev = ts
    assert got == expected
