"""Feature views, latest-feature lookup and candidate resolution on rows built
for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rankfold.config import USER_STATS
from rankfold.operators.feature_views import feature_view_select, latest_feature_lookup, resolve_candidates


def test_lookup_masks_expired_and_future_rows(spark):
    t = dt.datetime(2024, 3, 10, 12)
    snap = spark.createDataFrame(
        [(1, t, 5, 1, 0, 0), (2, t - dt.timedelta(days=2), 9, 0, 0, 0), (3, t + dt.timedelta(hours=1), 4, 0, 0, 0)],
        "user_id int, event_timestamp timestamp, total_events_5m int, total_views_5m int, "
        "total_purchases_5m int, total_likes_5m int",
    )
    rows = spark.createDataFrame([(10, 1, t), (11, 2, t), (12, 3, t), (13, 4, t)], "request_id int, user_id int, received_at timestamp")
    view = feature_view_select(snap, USER_STATS)
    assert dict(view.dtypes)["total_events_5m"] == "bigint"
    got = {r.request_id: r.total_events_5m for r in latest_feature_lookup(rows, view, USER_STATS, F.col("received_at")).collect()}
    assert got == {10: 5, 11: None, 12: None, 13: None}


def test_resolve_drops_unknown_items(spark):
    hits = spark.createDataFrame([(1, 1, 100), (1, 2, 101), (1, 3, 102)], "user_id long, retrieval_rank int, item_id long")
    cat = spark.createDataFrame([(100,), (102,), (102,)], "item_id long")
    got = sorted((r.retrieval_rank, r.item_id) for r in resolve_candidates(hits, cat).collect())
    assert got == [(1, 100), (3, 102)]
