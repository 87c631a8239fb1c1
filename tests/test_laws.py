"""Queries without a fixed SQL answer, checked against brute force, exact round
trips or the laws their output must obey."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankfold.operators.events import decode_event_messages
from rankfold.plans import catalog_jobs, event_jobs, ranking_jobs


def test_approx_reach_within_bounds(spark, dataset):
    approx = event_jobs.approx_daily_reach(spark, dataset)
    ev = event_jobs.decoded_events(spark, dataset).where(F.col("timestamp").isNotNull() & F.col("item_id").isNotNull())
    exact = ev.groupBy(F.to_date("timestamp").alias("day"), "item_id").agg(
        F.count(F.lit(1)).alias("events_exact"), F.countDistinct("user_id").alias("users_exact")
    )
    j = approx.join(exact, ["day", "item_id"], "full_outer").collect()
    assert all(r.events == r.events_exact for r in j)
    errs = [abs(r.approx_users - r.users_exact) for r in j]
    assert all(e <= max(1, 0.1 * r.users_exact) for e, r in zip(errs, j))
    rel = [e / r.users_exact for e, r in zip(errs, j) if r.users_exact]
    assert np.mean(rel) <= 0.03


def test_lag_percentiles_are_real_lags_near_rank(spark, dataset):
    got = {r.day: r for r in event_jobs.ingest_lag_percentiles(spark, dataset).collect()}
    ev = event_jobs.decoded_events(spark, dataset, keep=["kafka_timestamp"]).where(F.col("timestamp").isNotNull())
    lags = ev.select(
        F.to_date("kafka_timestamp").alias("day"),
        ((F.unix_micros("kafka_timestamp") - F.unix_micros("timestamp")) / 1e6).alias("lag"),
    ).collect()
    by_day: dict = {}
    for r in lags:
        by_day.setdefault(r.day, []).append(r.lag)
    assert set(by_day) == set(got)
    for day, values in by_day.items():
        values = sorted(values)
        n = len(values)
        row = got[day]
        assert row.records == n and abs(row.max_lag_s - values[-1]) < 1e-6
        for q, v in ((0.5, row.p50_lag_s), (0.9, row.p90_lag_s), (0.99, row.p99_lag_s)):
            positions = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_published_messages_decode_back(spark, dataset):
    published = event_jobs.publish_event_messages(spark, dataset)
    as_records = published.select(
        "kafka_partition", "kafka_offset", F.lit(None).cast("timestamp").alias("kafka_timestamp"),
        F.encode("value", "UTF-8").alias("value"),
    )
    back = decode_event_messages(as_records).drop("kafka_timestamp", "value")
    original = event_jobs.decode_event_messages(spark, dataset).where(F.col("timestamp").isNotNull())
    cols = back.columns

    def rows(df):
        return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)

    assert rows(back) == rows(original)


def test_ingest_rerun_leaves_same_table(spark, dataset):
    first = event_jobs.ingest_events_to_table(spark, dataset).collect()
    second = event_jobs.ingest_events_to_table(spark, dataset)
    assert second.count() == len(first)
    assert second.groupBy("kafka_partition", "kafka_offset").count().where("count > 1").count() == 0


def test_fallback_recommendation_laws(spark, dataset):
    out = ranking_jobs.recommend_fallback(spark, dataset)
    accepted = catalog_jobs.accepted_requests(spark, dataset)
    assert out.count() == accepted.count() == out.select("request_id").distinct().count()
    scores = out.select("request_id", F.posexplode("recommendations").alias("pos", "r"))
    w = Window.partitionBy("request_id").orderBy("pos")
    rising = scores.withColumn("_prev", F.lag("r.rank_score").over(w)).where(F.col("_prev") < F.col("r.rank_score"))
    assert rising.count() == 0


def test_empty_index_is_a_clear_error(spark):
    from rankfold.operators.recommend import EmptyIndexError, recommend_by_similarity

    reqs = spark.createDataFrame([(1, 7, 10, 100)], "request_id long, user_id long, top_k int, candidates_to_fetch int")
    users = spark.createDataFrame([(7, [1.0, 0.0])], "user_id long, embedding array<float>")
    items = spark.createDataFrame([], "item_id long, embedding array<float>")
    try:
        recommend_by_similarity(reqs, users, items)
    except EmptyIndexError:
        return
    raise AssertionError("an empty index must fail")


def test_decode_edge_cases(spark):
    # Messages made up for the test, including broken ones.
    vals = [
        b'{"event_id":"e1","user_id":"7","item_id":3000000000,"event_type":"VIEW","timestamp":"2024-03-04T00:11:48.157633Z"}',
        b'{"event_id":"e2","user_id":7,"item_id":1,"event_type":"view","timestamp":"2024-02-30T25:61:00Z"}',
        b'{"event_id": "e3", "user_id": 7, "item_id',
        b"\xff\xfe{}",
        None,
        b'{"event_id":"e4","user_id":7,"item_id":1,"event_type":"like ","timestamp":"2024-03-04T00:11:48.157Z","x":1}',
    ]
    recs = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(vals)],
                                 "kafka_partition int, kafka_offset long, kafka_timestamp timestamp, value binary")
    got = {r.kafka_offset: r for r in decode_event_messages(recs).collect()}
    assert got[0].user_id is None and got[0].item_id is None and got[0].event_type == "VIEW" and got[0].timestamp
    assert got[1].timestamp is None and got[1].user_id == 7
    for k in (2, 3, 4):
        assert all(getattr(got[k], f) is None for f in ("event_id", "user_id", "item_id", "event_type", "timestamp"))
    assert got[5].event_type == "like " and got[5].timestamp.microsecond == 157000


def test_two_stage_recommendation_laws(spark, sf0001):
    out = ranking_jobs.recommend_for_requests(spark, sf0001)
    accepted = catalog_jobs.accepted_requests(spark, sf0001)
    n_items = catalog_jobs.current_item_vectors(spark, sf0001).count()
    assert out.count() == accepted.count() == out.select("request_id").distinct().count()
    joined = out.join(accepted.select("request_id", "top_k", "candidates_to_fetch"), "request_id").collect()
    for r in joined:
        items = [x.item_id for x in r.recommendations]
        scores = [x.rank_score for x in r.recommendations]
        assert len(items) == len(set(items)) == min(r.top_k, r.candidates_to_fetch, n_items)
        assert all(a >= b for a, b in zip(scores, scores[1:]))
