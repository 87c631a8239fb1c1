"""Later runs, model versions and micro-batches leave earlier results in place."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rankfold.operators.events import decoded_struct
from rankfold.operators.knn import knn_exact
from rankfold.plans import event_jobs
from rankfold.streaming.features import run_to_end

EVENT = (
    '{"event_id":"evt_1","user_id":5,"item_id":6,"event_type":"view",'
    '"timestamp":"2024-03-05T00:00:00Z","session_id":"s","device_type":"m"}'
)


def test_second_run_keeps_the_first_result(spark, sf0001):
    first = event_jobs.user_window_features(spark, sf0001)
    rows = first.count()
    assert event_jobs.user_window_features(spark, sf0001).count() == rows
    assert len(first.collect()) == rows


def test_long_result_lists_are_whole(spark):
    items = spark.range(1800).select(F.col("id").alias("item_id"), F.array(F.cos("id"), F.sin("id")).cast("array<float>").alias("embedding"))
    users = items.limit(2).withColumnRenamed("item_id", "user_id")
    assert knn_exact(users, items, 1500).count() == 3000


@pytest.mark.parametrize(
    ("text", "lost"),
    [
        (EVENT, set()),
        (EVENT.replace('"evt_1"', "5"), {"event_id"}),
        (EVENT.replace('"view"', r'"a \"event_id\": 5"'), set()),
        (EVENT.replace("00Z", "00+05:00"), {"timestamp"}),
        (EVENT.replace("00Z", r"00Z\n"), {"timestamp"}),
        (EVENT.replace('"user_id":5', '"user_id":"5"'), {"user_id"}),
        *((x, None) for x in (EVENT.replace('"', "'"), EVENT + " x", EVENT + EVENT, f"{EVENT},{EVENT}", EVENT[:-1], f"[{EVENT}]")),
    ],
)
def test_only_well_formed_events_decode(spark, text, lost):
    found = spark.createDataFrame([(text,)], "v string").select(decoded_struct(F.col("v").cast("binary")).alias("e")).select("e.*").first().asDict()
    assert {k for k, v in found.items() if v is None} == (set(found) if lost is None else lost)
