"""Towers aligned with stored vectors, and releases that know nothing of later data."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from rankfold.config import RankerParams
from rankfold.plans import release_jobs
from rankfold.plans.catalog_jobs import accepted_requests
from rankfold.sources.tables import read_input


def test_later_data_changes_no_answer(spark, data_root, tmp_path):
    source, as_of = f"{data_root}/sf0.001", dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)
    for name, arrived in (("event_messages", "kafka_timestamp"), ("item_pushes", "received_at"), ("recommend_requests", "received_at")):
        rows = read_input(spark, source, name)
        rows.where(F.col(arrived) < F.lit(as_of)).write.parquet(f"{tmp_path}/{name}.parquet")
    requests = accepted_requests(spark, source).where(F.col("received_at") >= F.lit(as_of))
    lists = []
    for folder in (source, str(tmp_path)):
        release = release_jobs.publish_release(spark, folder, as_of, steps=1, params=RankerParams(rounds=2))
        lists.append({r.request_id: [x.item_id for x in r.recommendations] for r in release.answer(requests).collect()})
    assert lists[0] == lists[1] and len(lists[0]) == requests.count() > 0
    assert all(len(x) == len(set(x)) > 0 for x in lists[0].values())
