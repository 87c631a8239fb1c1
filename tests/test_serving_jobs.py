"""Serving jobs against their DuckDB statements, and the laws of their parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rankfold.operators import feature_views
from rankfold.plans import serving_jobs as jobs
from rankfold.plans import serving_sql as sql
from tests.oracle import assert_same

CASES = [
    (jobs.serve_snapshot_candidates, sql.SERVE_SNAPSHOT_CANDIDATES_SQL),
    (jobs.recommend_cold_start, sql.RECOMMEND_COLD_START_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, dataset, job, statement):
    assert assert_same(job(spark, dataset), dataset, statement) > 0


def test_items_count_only_while_listed(spark):
    changes = spark.sql(
        """SELECT * FROM VALUES (1L, 1L, timestamp'2024-03-01', 'list'), (2L, 1L, timestamp'2024-03-03', 'delist'),
        (3L, 1L, timestamp'2024-03-05', 'list'), (3L, 1L, timestamp'2024-03-05', 'list'),
        (4L, 2L, timestamp'2024-03-01', 'list'), (5L, 2L, timestamp'2024-03-01', 'delist'),
        (6L, null, timestamp'2024-03-01', 'list') AS t(change_id, item_id, changed_at, action)"""
    )
    hits = spark.sql(
        """SELECT item_id, day, to_timestamp(concat('2024-03-0', day)) AS asked
        FROM VALUES (1L), (2L), (3L), (null) AS i(item_id), (SELECT explode(sequence(1, 6)) AS day)"""
    )
    kept = feature_views.resolve_candidates(hits, feature_views.listed_periods(changes), as_of=F.col("asked"))
    assert sorted((r.item_id, r.day) for r in kept.collect()) == [(1, 1), (1, 2), (1, 5), (1, 6)]
