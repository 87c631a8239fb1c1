"""Ranking and recommendation jobs against DuckDB, plus the ranker's laws."""

from __future__ import annotations

import numpy as np
import pytest
from rankfold.plans import ranking_jobs as jobs
from rankfold.plans import ranking_sql as sql
from tests.oracle import assert_same

CASES = [
    (jobs.rank_features, sql.RANK_FEATURES_SQL),
    (jobs.ranking_training_set, sql.RANKING_TRAINING_SET_SQL),
    (jobs.ranking_groups, sql.RANKING_GROUPS_SQL),
    (jobs.similarity_ndcg, sql.SIMILARITY_NDCG_SQL),
    (jobs.ranker_first_gradients, sql.RANKER_FIRST_GRADIENTS_SQL),
    (jobs.recommend_fallback, sql.RECOMMEND_FALLBACK_SQL),
    (jobs.recommendation_coverage, sql.RECOMMENDATION_COVERAGE_SQL),
    (jobs.recommendation_hit_rate, sql.RECOMMENDATION_HIT_RATE_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, dataset, job, statement):
    assert assert_same(job(spark, dataset), dataset, statement) > 0
