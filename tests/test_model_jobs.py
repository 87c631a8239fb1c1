"""The ranker and the daily refresh, trained on the small tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rankfold.plans import ranking_jobs


@pytest.fixture(scope="module")
def ranker(spark, sf001):
    return ranking_jobs.fit_ranker(spark, sf001)


def test_ranker_beats_retrieval_order_on_later_requests(ranker):
    model, _, evaluation, _ = ranker
    after = ranking_jobs._model_ndcg(model.score(evaluation)).agg(F.avg("ndcg_model")).first()[0]
    before = ranking_jobs.ranking.ndcg(evaluation, [F.col("retrieval_rank")]).agg(F.avg("ndcg")).first()[0]
    assert after > before, (after, before)
