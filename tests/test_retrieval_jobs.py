"""Retrieval jobs against DuckDB; approximate search against the exact join."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankfold.operators.knn import knn_exact
from rankfold.plans import retrieval_sql as sql


def test_exact_lists_leave_their_task_complete(spark):
    """Ties, copies of one vector and lists of different lengths, against brute force; no
    list is shuffled or ranked again after the scores are known."""
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(60, 8)), 5, axis=0)
    rows = [(i, [float(x) for x in v], 1 + i % 40) for i, v in enumerate(vectors)]
    items = spark.createDataFrame(rows, "item_id long, embedding array<double>, wanted int")
    found = knn_exact(items, items, F.col("wanted"), query_key="item_id", exclude_self=True, query_block=90, item_block=32)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and plan.count("RepartitionById") + plan.count("RepartitionByExpression") == 1
    lists = {}
    for r in found.orderBy("query_id", "rank").collect():
        lists.setdefault(r.query_id, []).append(r.item_id)
    for i, v in enumerate(vectors):
        scores = np.einsum("ij,j->i", vectors, v)
        best = sorted((j for j in range(len(vectors)) if j != i), key=lambda j: (-scores[j], j))
        assert lists[i] == best[: 1 + i % 40]
