"""The embedding store with its daily runs, and compressed item vectors."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from rankfold.operators import compression
from rankfold.operators.knn import knn_exact
from rankfold.plans.event_jobs import decoded_events

DAYS = [dt.date(2024, 3, d) for d in (1, 2, 3)]


def _events(spark, rows):
    """Made-up events: user and arrival day; the odd one has no timestamp."""
    made = [(user, 5, "view", None if user == 9 else dt.datetime(2024, 3, day, 12), dt.date(2024, 3, day)) for user, day in rows]
    return spark.createDataFrame(made, "user_id int, item_id int, event_type string, timestamp timestamp, arrived date")


def test_few_distinct_points_are_kept_exactly():
    points = np.repeat(np.eye(4), 3, axis=0)
    centres = compression.fit_centroids(points)
    assert (centres[compression.nearest(points, centres)] == points).all()


def test_empty_catalogue_has_no_codes(spark):
    none = spark.createDataFrame([], "item_id long, embedding array<float>")
    assert compression.compress(none, compression.fit_codebook(none)).isEmpty()
