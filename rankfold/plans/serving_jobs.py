"""Serving jobs: the ranker's live inputs, and lists for users nobody knows yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.config import ITEM_COUNTERS, ITEM_STATS, USER_COUNTERS, USER_STATS
from rankfold.operators import feature_views, windows
from rankfold.plans.catalog_jobs import accepted_requests, cold_start_requests
from rankfold.plans.event_jobs import daily_top_items, decoded_events
from rankfold.plans.ranking_jobs import candidates
from rankfold.sources.tables import read_input


def serve_snapshot_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieved candidates that are on sale at request time, with user and item
    counters from the snapshot of the last midnight. Counters older than a day
    before the request are null."""
    events = decoded_events(spark, data_dir)
    listed = feature_views.listed_periods(read_input(spark, data_dir, "catalogue_changes"))
    rows = feature_views.resolve_candidates(candidates(spark, data_dir), listed, as_of=F.col("received_at"))
    rows = rows.withColumn("snapshot_day", F.to_date("received_at"))
    for view, features, time in (
        (USER_STATS, windows.user_window_features(events), "user_time"),
        (ITEM_STATS, windows.item_window_features(events), "item_time"),
    ):
        snapshots = feature_views.daily_snapshots(feature_views.feature_view_select(features, view), view)
        rows = feature_views.latest_feature_lookup(
            rows, snapshots, view, F.col("received_at"), on=("snapshot_day",), time=time
        )
    return rows.select("request_id", "item_id", "retrieval_rank", "user_time", *USER_COUNTERS, "item_time", *ITEM_COUNTERS)


def recommend_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous day's most popular items for every request from a user with no
    vector and no event; an empty list when that day has no events."""
    cold = cold_start_requests(spark, data_dir).select("request_id")
    requests = accepted_requests(spark, data_dir).join(cold, "request_id", "left_semi")
    ranked = F.struct("rank", F.col("item_id").cast("long").alias("item_id"))
    popular = daily_top_items(spark, data_dir).groupBy("day").agg(F.sort_array(F.collect_list(ranked)).alias("top"))
    first = F.slice(F.col("top.item_id"), F.lit(1), F.col("top_k"))
    return (
        requests.withColumn("day", F.date_sub(F.to_date("received_at"), 1))
        .join(popular, "day", "left")
        .select("request_id", "user_id", F.coalesce(first, F.array().cast("array<bigint>")).alias("recommendations"))
    )
