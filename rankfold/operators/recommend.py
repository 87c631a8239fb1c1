"""Batch recommendation: one row per request, all requests in one plan.

Retrieval runs once per distinct user with the deepest list any of its requests
asks for (at most 1,000), then each request takes its own prefix. Responses are
built per distinct (user, list length) and joined back to the requests, so a
user who sends a tenth of all requests is retrieved and ranked once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.operators import knn

RESPONSE_TYPE = "array<struct<item_id:bigint,rank_score:double>>"


class EmptyIndexError(RuntimeError):
    """Raised instead of serving from an item index that holds no vectors."""


def require_items(items: DataFrame) -> None:
    if items.isEmpty():
        raise EmptyIndexError("the item index is empty: no valid item vectors to recommend from")


def request_candidates(requests: DataFrame, users: DataFrame, items: DataFrame, depth: Column) -> DataFrame:
    """``(request_id, user_id, received_at, item_id, retrieval_rank, similarity)``:
    each request's first ``depth`` items in exact similarity order. Requests whose
    user has no vector get no rows."""
    reqs = requests.withColumn("_depth", depth.cast("int"))
    per_user = reqs.groupBy("user_id").agg(F.max("_depth").alias("_k"))
    queries = users.join(per_user, "user_id").select("user_id", "embedding", "_k")
    hits = knn.knn_exact(queries, items, F.col("_k")).select(
        F.col("query_id").alias("user_id"), F.col("rank").alias("retrieval_rank"), "item_id", "similarity"
    )
    return reqs.join(hits, (reqs.user_id == hits.user_id) & (hits.retrieval_rank <= reqs._depth)).select(
        "request_id", reqs.user_id, "received_at", "item_id", "retrieval_rank", "similarity"
    )


def nest_lists(ranked: DataFrame, group_cols: list[str], order_col: str, score_col: str) -> DataFrame:
    """One ordered ``(item_id, rank_score)`` list per group, best first."""
    return ranked.groupBy(*group_cols).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("o"), "item_id", F.col(score_col).alias("s")))),
            lambda x: F.struct(x["item_id"].alias("item_id"), x["s"].alias("rank_score")),
        ).alias("recommendations")
    )


def attach_lists(requests: DataFrame, lists: DataFrame, keys: list[str]) -> DataFrame:
    """Every request gets its list; no candidates means an empty list."""
    empty = F.array().cast(RESPONSE_TYPE)
    return requests.join(lists, keys, "left").select(
        "request_id", "user_id", F.coalesce(F.col("recommendations"), empty).alias("recommendations")
    )


def recommend_by_similarity(requests: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Fallback ranking: candidates keep retrieval order and are scored by
    similarity; lists are cut to ``min(top_k, candidates_to_fetch)``."""
    require_items(items)
    reqs = requests.withColumn("_n", F.least("top_k", "candidates_to_fetch"))
    shapes = reqs.select("user_id", "_n").distinct()
    per_user = shapes.groupBy("user_id").agg(F.max("_n").alias("_k"))
    queries = users.join(per_user, "user_id").select("user_id", "embedding", "_k")
    hits = knn.knn_exact(queries, items, F.col("_k")).select(
        F.col("query_id").alias("user_id"), "rank", "item_id", "similarity"
    )
    ranked = shapes.join(hits, "user_id").where(F.col("rank") <= F.col("_n"))
    lists = nest_lists(ranked, ["user_id", "_n"], "rank", "similarity")
    return attach_lists(reqs, lists, ["user_id", "_n"])
