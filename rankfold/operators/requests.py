"""The service's input rules applied to whole logs: recommendation requests and
catalogue pushes. Bad rows are kept with a reason instead of failing the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfold.config import CANDIDATES_RANGE, DEFAULT_CANDIDATES, DEFAULT_TOP_K, TOP_K_RANGE

VALIDATED_REQUEST_COLUMNS = [
    "request_id", "received_at", "user_id", "top_k", "candidates_to_fetch", "accepted", "reason",
]


def validate_requests(requests: DataFrame) -> DataFrame:
    """The checked requests, one row per request id. Identical log copies share one."""
    return check_requests(requests.dropDuplicates(["request_id"]))


def check_requests(requests: DataFrame) -> DataFrame:
    """Every request with defaults applied, an accepted flag and the first failing rule
    as ``reason``. Row by row, so it also takes streams."""
    top_k = F.coalesce(F.col("top_k"), F.lit(DEFAULT_TOP_K)).cast("int")
    cands = F.coalesce(F.col("candidates_to_fetch"), F.lit(DEFAULT_CANDIDATES)).cast("int")
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("missing_user_id"))
        .when(~top_k.between(*TOP_K_RANGE), F.lit("top_k_out_of_range"))
        .when(~cands.between(*CANDIDATES_RANGE), F.lit("candidates_out_of_range"))
    )
    return requests.select(
        "request_id",
        "received_at",
        "user_id",
        top_k.alias("top_k"),
        cands.alias("candidates_to_fetch"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def accepted_requests(validated: DataFrame) -> DataFrame:
    return validated.where("accepted").drop("accepted", "reason")


def validate_item_pushes(pushes: DataFrame) -> DataFrame:
    """Per pushed item: accepted, or the reason it or its push was rejected.

    A push holds at most 50 items, so the window over ``push_id`` that spreads one
    bad item's rejection to the whole push is bounded.
    """
    rows = pushes.dropDuplicates(["push_id", "position"])
    own = F.when(F.col("item_id").isNull(), F.lit("missing_item_id")).when(
        F.col("text_content").isNull(), F.lit("missing_text")
    )
    push_bad = F.max(own.isNotNull().cast("int")).over(Window.partitionBy("push_id")) > 0
    return rows.select(
        "push_id", "position", "item_id", "received_at", "text_content", own.alias("_own"), push_bad.alias("_bad")
    ).select(
        "push_id",
        "position",
        "item_id",
        "received_at",
        "text_content",
        (~F.col("_bad")).alias("accepted"),
        F.when(F.col("_own").isNotNull(), F.col("_own"))
        .when(F.col("_bad"), F.lit("push_rejected"))
        .alias("reason"),
    )


def current_item_catalogue(validated_pushes: DataFrame) -> DataFrame:
    """The winning text per item: newest push (received_at, then push_id), last
    position inside it. A grouped max over a struct, combined map-side."""
    win = validated_pushes.where("accepted").groupBy("item_id").agg(
        F.max(F.struct("received_at", "push_id", "position", "text_content")).alias("_w")
    )
    return win.select(
        "item_id",
        F.col("_w.push_id").alias("push_id"),
        F.col("_w.received_at").alias("received_at"),
        F.col("_w.text_content").alias("text_content"),
    )
