"""Batch jobs over requests, catalogue pushes and stored embeddings.

Each job takes ``(spark, data_dir)`` and reads the raw tables below ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.config import CURRENT_MODEL_VERSION, ITEM_ID_BUCKETS, USER_ID_BUCKETS
from rankfold.functions.hashing import id_bucket
from rankfold.functions.text import hashed_bag_features
from rankfold.operators import requests as req_ops
from rankfold.operators import vectors as vec_ops
from rankfold.plans.event_jobs import decoded_events
from rankfold.session import prepare, table_dir
from rankfold.sources.tables import commit_table, read_input


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_input(spark, data_dir, name)


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req_ops.validate_requests(_read(spark, data_dir, "recommend_requests"))


def accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req_ops.accepted_requests(validated_requests(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the request rules to the whole log. Accepted and rejected requests
    are landed as two tables; the returned rows are both, read back."""
    checked = validated_requests(spark, data_dir)
    accepted = commit_table(checked.where("accepted"), table_dir(spark, "accepted_requests"))
    rejected = commit_table(checked.where("NOT accepted"), table_dir(spark, "rejected_requests"))
    landed = accepted.unionByName(rejected)
    return landed.select(*req_ops.VALIDATED_REQUEST_COLUMNS)


def validated_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    return req_ops.validate_item_pushes(_read(spark, data_dir, "item_pushes"))


def validate_item_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index-update rules per pushed item; rejected pushes are landed with reasons."""
    checked = validated_pushes(spark, data_dir)
    commit_table(checked.where(~F.col("accepted")), table_dir(spark, "rejected_pushes"))
    return checked.select("push_id", "position", "item_id", "accepted", "reason")


def current_item_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current text of every item after all accepted pushes, newest winning."""
    return req_ops.current_item_catalogue(validated_pushes(spark, data_dir))


def current_item_vectors(spark: SparkSession, data_dir: str, model_version: str = CURRENT_MODEL_VERSION) -> DataFrame:
    """Valid unit item vectors of one model version, one per item."""
    return vec_ops.current_vectors(_read(spark, data_dir, "item_vectors"), "item_id", "trained_at", model_version)


def current_user_vectors(spark: SparkSession, data_dir: str, model_version: str = CURRENT_MODEL_VERSION) -> DataFrame:
    """Valid unit user vectors of one model version, one per user."""
    return vec_ops.current_vectors(_read(spark, data_dir, "user_vectors"), "user_id", "computed_at", model_version)


def invalid_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable stored user and item vectors with the reason."""
    items = vec_ops.invalid_vectors(_read(spark, data_dir, "item_vectors"), "item", "item_id")
    users = vec_ops.invalid_vectors(_read(spark, data_dir, "user_vectors"), "user", "user_id")
    return items.unionByName(users)


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexable items per model version and whether the index would be empty."""
    return vec_ops.index_stats(_read(spark, data_dir, "item_vectors"))


def user_vector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine between each user's 'tt_v1' and 'tt_v2' vectors."""
    return vec_ops.vector_drift(
        current_user_vectors(spark, data_dir, "tt_v1"), current_user_vectors(spark, data_dir, "tt_v2")
    )


def users_needing_embedding(
    spark: SparkSession, data_dir: str, model_version: str = CURRENT_MODEL_VERSION
) -> DataFrame:
    """Requesting users with no stored vector of the current model, with their
    accepted request counts."""
    reqs = accepted_requests(spark, data_dir)
    counts = reqs.groupBy("user_id").agg(F.count(F.lit(1)).alias("requests"))
    stored = current_user_vectors(spark, data_dir, model_version).select("user_id")
    return counts.join(stored, "user_id", "left_anti")


def cold_start_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests from users with no stored vector and no event at all."""
    reqs = accepted_requests(spark, data_dir).select("request_id", "user_id", "received_at")
    stored = current_user_vectors(spark, data_dir).select("user_id")
    seen = decoded_events(spark, data_dir).where(F.col("user_id").isNotNull()).select(
        F.col("user_id").cast("long").alias("user_id")
    ).distinct()
    return reqs.join(stored, "user_id", "left_anti").join(seen, "user_id", "left_anti").select(
        "request_id", "user_id", "received_at"
    )


def request_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly requests, accepted and rejected, with distinct users."""
    checked = validated_requests(spark, data_dir)
    return checked.groupBy(F.date_trunc("hour", "received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("accepted").cast("long")).alias("accepted"),
        F.sum((~F.col("accepted")).cast("long")).alias("rejected"),
        F.count_distinct("user_id").alias("distinct_users"),
    )


def id_hash_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable id-embedding buckets for every known user and item id."""
    ev = decoded_events(spark, data_dir)
    users = (
        ev.select(F.col("user_id").cast("long").alias("id"))
        .unionByName(_read(spark, data_dir, "recommend_requests").select(F.col("user_id").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
        .select(F.lit("user").alias("entity"), "id", id_bucket(F.col("id"), USER_ID_BUCKETS).alias("bucket"))
    )
    items = (
        ev.select(F.col("item_id").cast("long").alias("id"))
        .unionByName(_read(spark, data_dir, "item_pushes").select(F.col("item_id").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
        .select(F.lit("item").alias("entity"), "id", id_bucket(F.col("id"), ITEM_ID_BUCKETS).alias("bucket"))
    )
    return users.unionByName(items)


def item_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bucket normalised bag of hashed words per catalogued item."""
    return hashed_bag_features(current_item_catalogue(spark, data_dir), "item_id", "text_content")


def item_cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items on sale that have neither a vector of the current model nor any event,
    so that they can be embedded before serving. An item is on sale when its latest
    catalogue change lists it."""
    changes = _read(spark, data_dir, "catalogue_changes").where("item_id IS NOT NULL")
    latest = changes.groupBy("item_id").agg(F.max(F.struct("changed_at", "change_id", "action", "text_content")).alias("last"))
    listed = latest.where(F.col("last.action") == "list").select("item_id", "last.changed_at", "last.text_content")
    seen = decoded_events(spark, data_dir).select(F.col("item_id").cast("long").alias("item_id")).distinct()
    known = current_item_vectors(spark, data_dir, CURRENT_MODEL_VERSION).select("item_id").union(seen)
    return listed.join(known, "item_id", "left_anti")
