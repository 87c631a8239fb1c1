"""Stored embeddings: validation, normalisation, statistics and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.config import CURRENT_MODEL_VERSION, EMBEDDING_DIM
from rankfold.functions.vectors import dot, invalid_reason, is_valid_vector, is_zero_vector, l2_normalize


def current_vectors(
    stored: DataFrame,
    key: str,
    time_column: str,
    model_version: str = CURRENT_MODEL_VERSION,
    dim: int = EMBEDDING_DIM,
) -> DataFrame:
    """Valid vectors of one model version, unit length, one row per key.

    Rows equal in (key, version) are copies of one write, so de-duplicating on
    that pair is exact. The version filter is pushed into the Parquet scan.
    """
    rows = stored.where(F.col("model_version") == model_version).dropDuplicates([key, "model_version"])
    return rows.where(is_valid_vector(F.col("embedding"), dim)).select(
        key, "model_version", time_column, l2_normalize(F.col("embedding")).alias("embedding")
    )


def invalid_vectors(stored: DataFrame, entity: str, key: str, dim: int = EMBEDDING_DIM) -> DataFrame:
    rows = stored.dropDuplicates([key, "model_version"])
    return rows.select(
        F.lit(entity).alias("entity"),
        F.col(key).cast("long").alias("id"),
        "model_version",
        invalid_reason(F.col("embedding"), dim).alias("reason"),
    ).where(F.col("reason").isNotNull())


def index_stats(stored_items: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Per model version: indexable items, unusable rows, and an empty flag."""
    rows = stored_items.dropDuplicates(["item_id", "model_version"])
    valid = is_valid_vector(F.col("embedding"), dim)
    return rows.groupBy("model_version").agg(
        F.count_distinct(F.when(valid, F.col("item_id"))).alias("items"),
        F.sum(F.when(valid, 0).otherwise(1)).cast("long").alias("invalid_rows"),
    ).withColumn("is_empty", F.col("items") == 0)


def vector_drift(old: DataFrame, new: DataFrame, key: str = "user_id") -> DataFrame:
    """Cosine between two versions' unit vectors; null when either is all zero.

    Clamped to [-1, 1] against float rounding of the stored unit vectors.
    """
    o = old.select(key, F.col("embedding").alias("_o"))
    n = new.select(key, F.col("embedding").alias("_n"))
    return o.join(n, key).select(
        key,
        F.when(is_zero_vector(F.col("_o")) | is_zero_vector(F.col("_n")), F.lit(None).cast("double"))
        .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot(F.col("_o"), F.col("_n")))))
        .alias("cosine"),
    )
