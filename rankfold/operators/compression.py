"""Vectors in 32 bytes each, by product quantisation.

A vector is cut into 32 parts. Every part has its own 256 centroids, and the code holds
one byte per part: the number of the nearest centroid. The codebook has 256 x 128 numbers
for any catalogue size. Parts are fitted in parallel, one per task, on a bounded sample;
every vector is encoded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.config import EMBEDDING_DIM
from rankfold.functions.vectors import dot
from rankfold.operators.blocks import vectors_of
from rankfold.operators.knn import knn_exact, merge_top_k
from rankfold.operators.towers import matrix_to_lists

PARTS = 32
CENTROIDS = 256
#: The codebook is fitted to at most so many vectors, those with the least hash of their key.
SAMPLE = 65_536


def fit_centroids(points: np.ndarray, k: int = CENTROIDS, steps: int = 15) -> np.ndarray:
    """k-means from ``k`` distinct points on. With at most ``k`` distinct points these are
    the centroids, so each is kept exactly."""
    distinct = np.unique(points, axis=0)
    if len(distinct) <= k:
        return distinct
    centres = np.random.default_rng(0).permutation(distinct)[:k]
    for _ in range(steps):
        near = nearest(points, centres)
        size = np.bincount(near, minlength=k)
        sums = np.stack([np.bincount(near, column, k) for column in points.T], axis=1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of each point's nearest centre, ties to the lower number."""
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def fit_codebook(items: DataFrame, key: str = "item_id", sample: int = SAMPLE) -> DataFrame:
    """``(part, number, centroid)`` for vectors in ``embedding``; no rows without vectors."""
    width = EMBEDDING_DIM // PARTS
    chosen = items.select(key, "embedding").orderBy(F.xxhash64(key), key).limit(sample)
    parts = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.slice("embedding", i * width + 1, width))
    pieces = chosen.select(F.posexplode(parts).alias("part", "piece"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        centres = fit_centroids(np.stack(rows["piece"].to_numpy()).astype(np.float64)).astype(np.float32)
        return pd.DataFrame({"part": rows["part"].iloc[0], "number": range(len(centres)), "centroid": list(centres)})

    return pieces.groupBy("part").applyInPandas(fit, "part int, number int, centroid array<float>")


def compress(items: DataFrame, codebook: DataFrame, key: str = "item_id") -> DataFrame:
    """``(key, code, approx)`` for every vector: its 32 bytes, and what they decode to.
    The codebook has a fixed size and is broadcast."""
    width = EMBEDDING_DIM // PARTS
    centres: list[np.ndarray] = [np.zeros((0, width))] * PARTS
    for part, rows in codebook.toPandas().sort_values(["part", "number"]).groupby("part"):
        centres[part] = np.stack(rows["centroid"].to_numpy()).astype(np.float64)
    shared = items.sparkSession.sparkContext.broadcast(centres)

    def encode(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            vectors = vectors_of(pa.Table.from_batches([batch]), "embedding").reshape(-1, PARTS, width)
            codes = np.stack([nearest(vectors[:, i], shared.value[i]) for i in range(PARTS)], axis=1).astype(np.uint8)
            approx = np.concatenate([shared.value[i][codes[:, i]] for i in range(PARTS)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([c.tobytes() for c in codes], pa.binary()), matrix_to_lists(approx)], names=[key, "code", "approx"]
            )

    return items.select(F.col(key).cast("long").alias(key), "embedding").mapInArrow(encode, f"{key} long, code binary, approx array<float>")


def search_compressed(queries: DataFrame, compressed: DataFrame, items: DataFrame, k: int, rescored: int, query_key: str = "user_id") -> DataFrame:
    """Top ``k`` items per query: the ``rescored`` best by compressed vectors are put in
    order by their exact ones. Same columns as :func:`rankfold.operators.knn.knn_exact`."""
    found = knn_exact(queries, compressed.select("item_id", F.col("approx").alias("embedding")), rescored, query_key)
    exact = found.select("query_id", "item_id").join(items.select("item_id", F.col("embedding").alias("_v")), "item_id")
    exact = exact.join(queries.select(F.col(query_key).alias("query_id"), F.col("embedding").alias("_q")), "query_id")
    return merge_top_k(exact.select("query_id", "item_id", dot(F.col("_q"), F.col("_v")).alias("similarity"), F.lit(k).alias("_k")))
