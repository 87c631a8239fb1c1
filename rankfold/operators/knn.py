"""Nearest-neighbour joins between unit vectors by inner product.

Both joins return ``(query_id, rank, item_id, similarity)`` with items ordered by
similarity descending, then item id ascending, and ``similarity`` the exact dot
product in double precision.

* :func:`knn_exact` deals the queries to tasks; each task holds its queries and their
  ``k`` best items so far while the whole catalogue streams past. Lists leave their task
  complete, so nothing is shuffled but vectors.
* :func:`knn_ann` scores a query only against the items of the index cells whose
  centroids are nearest to it, probing cells until they hold enough items.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfold.operators.blocks import cogroup_blocks, vectors_of

BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("similarity", T.DoubleType()),
        T.StructField("_k", T.IntegerType()),
    ]
)


QUERIES_AT_ONCE = 2048
LISTED_PER_TASK = 16_000_000  # rows of all lists that a task holds, 16 bytes each
CHUNK = 65_536


def _empty_block() -> pa.Table:
    return pa.table(
        {
            "query_id": pa.array([], pa.int64()),
            "item_id": pa.array([], pa.int64()),
            "similarity": pa.array([], pa.float64()),
            "_k": pa.array([], pa.int32()),
        }
    )


def top_k_block(exclude_self: bool):
    """Block function: the ``_k`` best items of this block for each query row.

    Candidates are cut with ``argpartition`` and every item tied with the cut-off
    score is kept before the exact (score desc, id asc) sort, so the result does
    not depend on how ties fall across blocks.
    """

    def fn(q: pa.Table, it: pa.Table) -> pa.Table:
        if q.num_rows == 0 or it.num_rows == 0:
            return _empty_block()
        qv, iv = vectors_of(q, "embedding"), vectors_of(it, "embedding")
        qids = q.column("query_id").to_numpy()
        iids = it.column("item_id").to_numpy()
        ks = q.column("_k").to_numpy()
        scores = qv @ iv.T
        if exclude_self:
            scores[qids[:, None] == iids[None, :]] = -np.inf
        out_q, out_i, out_s, out_k = [], [], [], []
        n_items = len(iids)
        for r in range(len(qids)):
            s = scores[r]
            k = int(min(ks[r], n_items))
            if k < n_items:
                part = np.argpartition(-s, k - 1)[:k]
                cand = np.flatnonzero(s >= s[part].min())
            else:
                cand = np.arange(n_items)
            if exclude_self:
                cand = cand[np.isfinite(s[cand])]
            order = cand[np.lexsort((iids[cand], -s[cand]))][:k]
            out_q.append(np.full(len(order), qids[r]))
            out_i.append(iids[order])
            out_s.append(s[order])
            out_k.append(np.full(len(order), ks[r], dtype=np.int32))
        if not out_q:
            return _empty_block()
        return pa.table(
            {
                "query_id": pa.array(np.concatenate(out_q), pa.int64()),
                "item_id": pa.array(np.concatenate(out_i), pa.int64()),
                "similarity": pa.array(np.concatenate(out_s), pa.float64()),
                "_k": pa.array(np.concatenate(out_k), pa.int32()),
            }
        )

    return fn


def _queries(queries: DataFrame, key: str, k: int | Column) -> DataFrame:
    kcol = k if isinstance(k, Column) else F.lit(int(k))
    return queries.select(
        F.col(key).cast("long").alias("query_id"),
        F.col("embedding").alias("embedding"),
        kcol.cast("int").alias("_k"),
        *[c for c in queries.columns if c == "cell"],
    )


def merge_top_k(blocks: DataFrame) -> DataFrame:
    """Final top ``k`` per query over the per-block candidates."""
    w = Window.partitionBy("query_id").orderBy(F.desc("similarity"), "item_id")
    return (
        blocks.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.col("_k"))
        .select("query_id", F.col("rank").cast("int").alias("rank"), "item_id", "similarity")
    )


class BestItems:
    """The best items so far of some queries: ``ids`` (sorted) with their ``vectors``
    and list lengths ``ks``. Rows with the same id share one list."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, ks: np.ndarray, exclude_self: bool):
        self.ids, self.vectors, self.exclude_self = ids, vectors, exclude_self
        self.keys, first, self.list_of = np.unique(ids, return_index=True, return_inverse=True)
        self.ks = ks[first]
        self.single = vectors.astype(np.float32)
        self.norms = np.linalg.norm(vectors, axis=1)
        self.reached = np.full(len(self.keys), -np.inf)
        self.kept = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        self.new: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in some items. Single precision finds what may reach a list, with room for
        its rounding error; scores are computed in double."""
        scores = self.single @ vectors.astype(np.float32).T
        if self.exclude_self:
            scores[self.ids[:, None] == ids[None, :]] = -np.inf
        error = (vectors.shape[1] + 8) * 2.0**-23 * self.norms * np.linalg.norm(vectors, axis=1).max()
        low, ks = self.reached[self.list_of], self.ks[self.list_of]
        first = np.flatnonzero(np.isneginf(low) & (ks < len(ids)))
        if len(first):
            deepest = ks[first].max()
            best = np.sort(np.partition(scores[first], len(ids) - deepest, axis=1)[:, len(ids) - deepest :], axis=1)
            low[first] = best[np.arange(len(first)), deepest - ks[first]] - error[first]
        row, item = np.nonzero(scores >= (low - error).astype(np.float32)[:, None])
        if self.exclude_self:
            other = self.ids[row] != ids[item]
            row, item = row[other], item[other]
        exact = np.concatenate([np.zeros(0)] + [
            np.einsum("ij,ij->i", self.vectors[row[at : at + CHUNK]], vectors[item[at : at + CHUNK]]) for at in range(0, len(row), CHUNK)
        ])
        self.new.append((self.list_of[row], ids[item], exact))
        if sum(len(x[0]) for x in self.new) > self.ks.sum():
            self.merge()

    def merge(self) -> None:
        """Cut every list to its length, best first and ties by item id."""
        of, ids, scores = (np.concatenate(x) for x in zip(self.kept, *self.new))
        order = np.lexsort((ids, -scores, of))
        of, ids, scores = of[order], ids[order], scores[order]
        place = np.arange(len(of)) - np.searchsorted(of, of)
        full = place == self.ks[of] - 1
        self.reached[of[full]] = scores[full]
        inside = place < self.ks[of]
        self.kept, self.new = (of[inside], ids[inside], scores[inside]), []

    def lists(self) -> pa.RecordBatch:
        self.merge()
        of, ids, scores = self.kept
        rank = np.arange(len(of)) - np.searchsorted(of, of) + 1
        arrays = [pa.array(self.keys[of], pa.int64()), pa.array(rank, pa.int32()), pa.array(ids, pa.int64()), pa.array(scores, pa.float64())]
        return pa.RecordBatch.from_arrays(arrays, names=["query_id", "rank", "item_id", "similarity"])


def _stream_items(exclude_self: bool, item_block: int):
    """For a task's rows with all queries (``_k`` is set) before the items."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: list[pa.Table] = []
        best: list[BestItems] | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            n = len(rows) - rows.column("_k").null_count
            if n:
                queries.append(rows.slice(0, n))
            if n == len(rows) or not queries:
                continue
            if best is None:
                held = pa.concat_tables(queries).sort_by("id")
                ids, vectors, ks = held.column("id").to_numpy(), vectors_of(held, "embedding"), held.column("_k").to_numpy()
                # Rows of one query stay together.
                cuts = sorted({*np.searchsorted(ids, ids[::QUERIES_AT_ONCE]).tolist(), len(ids)})
                best = [BestItems(ids[a:b], vectors[a:b], ks[a:b], exclude_self) for a, b in zip(cuts, cuts[1:])]
            for at in range(n, len(rows), item_block):
                items = rows.slice(at, item_block)
                ids, vectors = items.column("id").to_numpy(), vectors_of(items, "embedding")
                for part in best:
                    part.add(ids, vectors)
        for part in best or []:
            yield part.lists()

    return run


def knn_exact(
    queries: DataFrame,
    items: DataFrame,
    k: int | Column = 100,
    query_key: str = "user_id",
    item_key: str = "item_id",
    exclude_self: bool = False,
    query_block: int = 32_768,
    item_block: int = 8192,
) -> DataFrame:
    """Exact top ``k`` items per query by inner product. ``k`` may be a column of
    the queries. An empty catalogue gives no rows.

    A task holds about ``query_block`` queries, or fewer when their lists are long, and
    scores ``item_block`` items at once. The catalogue is sent to every task."""
    q = _queries(queries, query_key, k).select(F.col("query_id").alias("id"), "embedding", "_k")
    n, listed = q.agg(F.count(F.lit(1)), F.coalesce(F.sum("_k"), F.lit(0))).first()
    slots = q.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, -(-n // query_block), -(-listed // LISTED_PER_TASK))
    tasks = -(-tasks // slots) * slots if tasks > slots else max(tasks, min(slots, -(-n // QUERIES_AT_ONCE)))
    dealt = q.withColumn("_task", F.pmod(F.xxhash64("id"), F.lit(tasks)).cast("int"))
    everywhere = items.select(
        F.col(item_key).cast("long").alias("id"), F.col("embedding").alias("embedding"), F.lit(None).cast("int").alias("_k"),
        F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("_task"),
    )
    rows = dealt.unionByName(everywhere).repartitionById(tasks, F.col("_task")).sortWithinPartitions(F.col("_k").isNull())
    return rows.select("id", "embedding", "_k").mapInArrow(
        _stream_items(exclude_self, item_block), "query_id long, rank int, item_id long, similarity double"
    )


def knn_ann(
    probes: DataFrame,
    index: DataFrame,
    k: int | Column = 100,
    query_key: str = "user_id",
    exclude_self: bool = False,
    query_block: int = 2048,
    item_block: int = 8192,
) -> DataFrame:
    """Top ``k`` per query over the index cells each query probes.

    ``probes`` has one row per (query, probed cell) with the query's embedding, as
    made by :func:`rankfold.operators.index.probe_cells`; ``index`` has
    ``(item_id, cell, embedding)``. The join is an equi-join on ``cell``.
    """
    q = _queries(probes, query_key, k)
    i = index.select(F.col("item_id").cast("long").alias("item_id"), "cell", "embedding")
    blocks = cogroup_blocks(
        q, i, ["cell"], ["query_id"], ["item_id"], top_k_block(exclude_self), BLOCK_SCHEMA, query_block, item_block
    )
    return merge_top_k(blocks)


def recall_at_k(approx: DataFrame, exact: DataFrame) -> DataFrame:
    """Per query: share of the exact list that the approximate list returned."""
    hits = exact.join(approx.select("query_id", "item_id"), ["query_id", "item_id"], "left_semi")
    n_hits = hits.groupBy("query_id").agg(F.count(F.lit(1)).alias("_h"))
    n_exact = exact.groupBy("query_id").agg(F.count(F.lit(1)).alias("_n"))
    return n_exact.join(n_hits, "query_id", "left").select(
        "query_id", (F.coalesce(F.col("_h"), F.lit(0)) / F.col("_n")).alias("recall")
    )
