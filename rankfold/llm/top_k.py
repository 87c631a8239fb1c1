"""Exact top-k search by inner product through global score histograms.

Queries are taken in blocks of a fixed size and scored against every candidate. The
first passes only count scores: each narrows, for every query, the interval that
holds its k-th best score, until a single value is left. The last pass keeps what
reaches that value and orders it. No task or group ever holds more than k rows of a
query, however many candidates tie.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfold.llm.landing import land

QUERY_BLOCK = 1024
BINS = 2048
CANDIDATE_ROWS = 2048


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows, cut or filled with zeros to ``width``."""
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    lengths = np.minimum(np.diff(offsets), width)
    out = np.zeros((len(column), width), np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, place] = values[offsets[:-1][row] + place]
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows; in doubles where they hold every sum."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


class QueryBlock:
    """Some queries with the interval that holds each one's k-th best score."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, reach: int, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.low = np.full(len(ids), -reach, np.int64)
        self.width = 2 * reach + 1
        self.above = np.zeros(len(ids), np.int64)

    @property
    def step(self) -> int:
        return -(-self.width // BINS)

    def scores(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Candidate ids, scores (queries x candidates), and which pairs count: a
        query isn't its own candidate."""
        for batch in batches:
            for at in range(0, len(batch), CANDIDATE_ROWS):
                part = batch.slice(at, CANDIDATE_ROWS)
                ids = part.column(0).to_numpy()
                yield ids, inner_products(self.vectors, _matrix(part.column(1), self.vectors.shape[1])), self.ids[:, None] != ids[None, :]

    def histogram(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of the task's scores in each query's interval, from the top bin
        down to where the task alone has k of them."""
        counts = np.zeros((len(self.ids), BINS), np.int64)
        for _, scores, valid in self.scores(batches):
            past = scores - self.low[:, None]
            query, row = np.nonzero(valid & (past >= 0) & (past < self.width))
            counts += np.bincount(query * BINS + past[query, row] // self.step, minlength=counts.size).reshape(counts.shape)
        better = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, found = np.nonzero((counts > 0) & (better < self.k))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(found), pa.array(counts[query, found])], names=["query", "bin", "n"])

    def refine(self, bins: DataFrame) -> None:
        """Narrow every interval to the bin that holds the k-th best score."""
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        total = bins.groupBy("query", "bin").agg(F.sum("n").alias("n")).withColumn("reached", F.sum("n").over(down))
        rows = total.where(F.col("reached") - F.col("n") < F.lit(self.k) - F.element_at(F.array(*map(F.lit, self.above.tolist())), F.col("query").cast("int") + 1))
        last = rows.groupBy("query").agg(F.min_by(F.struct("bin", (F.col("reached") - F.col("n")).alias("above"), "reached"), "bin").alias("x")).select("query", "x.*").toPandas()
        step, query = self.step, last["query"].to_numpy()
        full = last["reached"].to_numpy() + self.above[query] >= self.k
        self.low[query[full]] += last["bin"].to_numpy()[full] * step
        self.above[query[full]] += last["above"].to_numpy()[full]
        self.width = step

    def best(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The task's k best rows of each query among those that reach its value."""
        kept = np.zeros((3, 0), np.int64)
        for ids, scores, valid in self.scores(batches):
            query, row = np.nonzero(valid & (scores >= self.low[:, None]))
            kept = np.c_[kept, np.stack([query, ids[row], scores[query, row]])]
            kept = kept[:, np.lexsort((kept[1], -kept[2], kept[0]))]
            start = np.searchsorted(kept[0], kept[0], side="left")
            kept = kept[:, np.arange(kept.shape[1]) - start < self.k]
        yield pa.RecordBatch.from_arrays([pa.array(self.ids[kept[0]]), pa.array(kept[1]), pa.array(kept[2])], names=["query_id", "vec_id", "score"])


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` highest integer inner products of every query row with all other rows.

    ``vector`` is an array of long. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller key; a query with fewer
    candidates gets all of them. Rows whose key or vector is null take no part, rows
    with the query's own key are not its candidates, and a shorter vector counts as
    filled with zeros. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("is_query")).where("vec_id is not null and vector is not null")
    rows = land(rows, "vectors")
    largest, width = rows.select(F.max(F.aggregate("vector", F.lit(0).cast("long"), lambda m, x: F.greatest(m, F.abs(x)))), F.max(F.size("vector"))).first()
    reach = (largest or 0) ** 2 * (width or 0)
    queries, results = rows.where("is_query").toLocalIterator(), []
    candidates = rows.select("vec_id", "vector")
    while block := list(islice(queries, QUERY_BLOCK)):
        matrix = np.zeros((len(block), width), np.int64)
        for i, r in enumerate(block):
            matrix[i, : len(r.vector)] = r.vector
        state = QueryBlock(np.array([r.vec_id for r in block]), matrix, reach, k)
        while state.width > 1:
            state.refine(candidates.mapInArrow(state.histogram, "query long, bin long, n long"))
        results.append(land(candidates.mapInArrow(state.best, "query_id long, vec_id long, score long"), "nearest"))
    found = reduce(DataFrame.unionByName, results) if results else spark.createDataFrame([], "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
