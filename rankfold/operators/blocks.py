"""Blocked all-against-all work between query vectors and item vectors.

Rows on both sides carry group columns (a whole catalogue is one group; an index
cell or a training batch is another). Inside each group, queries and items are
hashed into sub-blocks whose sizes are bounded by ``query_block`` and
``item_block``; query rows are copied to every item sub-block of their group and
item rows to every query sub-block. Each (group, query block, item block) then
meets in one Arrow call that does the matrix work in NumPy and returns a bounded
number of rows per query, never the full score matrix. A hot group only adds
blocks, so no task holds more than ``query_block x item_block`` scores.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def vectors_of(table: pa.Table, column: str) -> np.ndarray:
    """A list<float> column as an ``(n, d)`` float64 matrix."""
    col = table.column(column).combine_chunks()
    n = len(col)
    if n == 0:
        return np.zeros((0, 0))
    flat = np.asarray(col.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
    return flat.reshape(n, -1)


def cogroup_blocks(
    queries: DataFrame,
    items: DataFrame,
    group_cols: list[str],
    query_key: list[str],
    item_key: list[str],
    block_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: T.StructType | str,
    query_block: int = 2048,
    item_block: int = 8192,
) -> DataFrame:
    """Run ``block_fn(query_rows, item_rows)`` on every block pair of every group
    present on both sides. Without group columns all rows are one group."""
    # Fresh column identities, so both sides may come from the same DataFrame.
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])
    items = items.select(*[F.col(c).alias(c) for c in items.columns])
    if group_cols:
        nq = queries.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_nq"))
        ni = items.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_ni"))
        sizes = nq.join(ni, group_cols).select(
            *group_cols,
            F.ceil(F.col("_nq") / F.lit(query_block)).cast("int").alias("_nqb"),
            F.ceil(F.col("_ni") / F.lit(item_block)).cast("int").alias("_nib"),
        )
        queries, items = queries.join(sizes, group_cols), items.join(sizes, group_cols)
    else:
        sizes = {"_nqb": F.lit(max(1, -(-queries.count() // query_block))), "_nib": F.lit(max(1, -(-items.count() // item_block)))}
        queries, items = queries.withColumns(sizes), items.withColumns(sizes)
    q = (
        queries.withColumn("_qb", F.pmod(F.xxhash64(*query_key), F.col("_nqb")).cast("int"))
        .withColumn("_ib", F.explode(F.sequence(F.lit(0), F.col("_nib") - 1)))
        .drop("_nqb", "_nib")
    )
    i = (
        items.withColumn("_ib", F.pmod(F.xxhash64(*item_key), F.col("_nib")).cast("int"))
        .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.col("_nqb") - 1)))
        .drop("_nqb", "_nib")
    )
    keys = [*group_cols, "_qb", "_ib"]
    return q.groupBy(*keys).cogroup(i.groupBy(*keys)).applyInArrow(block_fn, schema)
