"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.llm.landing import land


def _stars(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link the neighbours of every node to the least node around it: only larger
    neighbours (``upwards``), or only smaller ones and the node itself."""
    if upwards:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    near = edges.join(least, "a")
    if upwards:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``links`` (a, b)
    that isn't the least of its own component. Null ends and self-links are ignored.

    Every pass rewrites the links in the shared folder; their number never grows, and
    chains shrink by a constant factor each time.
    """
    edges = land(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, edges = now, land(_stars(_stars(edges, upwards=True), upwards=False), "links")
