"""Importance resampling: draw the documents that look most like a target text.

Word n-grams are hashed into buckets. How much more frequent a bucket is in the target
than in all documents is its gain, and a document's weight is the sum of its gains.
Gumbel noise from the document's key is added to it, so that taking the highest scores
draws without replacement in proportion to the weights.

The cutoff is found without sorting all scores: a quantile sketch brackets it, exact
counts outside the bracket prove that it lies inside or widen it, and only the bracket
is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rankfold.llm.arrow_text import chunks, utf8
from rankfold.llm.landing import land

BUCKETS = 10_000
#: Half the width of the first bracket, as a share of all scores.
BRACKET = 0.001
_PIECE = 1 << 20
#: A-Z in lower case; other ASCII characters than letters and digits become spaces.
_WORDS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def feature_buckets(text: bytes, longest: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and the buckets of all runs of 1 to ``longest`` words, in pieces
    of bounded size."""
    text, start, last = text.translate(_WORDS), 0, []
    while start < len(text):
        end = text.find(b" ", start + _PIECE)
        end = len(text) if end < 0 else end
        new = text[start:end].split()
        words, start = last + new, end
        found = [np.fromiter(map(crc32, new), np.uint32, len(new))]
        for size in range(2, longest + 1):
            own = words[max(0, len(last) - size + 1) :]
            runs = map(b" ".join, zip(*(own[i:] for i in range(size))))
            found.append(np.fromiter(map(crc32, runs), np.uint32))
        yield len(new), np.concatenate(found) % BUCKETS
        last = words[len(words) - longest + 1 :] if longest > 1 else []


def _texts(part: pa.RecordBatch, column: int) -> Iterator[bytes]:
    data, offsets = utf8(part.column(column))
    data = data.tobytes()
    return (data[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()))


def bucket_counts(docs: DataFrame, text: str = "text", longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task sends at most
    one row per bucket."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in chunks(batches):
            for one in _texts(part, 0):
                for _, found in feature_buckets(one, longest):
                    total += np.bincount(found, minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    rows = docs.select(F.col(text).alias("text")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for r in rows:
        counts[r.bucket] = r.n
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Log ratio of smoothed bucket frequencies, in thousandths, rounded down."""
    t_all, s_all = int(target.sum()) + BUCKETS, int(source.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for t, s in zip(target.tolist(), source.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text", longest: int = 1) -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight`` of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            rows = np.zeros((3, len(part)), np.int64)
            for i, one in enumerate(_texts(part, 1)):
                for words, found in feature_buckets(one, longest):
                    rows[:, i] += words, len(found), shared.value[found].sum()
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, rows)], names=[key, "n_words", "n_features", "weight"])

    chosen = docs.select(F.col(key), F.col(text).alias("text"))
    return chosen.mapInArrow(run, f"`{key}` {chosen.schema[0].dataType.simpleString()}, n_words long, n_features long, weight long")


def noise(key: str, seed: int) -> Column:
    """Gumbel noise in thousandths, from the key alone. A null key counts as empty."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    part = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((part + 0.5) / 4294967296.0)))


def ranked(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with their ``rank`` by falling score, ties by key with null last. Each
    range of scores is numbered in its own task, from the size of the ranges before."""
    order = [F.desc("score"), F.asc_nulls_last(key)]
    parts = land(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "score-ranges")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier"))
    number = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.join(F.broadcast(sizes), "part").withColumn("rank", number + F.col("earlier")).drop("part", "earlier")


def _from_cutoff(scores: DataFrame, key: str, total: int, wanted: int) -> Column:
    """Whether a row is among the ``wanted`` first of ``total`` rows, or a copy of the
    last of them."""
    share, width = 1 - wanted / total, BRACKET
    while True:
        edges = [max(0.0, share - width), min(1.0, share + width)]
        low, high = scores.select(F.percentile_approx("score", edges, int(10 / BRACKET))).first()[0]
        above, inside = scores.select(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            break
        width *= 8
    last = ranked(scores.where(F.col("score").between(low, high)), key).where(F.col("rank") == wanted - above).first()
    tied = F.lit(True) if last[key] is None else F.coalesce(F.col(key) <= F.lit(last[key]), F.lit(False))
    return (F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & tied)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, longest: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those most
    like the texts of ``target`` with higher chance.

    Returns ``key``, ``n_features``, ``weight``, ``score`` and ``rank``: 1, 2, 3... for
    drawn documents, in the order of falling scores with ties to the smaller key, and
    null for all others. Texts that are null or have no words weigh 0. Every input row
    gives one row; copies of a row take ranks of their own. Without target texts every
    bucket is equally likely there. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(target, text, longest), bucket_counts(docs, text, longest))
    weighed = land(weigh(docs, gains, key, text, longest).withColumn("score", F.col("weight") + noise(key, seed)), "scores")
    able = F.col("n_words") >= least_words
    total = weighed.where(able).count()
    wanted = total * percent // 100
    columns = [key, "n_features", "weight", "score", "rank"]
    if not wanted:
        return weighed.withColumn("rank", F.lit(None).cast("long")).select(*columns)
    drawn = able & _from_cutoff(weighed.where(able).select(key, "score"), key, total, wanted)
    first = ranked(weighed.where(drawn), key).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return first.select(*columns).union(weighed.where(~drawn).withColumn("rank", F.lit(None).cast("long")).select(*columns))
