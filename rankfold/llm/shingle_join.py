"""Jaccard self-join of documents on word n-grams by T-occurrence search.

Two sets that are similar enough share at least T shingles. Shingles are ordered
from rare to frequent. Among the n - T + L rarest shingles of each set the two must
already share L, so only these short inverted lists are merged by counting. The long
lists of frequent shingles are never read: candidates that reach L are finished by
searching one sorted set for the shingles of the other.

Large groups of near copies would still give all pairs of a list. Copies with equal
sets are one entry. Then each list first compares all its entries with one hub, several
times over: at first with the set that has most shared shingles, the likeliest original
of its copies, then with others. What such links connect needs no further comparison.
Pairs that are not yet known to be connected meet in the end, where their place in a
list still allows it and their parities don't rule it out.

Parities are 512 bits a set: whether an even or odd number of its shingles falls into
each part of the hash range. Where two sets differ in a bit they differ in a shingle, so
sets with too many different bits can't be similar enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfold.llm.arrow_text import byte_codes, chunks, mix, span_hashes, utf8, word_spans
from rankfold.llm.components import connected_components
from rankfold.llm.landing import land

COUNTER_BITS = 22
SHARED_RARE = 3
HUB_ROUNDS = 3
PARITIES = [f"p{i}" for i in range(8)]
#: Documents whose keys are broadcast to read them again; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000
#: Text bytes hashed at a time; the arrays of a chunk take about 60 times as much.
CHUNK = 1 << 20

_CODES = byte_codes()
_CODES[65:91] = _CODES[97:123]
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles of ``size`` words, with
    ASCII letters in lower case. A text with fewer words is one shingle; one without
    words has none."""
    data, offsets = utf8(texts)
    starts, ends, row = word_spans(data, offsets, _SPACE)
    words = span_hashes(data, starts, ends, _CODES)
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    with np.errstate(over="ignore"):
        total = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i in range(size):
            total = mix(total + words[i : i + len(total)] + np.uint64(i + 1))
        out = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= size:
                found = np.sort(total[a : b - size + 1])
                out.append(found[np.r_[True, found[1:] != found[:-1]]])
            else:
                short = np.uint64(b - a)
                for w in words[a:b]:
                    short = mix(np.array([short * np.uint64(31) + w]))[0]
                out.append(np.array([short] if b > a else [], np.uint64))
    return out


def _set_id(found: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def _parities(found: np.ndarray) -> np.ndarray:
    """64 bits of parity for each of ``PARITIES``."""
    odd = np.bincount((found >> np.uint64(55)).astype(np.int64), minlength=64 * len(PARITIES)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _map_sets(docs: DataFrame, size: int, rows: Callable, schema: str) -> DataFrame:
    """Rows that ``rows`` makes of the keys and shingle sets of each chunk."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, limit=CHUNK):
            yield rows(part.column(0), shingle_sets(part.column(1), size))

    return docs.mapInArrow(run, schema)


def frequency_order(docs: DataFrame, size: int) -> np.ndarray:
    """Logarithmic document counts of shingles, by the leading bits of their hash.

    Tasks report only counters that stand out from their own noise. The order decides
    how much work the join has, never what it finds.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int32)
        for part in chunks(batches, limit=CHUNK):
            found = np.concatenate([*shingle_sets(part.column(1), size), np.zeros(0, np.uint64)])
            place, n = np.unique(found >> np.uint64(64 - COUNTER_BITS), return_counts=True)
            counts[place.astype(np.int64)] += n.astype(np.int32)
        high = np.flatnonzero(counts > 2 + counts.mean() + 3 * counts.std() ** 0.5)
        yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(counts[high].astype(np.int64))], names=["place", "n"])

    rows = docs.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    order = np.zeros(1 << COUNTER_BITS, np.uint8)
    order[rows["place"].to_numpy(np.int64)] = 1 + 4 * np.log2(rows["n"].to_numpy(float))
    return order


def _rare_lists(docs: DataFrame, size: int, percent: int, order: np.ndarray) -> DataFrame:
    """Inverted lists of each distinct set's rarest shingles: ``shingle``, ``sid``, and
    how many shingles of the set come from this one on (``onward``), in order from rare
    to frequent."""
    shared = docs.sparkSession.sparkContext.broadcast(order)

    def rows(_: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        kept, about = [np.zeros(0, np.uint64)], [np.zeros((2, 0), np.int64)]
        for found in filter(len, sets):
            least = -(-len(found) * percent // 100)
            rank = (shared.value[(found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (found >> np.uint64(8))
            short = found[np.argsort(rank, kind="stable")[: len(found) - least + min(SHARED_RARE, least)]]
            kept.append(short)
            about.append(np.stack([np.full(len(short), _set_id(found)), len(found) - np.arange(len(short))]))
        sid, onward = np.concatenate(about, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(kept).view(np.int64)), pa.array(sid), pa.array(onward.astype(np.int32))], names=["shingle", "sid", "onward"])

    return _map_sets(docs, size, rows, "shingle long, sid long, onward int")


def _overlap(percent: int) -> Column:
    """The shingles that two sets of sizes ``n`` and ``m`` must share."""
    return F.ceil(percent * (F.col("n") + F.col("m")) / (100 + percent) - F.lit(1e-6))


def _reachable(common: Column, percent: int) -> Column:
    """Whether sets that share ``common`` short lists can be similar enough: their
    sizes must allow it, and their long lists hold only so many more matches."""
    least = F.ceil(percent * F.greatest("n", "m") / 100 - F.lit(1e-6))
    return (F.least("n", "m") >= least) & (common >= _overlap(percent) - least + F.least(F.lit(SHARED_RARE), least))


def _alike(percent: int) -> Column:
    """Whether the parities of two sets (``p0`` and ``q0`` on) differ in no more bits
    than sets may differ in shingles."""
    different = reduce(Column.__add__, (F.bit_count(F.col(p).bitwiseXOR(F.col(_other(p)))) for p in PARITIES))
    return different <= F.col("n") + F.col("m") - 2 * _overlap(percent)


def _other(parity: str) -> str:
    return parity.replace("p", "q")


def _as_other(sets: DataFrame) -> DataFrame:
    """The columns of ``sets`` under the names that they have for a pair's first set."""
    names = {"sid": "a", "n": "m", "shares": "most", "label": "other", "onward": "after"} | {p: _other(p) for p in PARITIES}
    return sets.withColumnsRenamed(names)


def _hub_pairs(lists: DataFrame, sets: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs (a, b) of each list's hub and the sets in it that can be similar enough and
    aren't yet connected to it. On the first turn the sets with most shared lists are
    hubs of all their lists; later every list draws its own."""
    about = ("sid", "n", "shares", "label")
    entries = lists.select("shingle", "sid").join(sets.select(*about), "sid")
    order = F.xxhash64("sid", "shingle", F.lit(turn)) if turn else F.col("shares")
    hubs = entries.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max(F.struct(order.alias("order"), *about)).alias("hub"))
    hubs = _as_other(hubs.where("low != high").select("shingle", *(f"hub.{c}" for c in about)))
    met = entries.join(hubs, "shingle").where((F.col("sid") != F.col("a")) & (F.col("label") != F.col("other")) & _reachable(F.least("shares", "most"), percent))
    pairs = met.groupBy("a", "sid").agg(F.count("*").alias("common"))
    size = sets.select("sid", "n", *PARITIES)
    both = pairs.join(size, "sid").join(_as_other(size), "a").where(_alike(percent))
    return (both if turn else both.where(_reachable(F.col("common"), percent))).select("a", F.col("sid").alias("b"))


def _open_pairs(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that aren't connected yet and can be similar enough.

    The first shingle that such a pair shares stands so early in both sets that the
    whole overlap can follow. Pairs meet only in lists where that holds, so most sets
    that fall short never meet, however many lists they share. In each list, sets
    outside its largest connected part meet all others; those inside don't meet again.
    """
    entries = lists.join(sets.select("sid", "label"), "sid")
    parts = entries.groupBy("shingle", "label").count().groupBy("shingle").agg(F.count("*").alias("parts"), F.max_by("label", F.struct("count", "label")).alias("main"))
    entries = land(lists.join(parts.where("parts > 1").select("shingle", "main"), "shingle").join(sets, "sid"), "open-lists")
    outside = _as_other(entries.where("label != main").drop("main"))
    once = (F.col("label") == F.col("main")) | (F.col("sid") > F.col("a"))
    early = F.least("onward", "after") >= _overlap(percent)
    met = entries.join(outside, "shingle").where((F.col("label") != F.col("other")) & once & early & _reachable(F.least("shares", "most"), percent) & _alike(percent))
    return met.select(F.least("a", "sid").alias("a"), F.greatest("a", "sid").alias("b")).distinct()


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("sid")).union(pairs.select(F.col("b").alias("sid"))).distinct()


def _sharing_enough(pairs: DataFrame, lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are in enough short lists together. A set's short lists are
    a small part of it, so this spares most whole sets the way to a task."""
    short = lists.join(_ends(pairs), "sid", "left_semi").groupBy("sid").agg(F.collect_list("shingle").alias("short"))
    short = short.join(sets.select("sid", "n"), "sid")
    both = pairs.join(short.toDF("a", "left", "n"), "a").join(short.toDF("b", "right", "m"), "b")
    return both.where(_reachable(F.size(F.array_intersect("left", "right")), percent)).select("a", "b")


def _verify(pairs: DataFrame, lists: DataFrame, docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose similarity is high enough. Only documents that
    stand for a candidate are read again."""
    pairs = land(pairs, "met-pairs")
    pairs = land(_sharing_enough(pairs, lists, sets, percent), "candidates", instead_of=pairs)
    wanted = _ends(pairs)
    keys = land(wanted.join(sets, "sid").select(F.col("first").alias("key")), "candidate-keys")
    again = docs.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, "key", "left_semi")

    def rows(_: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["sid", "shingles"])

    found = _map_sets(again, size, rows, "sid long, shingles array<long>").dropDuplicates(["sid"])
    found = land(found.join(wanted, "sid", "left_semi"), "sets")
    both = pairs.join(found.toDF("a", "left"), "a").join(found.toDF("b", "right"), "b")

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i in range(len(batch)):
                left, right = (batch.column(c)[i].values.to_numpy().view(np.uint64) for c in (2, 3))
                at = np.minimum(np.searchsorted(right, left), len(right) - 1)
                both = int((right[at] == left).sum())
                keep[i] = 100 * both >= percent * (len(left) + len(right) - both)
            yield batch.select([0, 1]).filter(pa.array(keep))

    return land(both.select("a", "b", "left", "right").mapInArrow(probe, "a long, b long"), "links", instead_of=found)


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` / 100, directly or through other documents.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest key of the
    group. Null, empty and wordless texts have no shingles and stand alone. Rows with a
    null key link nothing; they take the group of documents with the same shingles, or
    null. Every input row gives one row; other columns are ignored. Sets are compared
    by 64-bit hashes of their shingles.
    """
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    named = own.where("key is not null")

    def profile(keys: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        parities = np.array([_parities(s) for s in sets], np.int64).reshape(-1, len(PARITIES)).T
        return pa.RecordBatch.from_arrays([keys, pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_id(s) for s in sets], pa.int64()), *map(pa.array, parities)], names=["key", "n", "sid", *PARITIES])

    schema = ", ".join([f"key {own.schema[0].dataType.simpleString()}, n long, sid long", *(f"{p} long" for p in PARITIES)])
    profiles = land(_map_sets(own, size, profile, schema), "profiles")
    classes = profiles.where("n > 0 and key is not null").groupBy("sid").agg(F.min("key").alias("first"), *(F.first(c).alias(c) for c in ("n", *PARITIES)))
    classes = land(classes, "classes")

    lists = land(_rare_lists(named, size, percent, frequency_order(named, size)).distinct(), "lists")
    entries = lists.withColumn("entries", F.count("*").over(Window.partitionBy("shingle")))
    lists = land(entries.where("entries > 1").drop("entries"), "shared-lists", instead_of=lists)
    sets = land(classes.join(lists.groupBy("sid").agg(F.count("*").alias("shares")), "sid").withColumn("label", F.col("sid")), "listed-sets")

    links = []
    for turn in range(HUB_ROUNDS):
        links.append(_verify(_hub_pairs(lists, sets, percent, turn), lists, named, classes, size, percent))
        label = connected_components(reduce(DataFrame.union, links)).toDF("sid", "part")
        sets = land(sets.join(label, "sid", "left").withColumn("label", F.coalesce("part", "sid")).drop("part"), "listed-sets", instead_of=sets)
    links.append(_verify(_open_pairs(lists, sets.drop("first"), percent), lists, named, classes, size, percent))

    ends = reduce(DataFrame.union, links).join(classes.select(F.col("sid").alias("a"), F.col("first").alias("first_a")), "a")
    ends = ends.join(classes.select(F.col("sid").alias("b"), F.col("first").alias("first_b")), "b")
    groups = connected_components(ends.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    whole = classes.join(groups.toDF("first", "component"), "first", "left").select("sid", F.coalesce("component", "first").alias("component_id"))
    return profiles.join(whole, "sid", "left").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
