"""Removal of passages that already stand in an earlier document.

Every string of ``LENGTH`` bytes that two documents share has to be found, wherever it
stands. Sorting all suffixes would do it, at many times the size of the text. Instead
a cover of positions is sampled so that equal strings always have a sampled position
at the same offset. The sampled places are named by their next bytes; only names that
several documents share go on. Their surroundings are then sorted together, adjacent
equal prefixes are compared for every offset, and that decides for all the strings
that contain the sampled position.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.llm.arrow_text import byte_codes, chunks, mix, utf8
from rankfold.llm.landing import land

LENGTH = 50
NAME = 20
OFFSETS = LENGTH - NAME + 1
AROUND = OFFSETS - 1 + LENGTH
_CODES = byte_codes()
_TURN = np.uint64(0x9E3779B97F4A7C15)


def _sliding(x: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x, done = best(x[: len(x) - step], x[step:]), done + step
    return x


def _names(data: np.ndarray) -> np.ndarray:
    """A hash of the ``NAME`` bytes from every position, built up by doubling."""
    parts, size, h = {1: _CODES[data]}, 1, None
    with np.errstate(over="ignore"):
        while size * 2 <= NAME:
            x = parts[size]
            size *= 2
            parts[size] = mix(x[: max(0, len(x) - size // 2)] * _TURN + x[size // 2 :])
        at = 0
        for size in sorted(parts, reverse=True):
            if at + size <= NAME:
                x = parts[size][at:]
                h = x if h is None else mix(h[: len(x)] * _TURN + x[: len(h)])
                at += size
    return h[: max(0, len(data) - NAME + 1)]


def sampled_positions(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions, their row and their name: all positions whose name has the
    least hash in some string of ``LENGTH`` bytes around them."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    names = _names(data)
    order = (names >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = _sliding(order, OFFSETS, np.minimum)
    for end in offsets[1:-1]:
        least[max(0, end - LENGTH + 1) : end] = 0
    reach = np.zeros(len(order) + OFFSETS - 1, np.uint32)
    reach[OFFSETS - 1 : OFFSETS - 1 + len(least)] = least
    at = np.flatnonzero(_sliding(reach, OFFSETS, np.maximum) == order)
    return at, np.searchsorted(offsets, at, side="right") - 1, names[at]


def first_offsets(names: np.ndarray, keys: np.ndarray, around: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by key: a bit per offset at which the string around a row also
    surrounds the same name in a row with a smaller key, and a bit per offset at which
    the row is the first with its string."""
    total = [np.zeros(len(names), np.uint64)]
    repeated, fresh = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    with np.errstate(over="ignore"):
        for i in range(AROUND):
            total.append(total[-1] * _TURN + _CODES[around[:, i]])
        power = np.uint64(pow(int(_TURN), LENGTH, 1 << 64))
        for offset in range(OFFSETS):
            rows = np.flatnonzero((least <= offset) & (offset <= most))
            if not len(rows):
                continue
            string = mix(total[offset + LENGTH][rows] - total[offset][rows] * power + names[rows])
            order = np.argsort(string, kind="stable")
            new = np.r_[True, string[order[1:]] != string[order[:-1]]]
            first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
            later = keys[rows[order]] > keys[rows[first]]
            repeated[rows[order[later]]] |= 1 << offset
            fresh[rows[order[new]]] |= 1 << offset
    return repeated, fresh


def _around(data: np.ndarray, offsets: np.ndarray, at: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes around each position and the offsets whose string lies in its row."""
    begin = at - (OFFSETS - 1)
    index = begin[:, None] + np.arange(AROUND)
    found = data[np.clip(index, 0, len(data) - 1)]
    return found, np.maximum(offsets[row] - begin, 0), np.minimum(offsets[row + 1] - LENGTH - begin, OFFSETS - 1)


def _shared_names(texts: DataFrame) -> DataFrame:
    """Per document the sampled names that other documents have too."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, limit=1 << 20):
            _, row, names = sampled_positions(*utf8(part.column(1)))
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), part.column(0).take(pa.array(row))], names=["name", "key"])

    def shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by name and key. Of a name that goes on in the next batch
        only its first key is held back until a second one appears."""
        name, first, told = None, None, False
        for batch in batches:
            names, keys = (c.to_numpy() for c in batch.columns)
            if not len(names):
                continue
            start = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
            run = np.cumsum(np.r_[False, names[1:] != names[:-1]])
            several = keys[np.r_[start[1:], len(keys)] - 1] != keys[start]
            if names[0] == name:
                several[0] |= told or keys[0] != first
            new = np.r_[True, (names[1:] != names[:-1]) | (keys[1:] != keys[:-1])] & several[run]
            if names[0] == name and several[0] and not told:
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([first])], names=["name", "key"])
            yield pa.RecordBatch.from_arrays([pa.array(names[new]), pa.array(keys[new])], names=["name", "key"])
            if names[-1] != name or len(start) > 1:
                first = keys[start[-1]]
            name, told = names[-1], bool(several[-1])

    names = texts.mapInArrow(run, "name long, key long")
    return names.repartition("name").sortWithinPartitions("name", "key").mapInArrow(shared, "name long, key long")


def _repeated_strings(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Sampled positions with the offsets at which they stand in a repeated string."""

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, limit=1 << 20):
            data, offsets = utf8(part.column(1))
            at, row, found = sampled_positions(data, offsets)
            wanted = part.column(2)
            lengths = np.diff(wanted.offsets.to_numpy())
            of = np.repeat(np.arange(len(part)), lengths).astype(np.uint64)
            pairs = np.sort(mix(wanted.flatten().to_numpy().view(np.uint64) + of * _TURN))
            own = mix(found + row.astype(np.uint64) * _TURN)
            keep = pairs[np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)] == own
            at, row, found = at[keep], row[keep], found[keep]
            around, least, most = _around(data, offsets, at, row)
            cells = pa.FixedSizeBinaryArray.from_buffers(pa.binary(AROUND), len(at), [None, pa.py_buffer(np.ascontiguousarray(around))]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), part.column(0).take(pa.array(row)), pa.array((at - offsets[row]).astype(np.int64)), pa.array((least * 64 + most).astype(np.int32)), cells], names=["name", "key", "at", "inside", "around"])

    def decide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by name and key. Of the name that goes on in the next
        batch only rows that brought a new string are held."""
        held = None
        for batch in batches:
            name, key, at, inside = (batch.column(i).to_numpy() for i in range(4))
            around = utf8(batch.column(4))[0].reshape(-1, AROUND)
            before = 0
            if held is not None and len(name):
                before = len(held[0]) if held[0][0] == name[0] else 0
                if before:
                    name, key, at, inside, around = (np.concatenate(x) for x in zip(held, (name, key, at, inside, around)))
            if not len(name):
                continue
            repeated, fresh = first_offsets(name.view(np.uint64), key, around, inside // 64, inside % 64)
            hit = np.flatnonzero(repeated[before:]) + before
            yield pa.RecordBatch.from_arrays([pa.array(key[hit]), pa.array(at[hit]), pa.array(repeated[hit])], names=["key", "at", "offsets"])
            last = (name == name[-1]) & (fresh > 0)
            held = tuple(x[last] for x in (name, key, at, inside, around)) if last.any() else None

    wanted = names.groupBy("key").agg(F.collect_list("name").alias("names"))
    rows = texts.join(wanted, "key").select("key", "text", "names").mapInArrow(places, "name long, key long, at long, inside int, around binary")
    return rows.repartition("name").sortWithinPartitions("name", "key").mapInArrow(decide, "key long, at long, offsets long")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte covered by a ``LENGTH``-byte string that also starts in a
    document with a smaller key; all strings are judged on the input.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (longest removed runs) and
    ``kept``, the remaining bytes in one piece. Null texts are empty. Keys are integers
    and name one text each; rows with a null key keep everything and take nothing from
    others. Other columns are ignored.
    """
    own = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = own.where("key is not null")
    names = land(_shared_names(texts), "shared-names")
    found = land(_repeated_strings(texts, names), "repeated-strings")
    spans = found.groupBy("key").agg(F.collect_list(F.struct("at", "offsets")).alias("found"))
    rows = own.join(spans, "key", "left").select("key", "text", "found")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            data, offsets = utf8(part.column(1))
            lengths = np.diff(part.column(2).offsets.to_numpy())
            places = part.column(2).flatten()
            at, bits = (places.field(i).to_numpy() for i in range(2))
            begin = offsets[:-1][np.repeat(np.arange(len(part)), lengths)] + at - (OFFSETS - 1)
            change = np.zeros(len(data) + 1, np.int64)
            for offset in range(OFFSETS):
                starts = begin[(bits >> offset) & 1 == 1] + offset
                np.add.at(change, starts, 1)
                np.add.at(change, starts + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            opens = gone & ~np.r_[False, gone[:-1]]
            opens[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
            total = lambda x: np.diff(np.r_[0, np.cumsum(x)][offsets])
            removed = total(gone)
            kept = np.r_[0, np.cumsum(np.diff(offsets) - removed)].astype(np.int32)
            rest = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(offsets)), pa.array(removed), pa.array(total(opens)), rest], names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary")
