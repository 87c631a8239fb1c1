"""Passages that repeat themselves: runs of words with a short period.

Every run is found from its Lyndon root, the rotation of its period that is smallest
in some order of the words. Sorting suffixes only by their longest Lyndon prefix, which
is the first phase of a linear suffix sorter, gives all these roots: positions end up in
one group exactly if their longest Lyndon prefixes are the same words. A root that is
followed by copies of itself therefore shows as equal groups one period apart, and
comparing the words before the first and after the last copy extends it to the whole
run. Each run shows under the given order of the words or under its reverse.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.llm.arrow_text import byte_codes, chunks, mix, span_hashes, utf8, word_spans

LEAST_LENGTH = 6
LEAST_REPEATS = 4
_CODES = byte_codes()
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def lyndon_groups(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group and length of the longest Lyndon word that starts at every position.

    ``symbols`` are numbers from 0 without gaps. Groups are taken from the highest to
    the lowest. A group's members can grow no more; each is appended to the closest
    earlier position of a lower group, which moves up to a new group just above its own.
    """
    group, n = symbols.tolist(), len(symbols)
    members: list[list[int]] = [[] for _ in range(max(group, default=-1) + 1)]
    for i, g in enumerate(group):
        members[g].append(i)
    lower, upper = list(range(-1, len(members) - 1)), [*range(1, len(members)), -1]
    before, length, done = list(range(-1, n - 1)), [1] * n, bytearray(n)
    now = len(members) - 1
    while now >= 0:
        own = [i for i in members[now] if group[i] == now]
        for i in own:
            done[i] = 1
        grown: dict[int, int] = {}
        for i in own:
            p = before[i]
            while p >= 0 and done[p]:
                p = before[p]
            before[i] = p
            if p >= 0:
                grown[p] = grown.get(p, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for p, times in grown.items():
            length[p] += times * length[own[0]]
            moved.setdefault((group[p], times), []).append(p)
        for old, times in sorted(moved, reverse=True):
            new, above = len(members), upper[old]
            members.append(moved[old, times])
            lower.append(old)
            upper.append(above)
            upper[old] = new
            lower[above] = new
            for p in members[new]:
                group[p] = new
        now = lower[now]
    return np.array(group, np.int64), np.array(length, np.int64)


def _same(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements are equal."""
    n = min(len(left), len(right))
    other = np.flatnonzero(left[:n] != right[:n])
    return int(other[0]) if len(other) else n


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs that are at least ``LEAST_LENGTH`` words and
    ``LEAST_REPEATS`` periods long, in order."""
    symbols, found = np.unique(words, return_inverse=True)[1], set()
    for order in (symbols, symbols.max(initial=0) - symbols):
        group, period = lyndon_groups(order)
        at = np.arange(len(group))
        after, before = at + period, at - period
        again = (after < len(group)) & (group[np.minimum(after, len(group) - 1)] == group)
        first = again & ~((before >= 0) & (group[before] == group))
        for start in np.flatnonzero(first & again[np.minimum(after, len(group) - 1)]).tolist():
            p = int(period[start])
            end = start + p
            while again[end]:
                end += p
            end += p
            end += _same(words[end : end + p], words[end - p : end])
            start -= _same(words[max(0, start - p) : start][::-1], words[start : start + p][::-1])
            if end - start >= max(LEAST_LENGTH, LEAST_REPEATS * p):
                found.add((start, end - start, p))
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_parts(words: np.ndarray, row: np.ndarray) -> list[tuple[int, int]]:
    """Stretches that hold all runs. Three words in sequence inside a run stand in it at
    least ``LEAST_REPEATS`` - 1 times, so words in no such triple are cut out, and the
    rest is looked at again piece by piece. More passes would only save more work."""
    part, index = row.astype(np.uint64), np.arange(len(words))
    for _ in range(3):
        own = words[index]
        triple = np.flatnonzero((part[2:] == part[:-2]) & (index[2:] == index[:-2] + 2))
        with np.errstate(over="ignore"):
            keys = mix(mix(mix(part[triple] + own[triple]) + own[triple + 1]) + own[triple + 2])
        _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
        often = triple[count[which] >= LEAST_REPEATS - 1]
        inside = np.zeros(len(own), bool)
        for i in range(3):
            inside[often + i] = True
        index, part = index[inside], part[inside]
        if not len(index):
            return []
        new = np.r_[True, (np.diff(index) > 1) | (part[1:] != part[:-1])]
        part = np.cumsum(new).astype(np.uint64)
    cuts = np.r_[np.flatnonzero(new), len(index)]
    return [(int(index[a]), int(index[b - 1]) + 1) for a, b in zip(cuts[:-1], cuts[1:]) if b - a >= LEAST_LENGTH]


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All runs of every whole text, and the text with each run cut to its first period.

    Words are separated by ASCII white space. Returns ``key``, ``n_words``, ``runs``
    (start, length, period; numbered from word 0, by start and then period) and ``kept``,
    the words that stay, joined by single spaces, as UTF-8 bytes. A word goes if any run
    holds it after that run's first period. Null texts and texts without words have no
    runs and give an empty ``kept``. Every input row gives one row; other columns are
    ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            data, offsets = utf8(part.column(1))
            starts, ends, row = word_spans(data, offsets, _SPACE)
            words = span_hashes(data, starts, ends, _CODES)
            first = np.searchsorted(row, np.arange(len(part) + 1))
            runs = [(a + s, n, p) for a, b in repetitive_parts(words, row) for s, n, p in find_runs(words[a:b])]
            start, length, period = np.array(runs, np.int64).reshape(-1, 3).T
            gone = np.zeros(len(words) + 1, np.int64)
            np.add.at(gone, start + period, 1)
            np.add.at(gone, start + length, -1)
            stay = np.flatnonzero(np.cumsum(gone[:-1]) == 0)

            more = np.r_[row[stay[1:]] == row[stay[:-1]], np.zeros(min(1, len(stay)), bool)]
            edge = np.zeros(len(data) + 1, np.int8)
            edge[starts[stay]] += 1
            edge[ends[stay] + more] -= 1
            kept = np.cumsum(edge[:-1], dtype=np.int8) > 0
            spaced = data.copy()
            spaced[ends[stay[more]]] = 32
            bounds = np.r_[0, np.cumsum(kept)][offsets].astype(np.int32)
            left = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(bounds), pa.py_buffer(spaced[kept])])

            of = row[start] if len(start) else start
            fields = pa.StructArray.from_arrays([pa.array(start - first[of]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(part) + 1)).astype(np.int32)), fields)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(first)), lists, left], names=[key, "n_words", "runs", "kept"])

    chosen = docs.select(F.col(key), F.col(text).alias("text"))
    return chosen.mapInArrow(run, f"`{key}` {chosen.schema[0].dataType.simpleString()}, n_words long, runs array<struct<start:long,length:long,period:long>>, kept binary")
