"""Text columns inside Arrow tasks: bounded chunks, and words as numpy spans.

Tasks of this package receive whole documents, some of them very long. They work
through them in chunks of a few megabytes so that memory follows the chunk (or the
longest single document), not the partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones(1, np.uint64)


def chunks(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``limit`` text bytes each; a
    longer document forms a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def strings(column: pa.Array) -> list[str]:
    """Python strings, with null as the empty text."""
    return pc.fill_null(column, "").to_pylist()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset at which each row starts, with the
    total at the end. Null counts as empty."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        with np.errstate(over="ignore"):
            _POWERS = np.cumprod(np.r_[np.uint64(1), np.full(max(n, 2 * len(_POWERS)), _BASE, np.uint64)])
    return _POWERS[:n]


def byte_codes(seed: int = 7) -> np.ndarray:
    """A random 64-bit code per byte value."""
    return np.random.Generator(np.random.PCG64(seed)).integers(1, 2**63, 256, dtype=np.uint64)


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word: a longest run of bytes for which the table
    ``separator`` is false. Words never cross rows."""
    inside = ~separator[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.r_[False, inside[:-1]] if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.r_[inside[1:], False] if len(data) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        position = np.arange(len(data), dtype=np.int64)
        own = np.zeros(len(data), np.int64)
        own[starts] = starts
        local = position - np.maximum.accumulate(own)
        total = np.r_[np.uint64(0), np.cumsum(codes[data] * _powers(int(local.max()) + 1)[local], dtype=np.uint64)]
        return mix((total[ends] - total[starts]) + (ends - starts).astype(np.uint64))


def gather_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all elements of the given spans, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class IntIndex:
    """A hash table from non-negative integers to small values, searched for whole
    arrays at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = int(np.ceil(np.log2(max(2, len(keys))))) + 2
        self.key, self.value = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, -1, np.int32)
        slot, left, self.probes = self._slot(keys), np.arange(len(keys)), 0
        while len(left):
            free = left[self.key[slot[left]] < 0]
            at, first = np.unique(slot[free], return_index=True)
            self.key[at], self.value[at] = keys[free[first]], values[free[first]]
            left = np.setdiff1d(left, free[first], assume_unique=True)
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(_BASE)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of every key, or -1."""
        slot = self._slot(keys)
        found = self.key[slot]
        out = np.where(found == keys, self.value[slot], -1)
        left = np.flatnonzero((found != keys) & (found >= 0))
        for _ in range(self.probes):
            if not len(left):
                break
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)
            found = self.key[slot[left]]
            hit = found == keys[left]
            out[left[hit]] = self.value[slot[left[hit]]]
            left = left[~hit & (found >= 0)]
        return out
