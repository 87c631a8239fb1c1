"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

Pieces never reach across the start of a word, so texts are cut into words and each
distinct word of a task is encoded once. All new words of a chunk are merged
together: their symbols lie in one flat array, every round finds the best pair of
each word, merges its occurrences from the left, and closes the gaps, until no pair
is left in any word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.llm.arrow_text import IntIndex, chunks, gather_spans, strings

SPACE = "▁"
MAX_REMEMBERED_WORDS = 400_000
_NONE = np.iinfo(np.int32).max


class PieceTable:
    """The vocabulary of one BPE model as arrays: the id of every single character,
    a hash table of mergeable pairs with their ranks, and the bytes of every piece.

    A rank is the place of the merged piece by score, with equal ranks for equal
    scores. ``alone`` marks pieces which can at once take part in an equal or
    better merge; only the leftmost of them merges in a round.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size, self.end_id = sp.get_piece_size(), sp.eos_id()
        every = [sp.id_to_piece(i) for i in range(self.size)]
        plain = {p: i for i, p in enumerate(every) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))}
        if any(SPACE in p.lstrip(SPACE) for p in plain):
            raise ValueError("pieces of this model reach across words")
        self.breaks = "" if any("\n" in p for p in plain) else "\n"
        self.char_id = np.full(0x110000, -1, np.int32)
        self.byte_id = np.zeros(256, np.int32)
        content = [b""] * self.size
        for i, p in enumerate(every):
            if sp.is_byte(i):
                self.byte_id[int(p[3:5], 16)] = i
                content[i] = bytes([int(p[3:5], 16)])
        for p, i in plain.items():
            content[i] = p.replace(SPACE, " ").encode()
            if len(p) == 1:
                self.char_id[ord(p)] = i
        scores = np.array([sp.get_score(i) for i in range(self.size)])
        rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        pairs = [(plain[p[:k]], plain[p[k:]], i) for p, i in plain.items() for k in range(1, len(p)) if p[:k] in plain and p[k:] in plain]
        left, right, made = (np.array(x, np.int64) for x in zip(*pairs))
        self.alone = np.zeros(self.size, bool)
        for part in (left, right):
            self.alone[part[rank[made] <= rank[part]]] = True
        self.rank = rank
        self.pairs = IntIndex(left * self.size + right, made)
        self.length = np.array([len(x) for x in content], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.content = np.frombuffer(b"".join(content), np.uint8)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols forms, or -1."""
        known = (left < self.size) & (right < self.size)
        return np.where(known, self.pairs.find(np.where(known, left * self.size + right, -2)), -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all (non-empty) words in a row, and the number of ids of each."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        known = self.char_id[points]
        symbol = np.where(known >= 0, known, self.size + points)
        made = self._pairs(symbol, word, np.arange(len(symbol)))
        done_symbol, done_word = [], []
        while len(symbol):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[first, len(word)])
            rank = np.where(made >= 0, self.rank[made], _NONE)
            best = np.minimum.reduceat(rank, first)
            if (best == _NONE).any():
                over = np.repeat(best == _NONE, lengths)
                done_symbol.append(symbol[over])
                done_word.append(word[over])
                symbol, word, made, rank = symbol[~over], word[~over], made[~over], rank[~over]
                lengths, best = lengths[best < _NONE], best[best < _NONE]
                if not len(symbol):
                    break
            merge = self._leftmost(rank == np.repeat(best, lengths), made, word)
            symbol[merge] = made[merge]
            keep = np.ones(len(symbol), bool)
            keep[np.flatnonzero(merge) + 1] = False
            fresh = merge[keep]
            symbol, word, made = symbol[keep], word[keep], made[keep]
            stale = np.flatnonzero(fresh | np.r_[fresh[1:], False])
            made[stale] = self._pairs(symbol, word, stale)
        symbol, word = np.concatenate(done_symbol or [symbol]), np.concatenate(done_word or [word])
        order = np.argsort(word, kind="stable")
        return self._spell_unknown(symbol[order], word[order], len(words))

    def _pairs(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """What the symbols at ``at`` form with the next symbol of their word."""
        after = np.minimum(at + 1, len(symbol) - 1)
        made = self.merged(symbol[at], symbol[after])
        made[(word[at] != word[after]) | (after == at)] = -1
        return made

    def _leftmost(self, best: np.ndarray, made: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Of overlapping pairs the first, third and so on; of pieces in ``alone``
        the first in its word."""
        at = np.flatnonzero(best)
        run = np.r_[True, np.diff(at) > 1]
        offset = at - np.maximum.accumulate(np.where(run, at, 0))
        first = np.r_[True, word[at[1:]] != word[at[:-1]]]
        single = np.zeros(len(first), bool)
        single[first] = self.alone[made[at[first]]]
        single = single[np.flatnonzero(first)][np.cumsum(first) - 1]
        merge = np.zeros(len(best), bool)
        merge[at[np.where(single, first, offset % 2 == 0)]] = True
        return merge

    def _spell_unknown(self, symbol: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Write characters outside the vocabulary as the ids of their bytes."""
        odd = np.flatnonzero(symbol >= self.size)
        spelt = [self.byte_id[list(chr(int(c) - self.size).encode("utf-8", "replace"))] for c in symbol[odd]]
        lengths = np.ones(len(symbol), np.int64)
        lengths[odd] = [len(x) for x in spelt]
        ids = np.repeat(symbol, lengths).astype(np.int32)
        if len(odd):
            starts = (np.cumsum(lengths) - lengths)[odd]
            ids[gather_spans(starts, lengths[odd])] = np.concatenate(spelt)
        return ids, np.bincount(word, weights=lengths, minlength=n).astype(np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes and offsets of the texts whose ids lie between ``offsets``.
        The space that encoding puts before a text is taken away again."""
        lengths = self.length[ids]
        data = self.content[gather_spans(self.start[ids], lengths)]
        ends = np.r_[0, np.cumsum(lengths)][offsets]
        begins = ends[:-1][(ends[1:] > ends[:-1])]
        begins = begins[data[begins] == 32]
        keep = np.ones(len(data), bool)
        keep[begins] = False
        return data[keep], ends - np.searchsorted(begins, ends, side="left")


class Encoder:
    """Encodes texts word by word and remembers the words it has met."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.words = re.compile(f"{SPACE}*[^{SPACE}{table.breaks}]+|{SPACE}+|[{table.breaks or SPACE}]")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        found = [self.words.findall(SPACE + x.replace(" ", SPACE)) if x else [] for x in texts]
        if len(self.known) > MAX_REMEMBERED_WORDS:
            self._forget()
        new = list(set().union(*found).difference(self.known))
        if new:
            ids, lengths = self.table.encode_words(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(lengths) - lengths]
            self.ids, self.lengths = np.r_[self.ids, ids], np.r_[self.lengths, lengths]
        counts = [len(x) for x in found]
        at = np.fromiter((self.known[w] for x in found for w in x), np.int64, sum(counts))
        lengths = self.lengths[at]
        row = np.repeat(np.arange(len(texts)), counts)
        return self.ids[gather_spans(self.starts[at], lengths)], np.bincount(row, weights=lengths, minlength=len(texts)).astype(np.int64)


def encode_documents(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts with an end id and decode the ids again.

    Returns ``key``, ``ids`` (array of int) and ``decoded``. Null and empty texts
    give the end id alone and an empty decoded text. Rows are neither merged nor
    dropped, and other columns of ``docs`` are ignored. The model file is read once
    by the caller and sent to the tasks; its size does not depend on the data.
    """
    with open(model_path, "rb") as f:
        table = docs.sparkSession.sparkContext.broadcast(PieceTable(f.read()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(table.value)
        for part in chunks(batches):
            ids, counts = encoder(strings(part.column(1)))
            ids = np.insert(ids, np.cumsum(counts), table.value.end_id)
            offsets = np.r_[0, np.cumsum(counts + 1)].astype(np.int32)
            data, ends = table.value.decode(ids, offsets)
            decoded = pa.Array.from_buffers(pa.string(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32())), decoded], names=[key, "ids", "decoded"])

    chosen = docs.select(F.col(key), F.col(text).alias("text"))
    return chosen.mapInArrow(run, f"`{key}` {chosen.schema[0].dataType.simpleString()}, ids array<int>, decoded string")
