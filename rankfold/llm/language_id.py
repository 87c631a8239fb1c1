"""Language identification with unigram piece models summed over all segmentations.

A language is a probability for every piece of one fixed public vocabulary. A word
can be cut into pieces in many ways; its probability is the sum over all of them,
found with a forward pass. The same pass run both ways gives the expected piece
counts from which the probabilities are learned.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from rankfold.llm.arrow_text import IntIndex, chunks, strings

#: Runs of letters; longer ones are cut so that probabilities stay within doubles.
WORDS = re.compile(r"[^\W\d_]{1,40}")
UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 300
LEARNING_ROUNDS = 4
MAX_REMEMBERED_WORDS = 300_000
#: New words cut into pieces at a time; their lattice takes a few kilobytes a word.
WORD_BLOCK = 5_000
_CHARACTERS = 1 << 21


class Pieces:
    """The piece vocabulary as a trie whose steps are looked up for whole arrays."""

    def __init__(self, pieces: Iterable[str]):
        self.pieces = sorted({p.lower() for p in pieces})
        nodes, steps, self.piece_at = {"": 0}, {}, [-1]
        for i, p in enumerate(self.pieces):
            for k in range(1, len(p) + 1):
                if p[:k] not in nodes:
                    nodes[p[:k]] = len(nodes)
                    steps[nodes[p[: k - 1]] * _CHARACTERS + ord(p[k - 1])] = nodes[p[:k]]
                    self.piece_at.append(-1)
            self.piece_at[nodes[p]] = i
        self.piece_at = np.array(self.piece_at)
        self.steps = IntIndex(np.fromiter(steps, np.int64), np.fromiter(steps.values(), np.int64))

    def lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ways to cut the words: the first node of each word (with the total at
        the end), and start node, end node and piece of every edge, ordered by how
        far into its word the edge starts. A character that is no piece gets an edge
        with the number after the last piece."""
        marked = ["▁" + w for w in words]
        points = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, marked), np.int64, len(words))
        ends = np.cumsum(lengths)
        last = np.repeat(ends, lengths)
        local = np.arange(len(points)) - np.repeat(ends - lengths, lengths)
        word = np.repeat(np.arange(len(words)), lengths)
        start, node, edges = np.arange(len(points)), np.zeros(len(points), np.int64), []
        for size in range(1, 1 + max(map(len, self.pieces))):
            inside = start + size <= last[start]
            start, node = start[inside], node[inside]
            node = self.steps.find(node * _CHARACTERS + points[start + size - 1]).astype(np.int64)
            start, node = start[node >= 0], node[node >= 0]
            if not len(start):
                break
            hit = self.piece_at[node] >= 0
            edges.append((start[hit], np.full(hit.sum(), size), self.piece_at[node[hit]]))
        singles = np.zeros(len(points), bool)
        singles[edges[0][0] if edges else []] = True
        other = np.flatnonzero(~singles)
        edges.append((other, np.ones(len(other), np.int64), np.full(len(other), len(self.pieces))))
        start, size, piece = (np.concatenate(x) for x in zip(*edges))
        order = np.argsort(local[start], kind="stable")
        start, size, piece = start[order], size[order], piece[order]
        return np.r_[0, ends] + np.arange(len(words) + 1), start + word[start], start + word[start] + size, piece


def _steps(first: np.ndarray, start: np.ndarray) -> list[slice]:
    """Edges grouped by how far into their word they start."""
    depth = start - first[np.searchsorted(first, start, side="right") - 1]
    cuts = np.r_[0, np.flatnonzero(np.diff(depth)) + 1, len(depth)]
    return [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]


def forward(first: np.ndarray, start: np.ndarray, end: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Probability mass that reaches every node; ``chance`` has a column a language."""
    mass = np.zeros((int(first[-1]), chance.shape[1]))
    mass[first[:-1]] = 1
    for part in _steps(first, start):
        mass[end[part]] += mass[start[part]] * chance[part]
    return mass


def learn_pieces(pieces: Pieces, words: list[str], counts: np.ndarray) -> np.ndarray:
    """Piece probabilities of each column of ``counts`` (words x languages) by
    expectation maximisation over all segmentations."""
    first, start, end, piece = pieces.lattice(words)
    steps, n = _steps(first, start), len(pieces.pieces) + 1
    word = np.searchsorted(first, start, side="right") - 1
    chance = np.full((n, counts.shape[1]), 1.0 / n)
    for _ in range(LEARNING_ROUNDS):
        for language in range(counts.shape[1]):
            own = chance[piece, language]
            ahead = forward(first, start, end, own[:, None])[:, 0]
            behind = np.zeros(len(ahead))
            behind[first[1:] - 1] = 1
            for part in reversed(steps):
                behind += np.bincount(start[part], behind[end[part]] * own[part], len(behind))
            expected = counts[word, language] * ahead[start] * own * behind[end] / ahead[first[1:] - 1][word]
            total = np.bincount(piece, expected, n) + 0.01
            chance[:, language] = total / total.sum()
    return chance


class LanguageModel:
    """Scores texts; remembers the log-probabilities of words it has met."""

    def __init__(self, pieces: Pieces, languages: list[str], chance: np.ndarray):
        self.pieces, self.languages, self.chance = pieces, languages, chance
        self.known: dict[str, int] = {}
        self.logs = np.zeros((0, len(languages)))

    def __call__(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the probability."""
        found = [WORDS.findall(x.lower()) for x in texts]
        if len(self.known) > MAX_REMEMBERED_WORDS:
            self.known, self.logs = {}, self.logs[:0]
        unknown = list(set().union(*found).difference(self.known))
        for at in range(0, len(unknown), WORD_BLOCK):
            new = unknown[at : at + WORD_BLOCK]
            first, start, end, piece = self.pieces.lattice(new)
            reached = forward(first, start, end, self.chance[piece])[first[1:] - 1]
            letters = np.fromiter((any(c.isalpha() for c in w) for w in new), bool, len(new))
            self.known.update(zip(new, range(len(self.logs), len(self.logs) + len(new))))
            self.logs = np.r_[self.logs, np.where(letters[:, None], np.log(reached), np.nan)]
        counts = [len(x) for x in found]
        row = np.repeat(np.arange(len(texts)), counts)
        logs = self.logs[np.fromiter((self.known[w] for x in found for w in x), np.int64, sum(counts))]
        spoken = ~np.isnan(logs[:, 0])
        total = np.stack([np.bincount(row[spoken], logs[spoken, i], len(texts)) for i in range(len(self.languages))], 1)
        share = np.exp(total - total.max(1, keepdims=True))
        best = share.argmax(1)
        score = 1 / share.sum(1)
        some = np.bincount(row[spoken], minlength=len(texts)) > 0
        return [self.languages[b] if s else UNDETERMINED for b, s in zip(best, some)], np.where(some, score, 0.0)


def read_pieces(model_path: str) -> Pieces:
    """The ordinary pieces of a SentencePiece model file."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_file=model_path)
    odd = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
    return Pieces(sp.id_to_piece(i) for i in range(sp.get_piece_size()) if not any(f(i) for f in odd))


def train_language_model(labelled: DataFrame, pieces: Pieces, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn one piece model per value of ``lang``.

    The words of at most ``DOCUMENTS_PER_LANGUAGE`` whole documents per language
    are counted, chosen by a hash of the key; that bounds what reaches the caller.
    Rows without text or language are left out.
    """
    some = labelled.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")).where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    chosen = some.select("key", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= DOCUMENTS_PER_LANGUAGE)
    sample = some.join(F.broadcast(chosen.select("key").distinct()), "key", "left_semi")
    words = sample.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '[\\p{L}]{1,40}', 0)")).alias("word"))
    rows = words.groupBy("lang", "word").count().toPandas().sort_values(["lang", "word"])
    if rows.empty:
        return LanguageModel(pieces, [UNDETERMINED], np.ones((len(pieces.pieces) + 1, 1)))
    table = rows.pivot(index="word", columns="lang", values="count").fillna(0)
    return LanguageModel(pieces, list(table.columns), learn_pieces(pieces, list(table.index), table.to_numpy(float)))


def add_language(docs: DataFrame, model: LanguageModel, text: str = "text", returned: list[str] | None = None) -> DataFrame:
    """The ``returned`` columns of ``docs`` (all, if not given) with ``lang_pred``, the
    language of every whole text, and ``score``, its share of the probability over all
    learned languages. Each text passes through the Python workers once.

    Texts that are null, empty or without a letter give ``und`` and 0. Every input row
    gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    returned = docs.columns if returned is None else returned
    sent = docs.select(*returned, F.col(text).alias("_text")) if text not in returned else docs.select(*returned)
    at, own = ("_text" if text not in returned else text), len(returned)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, at, 1 << 20):
            languages, scores = shared.value(strings(part.column(at)))
            yield pa.RecordBatch.from_arrays([*part.columns[:own], pa.array(languages, pa.string()), pa.array(scores)], names=[*returned, "lang_pred", "score"])

    schema = StructType([*sent.schema.fields[:own], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return sent.mapInArrow(run, schema)


def identify_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` of every whole text, as in ``add_language``.
    Other columns are ignored."""
    return add_language(docs.select(key, text), model, text, returned=[key])
