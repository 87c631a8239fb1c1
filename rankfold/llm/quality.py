"""Quality scores from positive and unlabelled text.

Good documents are known for some rows only; the rest of the web text is a mixture.
A small network on text statistics minimises the non-negative unbiased risk: the
risk of the trusted positives, and the risk of the mixture as negatives less the
share that its hidden positives cause, never below zero. The share of positives in
the mixture is estimated first, from how often trusted and mixed text reach the
same scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.llm.arrow_text import byte_codes, chunks, mix, span_hashes, utf8, word_spans

#: Documents of each kind that training looks at, chosen by a hash of their key.
TRAINING_DOCUMENTS = 6000
HIDDEN, STEPS, BATCH, RATE = 24, 1500, 512, 0.005

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r", b"\n", b".,;:'\"-()", b"!?", b"|", b"#$%&*+/<=>@[\\]^_`{}~", bytes(range(128, 256))]
_CODES = byte_codes()
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_LINE = np.arange(256) == 10


def _distinct(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Distinct hashes (of 44 bits) in each row."""
    keys = np.sort((row.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    return np.bincount((keys[np.r_[True, keys[1:] != keys[:-1]]] >> np.uint64(44)).astype(np.int64), minlength=rows)[:rows] if len(keys) else np.zeros(rows)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of statistics per text: shares of character classes, word lengths, and
    how much of its words, word triples and lines is repetition."""
    rows, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    share = [np.diff(np.r_[0, np.cumsum(np.isin(np.arange(256), list(c))[data])][offsets]) / size for c in _CLASSES]
    starts, ends, row = word_spans(data, offsets, _SPACE)
    words = span_hashes(data, starts, ends, _CODES)
    count = np.maximum(np.bincount(row, minlength=rows), 1)
    same = np.bincount(row[1:][(words[1:] == words[:-1]) & (row[1:] == row[:-1])], minlength=rows) if len(row) else np.zeros(rows)
    triple = np.flatnonzero(row[2:] == row[:-2]) if len(row) > 2 else np.zeros(0, np.int64)
    with np.errstate(over="ignore"):
        triples = mix(words[triple] * np.uint64(3) + words[triple + 1] * np.uint64(5) + words[triple + 2] * np.uint64(7)) if len(triple) else np.zeros(0, np.uint64)
    line_start, line_end, line_row = word_spans(data, offsets, _LINE)
    lines = np.maximum(np.bincount(line_row, minlength=rows), 1)
    symbols = np.isin(data[ends - 1], list(b"!#$%&*|")) if len(ends) else np.zeros(0, bool)
    upper = share[0] / np.maximum(share[0] + share[1], 1e-3)
    return np.stack([
        *share, upper, np.log1p(count), size / count,
        _distinct(words, row, rows) / count, same / count, np.bincount(row[symbols], minlength=rows) / count,
        _distinct(triples, row[triple], rows) / np.maximum(np.bincount(row[triple], minlength=rows), 1),
        _distinct(span_hashes(data, line_start, line_end, _CODES), line_row, rows) / lines, np.log1p(lines),
    ], axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """A network with one hidden layer on standardised statistics."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def _layers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.clip((x - self.centre) / self.scale, -6, 6)
        hidden = np.tanh(x @ self.weights[0] + self.weights[1])
        return x, hidden, hidden @ self.weights[2] + self.weights[3]

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        return _sigmoid(self._layers(statistics)[2])

    def gradient(self, statistics: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        """Gradient of the weights, given the loss's slope at each output."""
        x, hidden, _ = self._layers(statistics)
        back = slope[:, None] * self.weights[2] * (1 - hidden**2)
        return [x.T @ back, back.sum(0), hidden.T @ slope, slope.sum()]


def minimise_risk(positive: np.ndarray, mixed: np.ndarray, prior: float, seed: int = 0) -> QualityModel:
    """Minimise the non-negative unbiased risk with logistic loss. When the part for
    hidden negatives falls below zero, a step is taken to raise it again."""
    rng = np.random.default_rng(seed)
    both = np.r_[positive, mixed]
    width = both.shape[1]
    model = QualityModel(both.mean(0), both.std(0) + 1e-6, [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())])
    first, second = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        p, u = positive[rng.integers(0, len(positive), BATCH)], mixed[rng.integers(0, len(mixed), BATCH)]
        sp, su = model.score(p), model.score(u)
        negatives = -np.log1p(-np.minimum(su, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(sp, 1 - 1e-12)).mean()
        hidden = [a / BATCH - prior * b / BATCH for a, b in zip(model.gradient(u, su), model.gradient(p, sp))]
        known = model.gradient(p, prior * (sp - 1) / BATCH)
        gradient = [-h for h in hidden] if negatives < 0 else [a + b for a, b in zip(known, hidden)]
        for i, g in enumerate(gradient):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g**2
            move = RATE * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
            model.weights[i] = model.weights[i] - move
    return model


def estimate_prior(positive: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good documents in the mixture: the least ratio of the two shares that
    reach a score, under a model that only tells trusted from mixed text. One half of
    the rows trains that model, the other is counted."""
    model = minimise_risk(positive[::2], mixed[::2], 0.5)
    p, u = np.sort(model.score(positive[1::2])), np.sort(model.score(mixed[1::2]))
    cuts = np.quantile(p, np.linspace(0.0, 0.9, 91))
    reach = lambda scores: 1 - np.searchsorted(scores, cuts) / len(scores)
    return float(np.clip((reach(u) / np.maximum(reach(p), 1e-9)).min(), 0.05, 0.99))


def _statistics(docs: DataFrame, key: str, text: str, model=None) -> DataFrame:
    """Statistics of every text, or its score where a shared model is given."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, limit=2 << 20):
            found = text_statistics(*utf8(part.column(1)))
            if model is None:
                values = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float64()))
            else:
                values = pa.array(model.value.score(found))
            yield pa.RecordBatch.from_arrays([part.column(0), values], names=[key, "value"])

    chosen = docs.select(F.col(key), F.col(text).alias("text"))
    return chosen.mapInArrow(run, f"`{key}` {chosen.schema[0].dataType.simpleString()}, value {'array<double>' if model is None else 'double'}")


def train_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> QualityModel:
    """Train on the documents of ``docs`` whose keys ``trusted`` lists as good, and on
    the rest as a mixture: at most ``TRAINING_DOCUMENTS`` whole texts of each kind.
    They are chosen by key alone, so that only their texts are read. Without any trusted
    or any mixed text the model gives 0.5 to everything."""
    keys, order = docs.select(key), (F.xxhash64(key), key)
    good = keys.join(trusted.select(key), key, "left_semi").orderBy(*order).limit(TRAINING_DOCUMENTS).withColumn("good", F.lit(True))
    rest = keys.join(trusted.select(key), key, "left_anti").orderBy(*order).limit(TRAINING_DOCUMENTS).withColumn("good", F.lit(False))
    chosen = good.union(rest).distinct().withColumnRenamed(key, "chosen")
    found = _statistics(docs.join(F.broadcast(chosen.select("chosen")), F.col(key) == F.col("chosen"), "left_semi"), key, text)
    rows = found.join(F.broadcast(chosen), F.col(key) == F.col("chosen")).orderBy(*order).select("good", "value").toPandas()
    p, u = (np.stack(x) if len(x) else np.zeros((0, 0)) for x in (rows["value"][rows["good"]], rows["value"][~rows["good"].astype(bool)]))
    if len(p) < 2 or len(u) < 2:
        width = text_statistics(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]
        return QualityModel(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(())])
    return minimise_risk(p, u, estimate_prior(p, u))


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is better) of every whole text. Null and
    empty texts are scored by the statistics of an empty text. Every input row gives
    one row; other columns are ignored."""
    return _statistics(docs, key, text, docs.sparkSession.sparkContext.broadcast(model)).withColumnRenamed("value", "score")
