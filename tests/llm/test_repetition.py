"""Repeated lines and word runs against plain Python, and importance draws."""

from __future__ import annotations

import itertools
import math
import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest

from rankfold.llm import importance, jobs, line_repeats, word_runs
from tests.llm.conftest import DOCS

LINES = [
    (30, "  A common LINE of text \nshort\nonly here, nowhere else\nA common line of text"),
    (31, "a common line of text\t\nshort\n\nown words of this one"),
    (32, "Ärger mit Umlauten hier\na common line of text"),
    (33, "ärger mit Umlauten hier\nÄRger mit Umlauten hier\n"),
    (33, "a common line of text\nthe same key with another text"),
    (31, "a common line of text\t\nshort\n\nown words of this one"),
    (34, "\n".join(["a common line of text", "x"] * 70 + ["own words of this one"])),
    (None, "a common line of text\nA common line of text"),
]


def _plain_lines(rows):
    blank = " \t\n\x0b\x0c\r"
    lower = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s.strip(blank))
    first = {}
    for i, t in rows:
        for line in (t or "").split("\n"):
            if i is not None:
                first[lower(line)] = min(i, first.get(lower(line), i))
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if i is None or len(lower(x)) < 10 or first[lower(x)] == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("share", [5000, 1])
def test_repeated_lines_equal_plain_python(spark, monkeypatch, share):
    monkeypatch.setattr(line_repeats, "HOT_SHARE", share)
    rows = [(i, t) for i, t, _ in DOCS] + LINES
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, kept string, first int").repartition(5)
    assert sorted((tuple(r) for r in line_repeats.remove_repeated_lines(docs).collect()), key=str) == _plain_lines(rows)
    assert line_repeats.remove_repeated_lines(docs.limit(0)).count() == 0


def _plain_runs(words):
    """All runs, one period after the other."""
    n, found = len(words), set()
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            start = i
            while i + p < n and words[i] == words[i + p]:
                i += 1
            if i > start and i - start + p >= max(6, 4 * p) and not any((start, i - start + p, q) in found for q in range(1, p)):
                found.add((start, i - start + p, p))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_groups_equal_their_definition():
    rng = random.Random(3)
    for _ in range(300):
        text = [rng.randrange(rng.choice([2, 3, 5])) for _ in range(rng.randrange(1, 24))]
        symbols = np.unique(text, return_inverse=True)[1]
        group, length = word_runs.lyndon_groups(symbols)
        longest = []
        for i in range(len(text)):
            ends = [j for j in range(i + 1, len(text) + 1) if all(text[i:j] < text[k:j] for k in range(i + 1, j))]
            longest.append(tuple(text[i : max(ends)]))
        assert [len(w) for w in longest] == length.tolist()
        assert all((a == b) == (g == h) for (a, g), (b, h) in itertools.combinations(zip(longest, group.tolist()), 2))


def _texts_with_runs():
    rng = random.Random(5)
    for size in [0, 1, 5, 6, 30, 200, 400]:
        for letters in (1, 2, 3, 40):
            words = [f"w{rng.randrange(letters)}" for _ in range(size)]
            if size > 100:
                at, p = rng.randrange(size // 2), rng.randrange(1, 12)
                for i in range(at + p, min(size, at + 5 * p + rng.randrange(9))):
                    words[i] = words[i - p]
            yield words


def test_word_runs_equal_plain_python(spark):
    rows = [(i, " \n".join(w) + " " * (i % 2)) for i, w in enumerate(_texts_with_runs())]
    rows += [(100 + (i or 0), t) for i, t, _ in DOCS] + [(None, "a b " * 9), (None, "a b " * 9)]
    found = word_runs.collapse_runs(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string").repartition(3)).collect()
    expected = []
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = _plain_runs(words)
        gone = {j for s, n, p in runs for j in range(s + p, s + n)}
        expected.append((i, len(words), runs, " ".join(w for j, w in enumerate(words) if j not in gone).encode()))
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], bytes(r.kept)) for r in found), key=str) == sorted(expected, key=str)
    assert any(len(r.runs) > 1 for r in found)


def test_report_of_runs_names_the_longest_repetition(spark):
    docs = spark.createDataFrame([(1, "x " * 6 + "a b " * 5), (2, "no repeats"), (3, None)], "doc_id long, text string")
    one, two, three = jobs.word_run_report(docs).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 2, 0, 6, 1, 6000) and one.runs_sha256 == sha256(b"0,6,1\n6,10,2\n").hexdigest()
    assert one.collapsed_sha256 == sha256(b"x a b").hexdigest()
    assert tuple(two)[1:6] == (0, None, None, None, None) and three.collapsed_sha256 == sha256(b"").hexdigest()


def _plain_draw(docs, target, percent, least):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bucket = lambda w: zlib.crc32(w.encode()) % 10000
    s, t = [0] * 10000, [0] * 10000
    for counts, texts in ((s, [x for _, x in docs]), (t, target)):
        for x in texts:
            for w in words(x):
                counts[bucket(w)] += 1
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10000) / ((s[b] + 1) * (sum(t) + 10000))))
    rows = []
    for i, x in docs:
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(w)) for w in words(x))
        rows.append([i, len(words(x)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(able[: len(able) * percent // 100], 1):
        r[4] = rank
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("percent,bracket", [(10, 0.001), (37, 0.2), (100, 0.001)])
def test_draws_equal_plain_python(spark, monkeypatch, percent, bracket):
    monkeypatch.setattr(importance, "BRACKET", bracket)
    rng = random.Random(9)
    names = [f"Word{i} É{i}-x" for i in range(300)]
    rows = [(i, " ".join(rng.choices(names[: 30 + i % 270], k=rng.randrange(40)))) for i in range(1000, 1400)] + [(i, t) for i, t, _ in DOCS if i]
    target = [" ".join(names[:20]), None, ""]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int").repartition(4)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample(docs, goal, percent=percent)
    assert sorted(tuple(r) for r in found.collect()) == _plain_draw(rows, target, percent, 20)


def test_draws_from_odd_rows(spark, docs, no_docs):
    assert importance.resample(no_docs, docs).count() == 0
    twice = docs.union(docs)
    found = importance.resample(twice, no_docs, percent=100, least_words=1).collect()
    assert len(found) == 2 * len(DOCS) and sorted(r.rank for r in found if r.rank) == list(range(1, 1 + sum(r.n_features > 0 for r in found)))


def test_longer_features_cross_pieces(monkeypatch):
    text = b"one two three four five six"
    whole = sorted(np.concatenate([b for _, b in importance.feature_buckets(text, 3)]).tolist())
    assert len(whole) == 6 + 5 + 4
    monkeypatch.setattr(importance, "_PIECE", 5)
    assert sorted(np.concatenate([b for _, b in importance.feature_buckets(text, 3)]).tolist()) == whole
