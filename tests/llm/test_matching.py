"""Similar documents, repeated passages, benchmark items and nearest vectors against
brute force."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from rankfold.llm import contamination, repeats, shingle_join, top_k
from tests.llm.conftest import DOCS


def _near_copies(seed: int = 5) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    bases = [[rng.choice(words) for _ in range(rng.choice([1, 2, 3, 60, 120]))] for _ in range(25)]
    out = []
    for i in range(260):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            text[rng.randrange(len(text))] = rng.choice(words)
        out.append((i, rng.choice([" ", "\n"]).join(text).title()))
    return out + [(900, None), (901, ""), (902, " ")]


def _groups(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    top = {i: i for i in sets}

    def find(i):
        return i if top[i] == i else find(top[i])

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                top[high] = low
    return {(i, len(a), find(i)) for i, a in sets.items()}


def test_similar_documents_equal_brute_force(spark):
    rows = _near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size, percent in ((3, 90), (5, 80)):
        assert {tuple(r) for r in shingle_join.similar_documents(docs, size, percent).collect()} == _groups(rows, size, percent)


def test_similar_documents_of_odd_rows(docs, no_docs):
    found = {r.doc_id: r.component_id for r in shingle_join.similar_documents(docs).collect()}
    assert len(found) == len(DOCS) and found[2] == 1 and found[3] == 3 and found[4] == 4
    assert shingle_join.similar_documents(no_docs).count() == 0


def _without_repeats(rows):
    texts, first = [(i, (t or "").encode()) for i, t in rows], {}
    for i, text in sorted(texts):
        for k in range(len(text) - repeats.LENGTH + 1):
            first.setdefault(text[k : k + repeats.LENGTH], i)
    for i, text in texts:
        gone = set()
        for k in range(len(text) - repeats.LENGTH + 1):
            if first[text[k : k + repeats.LENGTH]] < i:
                gone.update(range(k, k + repeats.LENGTH))
        yield i, len(text), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(text) if k not in gone)


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(2)
    bases = ["".join(rng.choice("ab cé") for _ in range(300)) for _ in range(4)] + ["a" * 200, "ab" * 90]
    rows = []
    for i in range(200):
        cuts = [(rng.choice(bases), rng.randrange(150), rng.randrange(20, 150)) for _ in range(rng.randrange(6))]
        rows.append((i, "".join(b[a : a + n] for b, a, n in cuts)))
    rows.append((1000, None))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found) == sorted(_without_repeats(rows))


def test_repeated_passages_of_odd_rows(docs, no_docs):
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert len(found) == len(DOCS) and found[2].n_removed == found[2].n_bytes and found[1].n_removed == found[None].n_removed == found[3].n_bytes == 0
    assert repeats.remove_repeats(no_docs).count() == 0


def test_benchmark_items_with_new_parameters(spark, no_docs):
    question = "A train leaves {} at {} km per hour and meets {} after {} minutes near the old river bridge in {} today."
    benchmark = spark.createDataFrame([(1, question.format("Boston", 60, "Anna", 60, "Boston")), (2, "too short"), (3, None)], "item_id long, text string")
    rows = [
        (1, "Before. " + question.format("Denver", 75, "Clara", 75, "Denver") + " After."),
        (2, question.format("Boston", 60, "Anna", 60, "Boston").upper()),
        (3, question.format("Denver", 75, "Clara", 12, "Paris")),
        (4, "A train is late, and nobody at the old river bridge knows why it is so slow today."),
        (5, "too short"), (6, None), (None, question),
    ]
    found = contamination.contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 1), (5, 2)}
    assert contamination.contaminated_documents(no_docs, benchmark).count() == 0
    assert contamination.contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), benchmark.limit(0)).count() == 0


def _held(spark, items, texts):
    """Pairs of text and item number, both from 0, where the text holds the item."""
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r.doc_id, r.item_id) for r in contamination.contaminated_documents(docs, benchmark).collect()}


def test_benchmark_items_with_a_changed_word_or_in_part(spark):
    item = "which river does the old stone bridge cross before it reaches the harbour town".split()
    changed = [" ".join(["so", "then", *item[:i], "other", *item[i + 1 :], "and", "more"]) for i in range(len(item))]
    assert _held(spark, [" ".join(item)], changed) == {(i, 0) for i in range(len(item))}
    passage = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(59)]
    parts = [" ".join(passage[10:50]), " ".join(passage[10:22]), " ".join(reversed(passage))]
    assert _held(spark, [" ".join(passage)], parts) == {(0, 0)}


def test_benchmark_items_with_other_names_and_numbers(spark):
    apples = "{0} has {1} apples. {2} has {3} apples. How many apples do they have together?"
    market = "At the market {0} sells {1} pears, then {0} buys {2} plums and walks home."
    texts = [
        apples.format("Sam", 7, "Emma", 9),
        apples.format("Mary Ann", "1,250", "Tom", "3.5"),
        market.format("Mary Ann", 12, "1,200"),
        market.format("Zoë", "4.25", 7),
        "Sam has 7 apples, and nobody knows how many apples Emma will have.",
    ]
    assert _held(spark, [apples.format("John", 5, "Mary", 3), market.format("Paul", "3.5", 80)], texts) == {(0, 0), (1, 0), (2, 1), (3, 1)}


def test_short_benchmark_items_and_scripts_without_spaces(spark):
    items = ["Solve 3x + 5 = 20", "小明有五个苹果，他又买了三个，现在一共有多少个苹果？", "เมืองหลวงของประเทศไทยคือเมืองอะไร", "東京", "?!", "Solve 3x + 5 = 20."]
    texts = [
        "Homework: solve 3x + 5 = 20, then rest.",
        "练习题。小明有五个苹果，他又买了三个，现在一共有多少个苹果？请回答。",
        "练习题。小明有五个苹果，他又买了四个，现在一共有多少个苹果？请回答。",
        "ข้อสอบ: เมืองหลวงของประเทศไทยคือเมืองอะไร ตอบ",
        "昨日は東京へ行きました。",
        "Solve 3x + 6 = 20 ?!", "小明昨天去了学校。", "",
    ]
    assert _held(spark, items, texts) == {(0, 0), (0, 5), (1, 1), (2, 1), (3, 2), (4, 3)}


def test_nearest_vectors_with_ties(spark):
    rng = random.Random(4)
    rows = [(i, [rng.randrange(-9, 9) for _ in range(6)] if i % 3 else [3, 1, 0, 0, 2, 1]) for i in range(400)]
    vectors = spark.createDataFrame([*rows, (999, None), (None, [1] * 6)], "vec_id long, vector array<long>").withColumn("rank", F.lit(0))
    found = top_k.exact_top_k(vectors, F.col("vec_id") % 50 == 0, k=7).collect()
    expected = []
    for q, a in rows[::50]:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)[:7]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, found)) == sorted(expected)
    few = top_k.exact_top_k(vectors.where("vec_id < 4"), F.col("vec_id") == 0, k=7)
    assert few.count() == 3
    assert top_k.exact_top_k(vectors.limit(0), F.col("vec_id") == 0, k=7).count() == 0


def test_hashing_shingles_takes_little_memory_at_a_time():
    """Memory follows a small chunk of the texts, not the batch that a task receives."""
    texts = [" ".join(f"w{i * j % 9973}" for j in range(1500)) for i in range(1, 1001)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array(texts)], names=["key", "text"])

    class Here:
        """Runs a task's function in this process."""

        def mapInArrow(self, run, schema):
            return sum(run([batch]))

    tracemalloc.start()
    try:
        assert shingle_join._map_sets(Here(), 5, lambda keys, sets: len(sets), "") == 1000
        assert tracemalloc.get_traced_memory()[1] < 120e6
    finally:
        tracemalloc.stop()
