"""The corpus pipeline, stage by stage, on odd documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from rankfold.llm.landing import land, run_folder
from tests.llm.conftest import DOCS


def test_stages_keep_clean_documents(spark, docs):
    folder = run_folder(spark, "pipeline-test")
    text = "Which river does the old stone bridge cross before it reaches the harbour town?"
    spark.createDataFrame([(1, text)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    leak = spark.createDataFrame([(50, f"Quiz. {text} Nobody knows.", "en", "x")], docs.schema)
    rows = docs.union(leak).select("doc_id", "text", "lang", F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"))
    rows.write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {i for i, _, _ in DOCS} - {2, 3, 4, 5}
    assert all(r.ids[-1] == 2 and r.n_tokens == len(r.ids) for r in found.values())
    assert 4 <= len(corpus_pipeline.STAGES) <= 5


def test_documents_without_any_known_language_stay(spark, docs):
    rows = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_languages(spark, rows, "").collect()
    assert {r.doc_id for r in kept} == {i for i, _, _ in DOCS} - {3, 4, 5}
    assert all(r.lang is None for r in kept)


def test_rows_with_repeated_or_missing_ids(spark):
    folder = run_folder(spark, "pipeline-test")
    question = "Which river does the old stone bridge cross before it reaches the harbour town?"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    story = "The ferry left the island at noon and came back in the evening with fresh bread."
    # The password is made up for this test.
    secret = "Notes for the office door: password = madeup1234 and please close the window."
    rows = [(None, story), (7, story), (7, story), (7, story), (None, secret), (None, f"Quiz. {question} {secret}")]
    docs = spark.createDataFrame([(i, t, "en", len(t)) for i, t in rows], "doc_id long, text string, lang string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = land(stage(spark, docs, folder), name)
    masked = "Notes for the office door: [secret] and please close the window."
    assert sorted((r.text, str(r.doc_id)) for r in docs.collect()) == [(masked, "None"), (story, "7")]
    assert corpus_pipeline.encode(spark, docs, folder).columns == ["doc_id", "n_tokens", "ids"]
