"""Held-out accuracy of the language and quality models, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from rankfold.llm import jobs, language_id, quality
from rankfold.sources.tables import read_input
from tests.llm.conftest import DOCS


def test_languages_of_held_out_documents(spark, sf001):
    found = jobs.document_languages(spark, sf001).where("held_out")
    known = read_input(spark, sf001, "documents").where("lang is not null").select("doc_id", "lang")
    assert found.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_rows(docs, no_docs):
    pieces = language_id.read_pieces(jobs.tokenizer_file(jobs.PIECE_MODEL))
    model = language_id.train_language_model(docs, pieces)
    found = {r.doc_id: r for r in language_id.identify_language(docs, model).collect()}
    assert len(found) == len(DOCS)
    assert {found[i].lang_pred for i in (3, 4, 5)} == {"und"} and found[3].score == 0
    assert (found[1].lang_pred, found[6].lang_pred) == ("en", "fr") and 0.5 <= found[1].score <= 1
    nothing = language_id.train_language_model(no_docs, pieces)
    assert {r.lang_pred for r in language_id.identify_language(docs, nothing).collect()} == {"und"}


def test_forward_pass_sums_all_segmentations():
    pieces = language_id.Pieces(["▁", "a", "b", "ab", "▁a", "▁ab"])
    chance = {p: (i + 1) / 30 for i, p in enumerate(pieces.pieces)}

    def by_hand(text):
        return 1.0 if not text else sum(c * by_hand(text[len(p) :]) for p, c in chance.items() if text.startswith(p))

    first, start, end, piece = pieces.lattice(["ab", "aab", "b"])
    import numpy as np

    reached = language_id.forward(first, start, end, np.array([*chance.values(), 0.0])[piece][:, None])[first[1:] - 1, 0]
    assert np.allclose(reached, [by_hand("▁ab"), by_hand("▁aab"), by_hand("▁b")])


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = jobs.document_quality(spark, folder).where("held_out")
    rows = found.join(read_input(spark, folder, "labels"), "doc_id").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.95


def test_quality_of_odd_rows(docs, no_docs):
    model = quality.train_quality(docs, docs.where("doc_id < 6"))
    found = quality.score_quality(docs, model).collect()
    assert len(found) == len(DOCS) and all(0 <= r.score <= 1 for r in found)
    empty = quality.score_quality(docs, quality.train_quality(docs, no_docs)).collect()
    assert {r.score for r in empty} == {0.5}
