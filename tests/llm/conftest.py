"""Small documents with odd rows, and helpers to run operators on them."""

from __future__ import annotations

import pytest

DOCS = [
    (1, "The quick brown fox jumps over the lazy dog near the quiet river bank today.", "en"),
    (2, "The quick brown fox jumps over the lazy dog near the quiet river bank today.", "en"),
    (3, None, None),
    (4, "", "en"),
    (5, "  \n\t ", None),
    (6, "été déjà vu, ça va; les élèves étaient là où l'on chante sous la pluie", "fr"),
    (7, "😀 mixed ▁ marks <|endoftext|> and </s> 中文 １２ ½", "en"),
    (8, "a" * 30_000, None),
    (9, "word " * 4_000, "en"),
    (None, "a row without a key but with several words of text in it", "en"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd documents, with an extra column named like one that operators return."""
    rows = [(i, t, lang, "extra") for i, t, lang in DOCS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
