"""Token ids and counts against the tokenizers' own libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rankfold.llm import piece_codec, token_counts
from rankfold.llm.jobs import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_file
from tests.llm.conftest import DOCS


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    parts = ["ab", "abab", " ", "  ", "\n", "the", "ing", "tion", "é", "中", "'s", "'ve", "12", "!!", "▁", "\u0085", "<s>", "<|endoftext|>"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(3000)]
    return [t or "" for _, t, _ in DOCS] + made + [" " * 200, "ab" * 900]


def test_piece_ids_and_decoding_equal_the_library(texts):
    path = tokenizer_file(PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        table = piece_codec.PieceTable(f.read())
    ids, counts = piece_codec.Encoder(table)(texts)
    offsets = np.r_[0, np.cumsum(counts)]
    expected = library.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == expected
    data, ends = table.decode(ids, offsets)
    assert [bytes(data[a:b]).decode() for a, b in zip(ends[:-1], ends[1:])] == [library.decode(x) for x in expected]


def test_counts_equal_the_library(texts):
    with open(tokenizer_file(BYTE_TOKENIZER), encoding="utf-8") as f:
        definition = f.read()
    library = Tokenizer.from_str(definition)
    count = token_counts.TokenCounter(definition, token_counts.whole_tokens(library), token_counts.unassigned_characters())
    assert count(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_documents_keep_their_rows(docs, no_docs):
    coded = {r.doc_id: r for r in piece_codec.encode_documents(docs, tokenizer_file(PIECE_MODEL)).collect()}
    assert len(coded) == len(DOCS)
    assert coded[3].ids == coded[4].ids == [2] and coded[3].decoded == ""
    assert coded[6].decoded == DOCS[5][1]
    counted = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, tokenizer_file(BYTE_TOKENIZER)).collect()}
    assert counted[3] == counted[4] == (0, 0) and counted[8][0] == 30_000
    assert piece_codec.encode_documents(no_docs, tokenizer_file(PIECE_MODEL)).count() == 0
    assert os.path.basename(tokenizer_file(PIECE_MODEL)) == PIECE_MODEL
