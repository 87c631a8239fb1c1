"""Token counts of whole texts for a byte-level BPE tokenizer.

Most words of a text are vocabulary entries which the tokenizer keeps whole. Which
ones do is proved once per tokenizer by encoding every entry alone. Texts are cut
into the tokenizer's own units; those entries count one each without any merging,
and only the distinct remaining units of a task go through the merges.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.llm.arrow_text import chunks, strings

#: How byte-level BPE splits text before merging.
UNITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters beyond Latin; only texts with some of them can hold unassigned ones.
BEYOND_LATIN = re.compile("[^\x00-\u024f]")
MAX_REMEMBERED_UNITS = 500_000


def unassigned_characters() -> str:
    """A pattern of the characters without a class in this Python's Unicode version.
    Newer libraries may class them differently, so texts with such characters are
    left to the tokenizer whole."""
    runs = [list(g) for free, g in groupby(range(0x250, 0x110000), lambda c: unicodedata.category(chr(c)) == "Cn") if free]
    return "[" + "".join(f"\\U{r[0]:08x}-\\U{r[-1]:08x}" for r in runs) + "]"


def whole_tokens(tokenizer) -> list[str]:
    """Vocabulary entries that the tokenizer, given them alone, keeps as one token."""
    entries = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    entries = [x for x in entries if x and "�" not in x and x not in special]
    return [x for x, e in zip(entries, tokenizer.encode_batch(entries, add_special_tokens=False)) if len(e.ids) == 1]


class TokenCounter:
    """Counts tokens of texts; ``whole`` are the units known to be one token."""

    def __init__(self, definition: str, whole: list[str], unassigned: str):
        import regex
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.whole = whole
        self.units, self.unassigned = regex.compile(UNITS), re.compile(unassigned)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known = dict.fromkeys(whole, 1)

    def _lengths(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> list[int]:
        if len(self.known) > len(self.whole) + MAX_REMEMBERED_UNITS:
            self.known = dict.fromkeys(self.whole, 1)
        counts, units = [0] * len(texts), []
        for i, text in enumerate(texts):
            if BEYOND_LATIN.search(text) and self.unassigned.search(text):
                counts[i], text = self._lengths([text])[0], ""
            parts = [text]
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                counts[i] += len(parts) - 1
            units.append([u for p in parts for u in self.units.findall(p)] if len(parts) > 1 else self.units.findall(text))
        rest = list(set().union(*units).difference(self.known))
        self.known.update(zip(rest, self._lengths(rest)))
        one = self.known.__getitem__
        return [c + sum(map(one, u)) for c, u in zip(counts, units)]


def count_tokens(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every whole text, without begin or end tokens; a special string
    inside a text is one token.

    Returns ``key``, ``n_bytes`` (UTF-8) and ``n_tokens``. Null and empty texts have
    none of either. Every input row gives one row; other columns are ignored.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition)), unassigned_characters()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = TokenCounter(*shared.value)
        for part in chunks(batches):
            sizes = pc.fill_null(pc.binary_length(part.column(1)), 0).cast(pa.int64())
            tokens = pa.array(np.array(count(strings(part.column(1))), np.int64))
            yield pa.RecordBatch.from_arrays([part.column(0), sizes, tokens], names=[key, "n_bytes", "n_tokens"])

    chosen = docs.select(F.col(key), F.col(text).alias("text"))
    return chosen.mapInArrow(run, f"`{key}` {chosen.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long")
