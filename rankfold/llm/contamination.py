"""Benchmark questions inside documents, also with other numbers, names or units.

Texts become templates: numbers, units and names turn into typed placeholders.
Windows of template words are looked up by hash. From each window found, question and
document are compared word by word, so a changed word costs no more than itself. Where
a question was given new parameters its template still matches, and its slots must
agree: one value of the question always stands for one value of the document. The plain
lower-case words are compared alongside, which finds copies whose capital letters
changed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rankfold.llm.arrow_text import byte_codes, chunks, gather_spans, mix, span_hashes, utf8, word_spans
from rankfold.llm.landing import land

WINDOW = 5
LEAST_SHARE = 0.8
LONG_RUN = 20
LEAST_ORDINARY = 2
#: Benchmark text that one pass over the documents looks for.
PASS_CHARACTERS = 8_000_000
#: Words that are compared at a time.
STEP = 1 << 20
UNITS = """mm cm m km in ft yd mi mg g kg t oz lb lbs ml l s sec min h hr hrs hour hours minute minutes second seconds day
days week weeks month months year years km/h kmh mph hz khz mhz ghz kb mb gb tb w kw v a k c f pa bar j kj cal kcal usd
eur gbp dollar dollars euro euros pound pounds cent cents percent metre metres meter meters mile miles inch inches foot
feet litre litres liter liters gram grams kilogram kilograms""".split()

_BYTES = np.arange(256)
_LETTER = np.isin(_BYTES | 32, range(97, 123)) & (_BYTES < 128)
_DIGIT = (_BYTES >= 48) & (_BYTES < 58)
_SEPARATOR = ~(_LETTER | _DIGIT | (_BYTES >= 128))
_STOP = np.isin(_BYTES, list(b".!?:\n"))
_MARK = np.isin(_BYTES, list(b".,"))
_JOINT = np.isin(_BYTES, list(b" -'"))
_CODES = byte_codes()
_CODES[65:91] = _CODES[97:123]
#: Bounds of code points: scripts written without spaces, and punctuation beyond ASCII.
_SPACELESS = np.array([0x0E00, 0x10A0, 0x1780, 0x1800, 0x1950, 0x19E0, 0x1A20, 0x1AB0, 0x3005, 0x3008, 0x3040, 0x30FB, 0x30FC, 0x3100, 0x31F0, 0x3200, 0x3400, 0x4DC0, 0x4E00, 0xA000, 0xA9E0, 0xAA00, 0xAA60, 0xAAE0, 0xF900, 0xFB00, 0xFF66, 0xFFA0, 0x20000, 0x40000])
_PUNCTUATION = np.array([0x2000, 0x200C, 0x200E, 0x2070, 0x3000, 0x3005, 0x3008, 0x3020, 0x30FB, 0x30FC, 0xFF01, 0xFF10, 0xFF1A, 0xFF21, 0xFF3B, 0xFF41, 0xFF5B, 0xFF66])
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes that ignore the case of ASCII and Latin-1 letters."""
    folded = data.copy()
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    folded[capital] += 0x20
    return span_hashes(folded, starts, ends, _CODES)


def _unit_hashes() -> np.ndarray:
    data, offsets = utf8(pa.array(UNITS))
    return np.sort(_hash_words(data, offsets[:-1], offsets[1:]))


@dataclass
class Stream:
    """The words of a chunk of texts in a form in which they can be compared.

    ``codes`` are word hashes or, for slots, their type. ``values`` tell what fills a
    slot and are 0 elsewhere. ``row`` is the text of each word and ``first`` the number
    of the plain word it starts with. Only windows with a ``telling`` word are searched.
    """

    codes: np.ndarray
    values: np.ndarray
    row: np.ndarray
    first: np.ndarray
    telling: np.ndarray

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Place and hash of all windows that have enough ordinary words."""
        at, hashes = self.sequences(WINDOW)
        telling, slots = (np.r_[0, np.cumsum(x)] for x in (self.telling, self.values > 0))
        good = (telling[at + WINDOW] > telling[at]) & (slots[at + WINDOW] - slots[at] <= WINDOW - LEAST_ORDINARY)
        return at[good], hashes[good]

    def sequences(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Place and hash of every ``size`` words in a row."""
        n = len(self.row) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.full(n, 11, np.uint64)
        with np.errstate(over="ignore"):
            for i in range(size):
                total = mix(total * np.uint64(31) + self.codes[i : i + n])
        at = np.flatnonzero(self.row[:n] == self.row[size - 1 :])
        return at, total[at]


def _split(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word. In scripts without spaces each character is one."""
    lead = np.flatnonzero(data >= 0xE0)
    if not len(lead):
        return word_spans(data, offsets, _SEPARATOR)
    four = data[lead] >= 0xF0
    a, b, c, d = (data[np.minimum(lead + i, len(data) - 1)].astype(np.int64) & 63 for i in range(4))
    point = np.where(four, (a & 7) << 18 | b << 12 | c << 6 | d, (a & 15) << 12 | b << 6 | c)
    single, mark = (np.searchsorted(bounds, point, side="right") % 2 == 1 for bounds in (_SPACELESS, _PUNCTUATION))
    spaced = data.copy()
    spaced[(lead[mark][:, None] + np.arange(3)).ravel()] = 32
    cuts = np.r_[offsets, lead[single], (lead + 3 + four)[single]]
    starts, ends, _ = word_spans(spaced, cuts, _SEPARATOR)
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def _whole_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with the parts of numbers such as 3.5 or 1,200 put together."""
    after, before = starts[1:], ends[:-1]
    part = (row[1:] == row[:-1]) & (after == before + 1) & _MARK[data[before % len(data)]] & _DIGIT[data[before - 1]] & _DIGIT[data[after]]
    return starts[np.r_[True, ~part]], ends[np.r_[~part, True]], row[np.r_[True, ~part]]


def streams(texts: pa.Array) -> list[Stream]:
    """The plain words of the texts and two templates. In the first, capitalised words
    inside sentences are names; in the second, those that start a sentence are too."""
    data, offsets = utf8(texts)
    starts, ends, row = _split(data, offsets)
    if not len(row):
        none = np.zeros(0, np.uint64)
        return [Stream(none, none, row, np.zeros(1, np.int64), none > 0)] * 3
    starts, ends, row = _whole_numbers(data, starts, ends, row)
    words = _hash_words(data, starts, ends)
    units = _unit_hashes()
    digits, stops = (np.r_[0, np.cumsum(table[data])] for table in (_DIGIT, _STOP))
    number = digits[ends] > digits[starts]
    unit = units[np.minimum(np.searchsorted(units, words), len(units) - 1)] == words
    first, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    capital = ((first >= 65) & (first < 91)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    inside = np.r_[False, (row[1:] == row[:-1]) & (stops[starts[1:]] == stops[ends[:-1]])]
    joined = np.r_[False, (row[1:] == row[:-1]) & (starts[1:] == ends[:-1] + 1) & _JOINT[data[starts[1:] - 1]]]

    def template(names: np.ndarray, telling: np.ndarray) -> Stream:
        """A run of names is one slot with the value of its first word."""
        slot = np.select([number, unit, names], [_NUMBER, _UNIT, _NAME], np.uint64(0))
        name = slot == _NAME
        at = np.flatnonzero(~(joined & name & np.r_[False, name[:-1]]))
        filled = slot[at] > 0
        return Stream(np.where(filled, slot[at], words[at]), np.where(filled, words[at], np.uint64(0)), row[at], np.r_[at, len(row)], filled & telling[at])

    every = np.ones(len(row), bool)
    plain = Stream(words, np.zeros(len(row), np.uint64), row, np.arange(len(row) + 1), every)
    return [plain, template(capital & inside, every), template(capital, capital & ~inside)]


def _slices(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about ``STEP`` or less."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + STEP, side="right")))
        yield slice(start, stop)
        start = stop


def _distinct(*columns: np.ndarray) -> list[np.ndarray]:
    """The distinct rows of some columns, sorted by the first, then the next."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return [c[new] for c in columns]


class Items:
    """Benchmark texts with their windows sorted by hash, to be found in other texts."""

    def __init__(self, texts: pa.Array):
        self.streams = streams(texts)
        self.bounds = [np.searchsorted(s.row, np.arange(len(texts) + 1)) for s in self.streams]
        self.words = np.diff(self.bounds[0])
        self.windows = []
        for s in self.streams:
            at, hashes = s.windows()
            order, known = np.argsort(hashes), np.zeros(1 << 20, bool)
            known[hashes >> np.uint64(44)] = True
            self.windows.append((at[order], hashes[order], known))
        self.short = {}
        for size in range(1, WINDOW):
            at, hashes = self.streams[0].sequences(size)
            whole = self.words[self.streams[0].row[at]] == size
            if whole.any():
                order = np.argsort(hashes[whole])
                self.short[size] = self.streams[0].row[at[whole][order]], hashes[whole][order]

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, item and share of the item's words for every text that holds one."""
        none = np.zeros(0, np.int64)
        covered, long = [(none, none, none)], [(none, none)]
        forms = streams(texts)
        for i, text in enumerate(forms):
            row, item, start = self._lines(i, text)
            for part in _slices(np.diff(self.bounds[i])[item]):
                words, runs = self._compare(i, text, row[part], item[part], start[part])
                covered.append(words)
                long.append(runs)
        row, item, _ = _distinct(*map(np.concatenate, zip(*covered)))
        new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (item[1:] != item[:-1])][: len(row)])
        row, item, met = row[new], item[new], np.diff(np.r_[new, len(row)])
        share = met / self.words[item]
        pair, runs = row * len(self.words) + item, np.concatenate([r * len(self.words) + i for r, i in long])
        held = (share >= LEAST_SHARE) | np.isin(pair, runs)
        short = self._find_short(forms[0])
        return np.r_[row[held], short[0]], np.r_[item[held], short[1]], np.r_[share[held], np.ones(len(short[0]))]

    def _find_short(self, text: Stream) -> list[np.ndarray]:
        """Row and item where all words of an item without windows stand in a row."""
        pairs = [[np.zeros(0, np.int64)] * 2]
        for size, (items, hashes) in self.short.items():
            at, wanted = text.sequences(size)
            low = np.searchsorted(hashes, wanted)
            hit = hashes[np.minimum(low, len(hashes) - 1)] == wanted
            row, low = _distinct(text.row[at[hit]], low[hit])
            n = np.searchsorted(hashes, hashes[low], side="right") - low
            pairs.append([np.repeat(row, n), items[gather_spans(low, n)]])
        return list(map(np.concatenate, zip(*pairs)))

    def _lines(self, i: int, text: Stream) -> list[np.ndarray]:
        """Where texts and items have a window in common: row, item, and the place in
        the text at which the item's first word would stand."""
        place, hashes, known = self.windows[i]
        at, wanted = text.windows()
        maybe = known[wanted >> np.uint64(44)]
        at, wanted = at[maybe], wanted[maybe]
        low = np.searchsorted(hashes, wanted)
        n = np.searchsorted(hashes, wanted, side="right") - low
        at, low, n = at[n > 0], low[n > 0], n[n > 0]
        lines = [[np.zeros(0, np.int64)] * 3]
        for part in _slices(n):
            own, other = place[gather_spans(low[part], n[part])], np.repeat(at[part], n[part])
            item = self.streams[i].row[own]
            lines.append(_distinct(text.row[other], item, other - own + self.bounds[i][item]))
        return _distinct(*map(np.concatenate, zip(*lines)))

    def _compare(self, i: int, text: Stream, row: np.ndarray, item: np.ndarray, start: np.ndarray) -> tuple[tuple, tuple]:
        """Words of the items that equal the text's along the given lines, as row, item
        and word; and row and item of those with an unbroken run of ``LONG_RUN`` words.

        Equal words count in matching windows and up to ``WINDOW`` words around them.
        A line on which a slot's value stands for two values of the text is left out.
        """
        own, begin = self.streams[i], self.bounds[i][item]
        size = self.bounds[i][item + 1] - begin
        line, k = np.repeat(np.arange(len(item)), size), gather_spans(begin, size)
        at = start[line] + k - begin[line]
        there = np.clip(at, 0, len(text.row) - 1)
        same = (at == there) & (text.row[there] == row[line]) & (text.codes[there] == own.codes[k])
        value = own.values[k]
        equal, ordinary = (np.r_[0, np.cumsum(x)] for x in (same, same & (value == 0)))
        left, right = np.arange(len(k)), np.minimum(np.arange(len(k)) + WINDOW, len(k))
        stop = np.cumsum(size)[line]
        window = np.flatnonzero((left + WINDOW <= stop) & (equal[right] - equal[left] == WINDOW) & (ordinary[right] - ordinary[left] >= LEAST_ORDINARY))

        def spread(by: int) -> np.ndarray:
            low = np.maximum(window - by, (stop - size[line])[window])
            high = np.minimum(window + WINDOW + by, stop[window])
            return np.cumsum(np.bincount(low, minlength=len(k) + 1) - np.bincount(high, minlength=len(k) + 1))[:-1] > 0

        run, near = spread(0), same & spread(WINDOW)
        filled = near & (value > 0)
        a, b, _ = _distinct(line[filled], value[filled].view(np.int64), text.values[there[filled]].view(np.int64))
        torn = np.zeros(len(item), bool)
        torn[a[1:][(a[1:] == a[:-1]) & (b[1:] == b[:-1])]] = True
        run, near = run & ~torn[line], near & ~torn[line]

        width = own.first[k + 1] - own.first[k]
        number = np.cumsum(np.r_[True, (run[1:] != run[:-1]) | (line[1:] != line[:-1])][: len(k)]) - 1
        long = line[run & (np.bincount(number, width * run)[number] >= LONG_RUN)]
        words = gather_spans(own.first[k[near]], width[near])
        line = np.repeat(line[near], width[near])
        return (row[line], item[line], words), tuple(_distinct(row[long], item[long]))


def _blocks(rows: Iterable[Row]) -> Iterator[list[Row]]:
    """Rows in lists of about ``PASS_CHARACTERS`` characters of text."""
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += len(row.text)
        if size >= PASS_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: ``key``, ``item`` and ``share``, the part
    of the item's words that the document repeats in place.

    An item is held if that part is ``LEAST_SHARE`` or more, so single words may differ,
    or if ``LONG_RUN`` of its words stand in the document without a break.

    Items of fewer than ``WINDOW`` words are held where all their words stand in a row,
    so an item of one common word is held by every text with that word. In scripts
    without spaces characters count as words. Rows with a null key or text match
    nothing, repeated rows count once, and other columns are ignored.
    """
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where("item is not null and text is not null").distinct()
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null and text is not null")
    names, found = to_arrow_type(items.schema["item"].dataType), None
    for block in _blocks(items.toLocalIterator()):
        known = docs.sparkSession.sparkContext.broadcast((Items(pa.array([r.text for r in block])), pa.array([r.item for r in block], names)))

        def run(batches: Iterable[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for part in chunks(batches, limit=2 << 20):
                row, number, share = known.value[0].find(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), known.value[1].take(pa.array(number)), pa.array(share)], names=["key", "item", "share"])

        hits = land(texts.mapInArrow(run, f"key {texts.schema[0].dataType.simpleString()}, item {items.schema[0].dataType.simpleString()}, share double"), "benchmark-hits")
        known.destroy()
        found = hits if found is None else found.union(hits)
    if found is None:
        return docs.select(F.col(key), F.lit(None).cast(benchmark.schema[item].dataType).alias(item), F.lit(0.0).alias("share")).limit(0)
    return found.groupBy(F.col("key").alias(key), F.col("item").alias(item)).agg(F.max("share").alias("share"))
