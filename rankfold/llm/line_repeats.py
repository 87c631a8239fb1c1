"""Removal of lines that already stand in an earlier document.

Lines travel as hashes with their document and position. Hashes are dealt to range
partitions and sorted there by document and position, so that the first document of
each line streams past before all others. What comes back is a bitmap of kept lines
for each document that loses some; texts are read again only to apply it. Everything
runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rankfold.llm.landing import land

LEAST_LENGTH = 10
#: Lines that make up more than one in so many are settled without a shuffle.
HOT_SHARE = 5000
SAMPLE = 2_000_000
_BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lower_ascii(text: Column) -> Column:
    """A-Z in lower case and all other letters as they are."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _frequent_firsts(lines: DataFrame) -> DataFrame:
    """First document of each line that makes up more than a ``HOT_SHARE``-th of about
    ``SAMPLE`` lines: fewer than ``HOT_SHARE`` rows. The sample only decides which lines
    are settled this way; their first documents come from all lines."""
    total = lines.count()
    some = lines.select("a").sample(min(1.0, SAMPLE / max(total, 1)), seed=1).groupBy("a").count()
    frequent = some.where(F.col("count") > min(total, SAMPLE) / HOT_SHARE).select("a")
    return land(lines.join(F.broadcast(frequent), "a").groupBy("a", "b").agg(F.min("doc").alias("first")), "frequent-lines")


def line_bitmaps(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which lines of each document stay, for documents that lose any.

    Returns ``doc``, ``version`` (a hash of the text, which tells rows with equal keys
    apart) and ``kept``: entries (word, bits) with one bit per line, 64 lines to a word,
    in order. Words that keep all their lines are left out.
    """
    own = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull())
    rows = own.select(F.col(key).alias("doc"), F.xxhash64(text).alias("version"), F.posexplode(F.split(_lower_ascii(F.col(text)), "\n")).alias("at", "line"))
    rows = rows.withColumn("line", F.btrim("line", F.lit(_BLANKS))).where(F.length("line") >= LEAST_LENGTH)
    lines = land(rows.select("doc", "version", "at", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")), "lines")

    settled = lines.join(F.broadcast(_frequent_firsts(lines)), ["a", "b"], "left")
    in_order = Window.partitionBy("a", "b").orderBy("doc", "at")
    others = settled.where("first is null").repartitionByRange("a", "b").withColumn("first", F.first("doc").over(in_order))
    dropped = settled.where("doc > first").unionByName(others.where("doc > first"))

    words = dropped.groupBy("doc", "version", F.shiftright("at", 6).alias("word")).agg(F.expr("~bit_or(shiftleft(1L, at & 63))").alias("bits"))
    return words.groupBy("doc", "version").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("kept"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every line that a document with a smaller key holds too. Lines are compared
    without blanks at their ends and without regard to the case of A-Z; those shorter
    than ``LEAST_LENGTH`` characters stay. Repeats inside the first document stay.

    Returns ``key``, ``n_lines``, ``n_dropped`` and ``kept``, the remaining lines joined
    by newlines. Null and empty texts are one empty line. Rows with a null key keep
    everything and take nothing from others, and so do copies of one row from each
    other. Every input row gives one row; other columns are ignored.
    """
    full = "aggregate(kept, array(0L), (all, w) -> concat(all, array_repeat(-1L, w.word + 1 - size(all)), array(w.bits)))"
    bitmaps = line_bitmaps(docs, key, text).select("doc", "version", F.expr(full).alias("bits"))
    own = docs.select(F.col(key).alias("own"), F.coalesce(text, F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    both = own.join(bitmaps, (F.col("own") == F.col("doc")) & (F.col("hash") == F.col("version")), "left")
    bit = "shiftrightunsigned(get(bits, shiftright(i, 6) + 1), i & 63) & 1"
    both = both.select("own", F.split("text", "\n").alias("lines"), "bits")
    both = both.select("own", F.size("lines").alias("n"), F.when(F.col("bits").isNull(), F.col("lines")).otherwise(F.expr(f"filter(lines, (line, i) -> coalesce({bit}, 1) = 1)")).alias("left"))
    return both.select(F.col("own").alias(key), F.col("n").cast("long").alias("n_lines"), (F.col("n") - F.size("left")).cast("long").alias("n_dropped"), F.array_join("left", "\n").alias("kept"))
