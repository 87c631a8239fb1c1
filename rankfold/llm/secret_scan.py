"""Secret scans over a ledger of text versions.

Every version of every document is addressed by its content. The ledger remembers
which contents each rule version has read and what it found; only pairs that are not
in it are scanned, once, however many documents share the content. Findings are then
joined back to all documents. Everything runs as DataFrame functions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rankfold.llm.landing import land, run_folder
from rankfold.sources.tables import path_exists


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, from the left and without overlaps, whose ``group``
    has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(f'{self.pattern} {self.group} {self.least}'.encode()).hexdigest()[:12]}"


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)


class BlobLedger:
    """Scanned contents and findings, as tables in one folder that runs add to."""

    SCANNED = "blob string, rule string"
    FINDINGS = "blob string, rule string, start long, end long"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def read(self, table: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{table}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def add(self, findings: DataFrame, scanned: DataFrame) -> None:
        """Findings go first: a scan that breaks off is repeated, and readers take
        repeated findings once."""
        findings.write.mode("append").parquet(f"{self.folder}/findings")
        scanned.write.mode("append").parquet(f"{self.folder}/scanned")


def _found(rule: Rule) -> Column:
    """Per match of a text: the length of the text before it since the last match,
    its own length, and the length of the part that counts. Lengths are in code
    points."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split("text", rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length)
    part = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.length)
    return F.arrays_zip(F.slice(between, 1, F.size(whole)).alias("gap"), whole.alias("whole"), part.alias("part"))


def scan_blobs(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Spans that each blob's ``due`` rules find: ``blob``, ``rule``, ``start`` and
    ``end`` in code points. Texts without a match pass one search per rule. Rows may be
    repeated; each gives its own spans."""
    none = F.lit(None).cast("array<struct<gap:int,whole:int,part:int>>")
    hits = [
        F.struct(F.lit(r.version).alias("rule"), F.lit(r.least).alias("least"), F.when(F.array_contains("due", r.version) & F.col("text").rlike(r.pattern), _found(r)).otherwise(none).alias("found"))
        for r in rules
    ]
    rows = texts.select("blob", F.monotonically_increasing_id().alias("row"), F.explode(F.filter(F.array(*hits), lambda h: h["found"].isNotNull())).alias("h"))
    rows = rows.select("blob", "row", "h.rule", "h.least", F.posexplode("h.found").alias("i", "m"))
    before = Window.partitionBy("row", "rule").orderBy("i")
    end = F.sum(F.col("m.gap") + F.col("m.whole")).over(before)
    return rows.withColumn("end", end).where(F.col("m.part") >= F.col("least")).select("blob", "rule", (F.col("end") - F.col("m.whole")).alias("start"), "end")


def scan_documents(docs: DataFrame, ledger_folder: str | None = None, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All spans that ``rules`` find in every whole text.

    Returns ``key`` and ``spans``, an array of (start, order, kind, end) sorted by
    start and then by the order of the rules; it is empty for clean, null and empty
    texts. Every input row gives one row; other columns are ignored. With
    ``ledger_folder`` a later call scans only contents and rule versions that are new.
    """
    spark = docs.sparkSession
    ledger = BlobLedger(spark, ledger_folder or run_folder(spark, "ledger"))
    own = docs.select(F.col(key).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    paths = land(own.select("path", "blob"), "paths")

    versions = F.array(*(F.lit(r.version) for r in rules))
    seen = ledger.read("scanned", ledger.SCANNED).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    due = paths.groupBy("blob").agg(F.min("path").alias("path")).join(seen, "blob", "left")
    due = due.select("blob", "path", F.array_except(versions, F.coalesce("seen", F.array().cast("array<string>"))).alias("due")).where(F.size("due") > 0)
    due = land(due, "due")
    one = due.select(F.col("blob").alias("due_blob"), F.col("path").alias("due_path"), "due")
    texts = own.join(one, (F.col("blob") == F.col("due_blob")) & F.col("path").eqNullSafe(F.col("due_path")))
    ledger.add(scan_blobs(texts, rules), due.select("blob", F.explode("due").alias("rule")))

    order = reduce(lambda c, r: c.when(F.col("rule") == r[1].version, r[0]), enumerate(rules), F.when(F.lit(False), 0))
    kind = F.element_at(F.array(*(F.lit(r.kind) for r in rules)), F.col("order") + 1)
    found = ledger.read("findings", ledger.FINDINGS).distinct().withColumn("order", order).where("order is not null")
    spans = found.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("start", "order", kind.alias("kind"), "end"))).alias("spans"))
    empty = F.array().cast("array<struct<start:bigint,order:int,kind:string,end:bigint>>")
    return paths.join(spans, "blob", "left").select(F.col("path").alias(key), F.coalesce("spans", empty).alias("spans"))


def mask_secrets(docs: DataFrame, found: DataFrame, key: str = "doc_id", text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span replaced by ``mask``; overlapping spans become
    one. All columns stay, and so do rows in which nothing was found. Rows that share
    a key must be copies."""
    spans = found.where(F.size("spans") > 0).select(F.col(key).alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_key"])
    source = F.col(text)

    def step(done: Column, span: Column) -> Column:
        upto = F.greatest(done["at"], span["end"])
        before = F.substring(source, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.when(span["start"] < done["at"], F.struct(upto.alias("at"), done["out"].alias("out"))).otherwise(F.struct(upto.alias("at"), F.concat(done["out"], before, F.lit(mask)).alias("out")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("_spans", start, step, lambda done: F.concat(done["out"], F.substring(source, (done["at"] + 1).cast("int"), F.length(source))))
    joined = docs.join(spans, docs[key] == spans["_key"], "left")
    return joined.withColumn(text, F.when(F.col("_key").isNull(), source).otherwise(clean)).select(*docs.columns)
