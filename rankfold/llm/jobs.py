"""Training-data jobs over the text tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm import (
    contamination,
    importance,
    language_id,
    line_repeats,
    piece_codec,
    quality,
    repeats,
    secret_scan,
    shingle_join,
    token_counts,
    top_k,
    warc,
    word_runs,
)
from rankfold.session import prepare
from rankfold.sources.tables import read_input

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def tokenizer_file(name: str) -> str:
    """A public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """A stable fold number of a row, from its key alone."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. One fold of four is held out of training."""
    docs = read_input(prepare(spark), data_dir, "documents")
    model = language_id.train_language_model(docs.where(fold("doc_id", 4) != 2), language_id.read_pieces(tokenizer_file(PIECE_MODEL)))
    found = language_id.identify_language(docs, model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    docs = read_input(prepare(spark), data_dir, "documents")
    coded = piece_codec.encode_documents(docs, tokenizer_file(PIECE_MODEL))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it outgrows the context."""
    docs = read_input(prepare(spark), data_dir, "documents")
    counted = token_counts.count_tokens(docs, tokenizer_file(BYTE_TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding with all others, on
    components rounded down to 1/1024. Vectors with unusable components are left out."""
    rows = read_input(prepare(spark), data_dir, "embeddings")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long"))
    return top_k.exact_top_k(rows.where(usable).withColumn("vector", whole), F.col("vec_id") % 100 == 0, k=10)


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in freshly written and re-read web archives."""
    pages = read_input(prepare(spark), data_dir, "pages")
    return warc.archive_round_trip(pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document. Trusted positives are documents labelled as
    good, the rest is unlabelled; one fold of five is held out of training."""
    docs = read_input(prepare(spark), data_dir, "documents")
    good = read_input(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    model = quality.train_quality(docs.where(fold("doc_id", 5) != 0), good)
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    docs = read_input(prepare(spark), data_dir, "documents")
    found = secret_scan.scan_documents(docs)
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in secret_scan.RULES]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.similar_documents(read_input(prepare(spark), data_dir, "documents"), size=3, percent=90)


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or with new parameters."""
    docs = read_input(prepare(spark), data_dir, "documents")
    return contamination.contaminated_documents(docs, read_input(spark, data_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    cut = repeats.remove_repeats(read_input(prepare(spark), data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines of earlier ones."""
    cut = line_repeats.remove_repeated_lines(read_input(prepare(spark), data_dir, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def word_run_report(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the one with most
    repeats, and digests of all runs and of the text with each run cut to one period."""
    found = word_runs.collapse_runs(docs)
    repeats_first = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    best = found.withColumn("best", F.array_max(repeats_first))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn with preference for words of the benchmark."""
    docs = read_input(prepare(spark), data_dir, "documents")
    return importance.resample(docs, read_input(spark, data_dir, "benchmark"))
