"""From raw documents to token ids for training, in five stages.

Each stage takes all documents that its predecessor kept and returns them without
those it rejects. Its result is written to the shared folder before the next stage
reads it, so a lost executor or a restart never repeats earlier stages. The first stage
numbers the rows in ``row_id``; later ones tell them apart by it, as a doc_id can be null
or repeated. The last stage leaves it out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm import contamination, language_id, piece_codec, secret_scan, shingle_join
from rankfold.llm.jobs import PIECE_MODEL, tokenizer_file
from rankfold.llm.landing import land
from rankfold.session import prepare
from rankfold.sources.tables import read_input


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: null, empty and letterless texts. Missing ``lang``
    values are filled with the prediction, or stay null where no document has one to
    learn from."""
    model = language_id.train_language_model(docs, language_id.read_pieces(tokenizer_file(PIECE_MODEL)))
    names = [f"c{i}" for i in range(len(docs.columns))]
    found = language_id.add_language(docs.toDF(*names), model, text=names[docs.columns.index("text")]).where("score > 0")
    lang = F.coalesce(names[docs.columns.index("lang")], F.nullif("lang_pred", F.lit(language_id.UNDETERMINED)))
    kept = found.select(*((lang if c == "lang" else F.col(n)).alias(c) for n, c in zip(names, docs.columns)))
    return kept.withColumn("row_id", F.monotonically_increasing_id())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, directly or
    through others, keep the one with the smallest doc_id."""
    groups = shingle_join.similar_documents(docs, key="row_id").join(docs.select("row_id", "doc_id"), "row_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row_id")
    return docs.join(kept, "row_id", "left_semi").select(*docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, copied or with new parameters."""
    leaks = contamination.contaminated_documents(docs, read_input(spark, sf_dir, "benchmark"), key="row_id")
    return docs.join(leaks.select("row_id"), "row_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; every document stays."""
    clean = secret_scan.mask_secrets(docs, secret_scan.scan_documents(docs, key="row_id"), key="row_id")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document with an end id: ``doc_id``, ``n_tokens``, ``ids``."""
    coded = piece_codec.encode_documents(docs, tokenizer_file(PIECE_MODEL))
    return coded.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_languages),
    ("near_copies", keep_one_of_each_group),
    ("benchmark", drop_benchmark_items),
    ("secrets", mask_secrets),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents below ``sf_dir`` that pass all stages."""
    docs = read_input(prepare(spark), sf_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), name)
    return docs
