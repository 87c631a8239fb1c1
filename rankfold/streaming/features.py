"""Streaming feature jobs: windowed user and item counters from the event topic.

Each job is one Structured Streaming query: decode, de-duplicate record copies,
aggregate per key and 5-minute window under a watermark, and append every closed
window once through ``foreachBatch`` into a table partitioned by ``batch_id``.
A batch overwrites only its own partition, so a micro-batch replayed after a
failure replaces its rows instead of adding them again.

The watermark is kept on the window start rather than on the raw event time. An
event's window ``[s, s + 5 min)`` closes when some earlier record is at least 10
minutes past ``s + 5 min``; with window starts aligned to 5 minutes this is
exactly ``s <= max_start - 15 min``, which is Spark's eviction rule for a
watermark of ``max_start - 15 min`` on the start column. Using the same column
for de-duplication means copies are dropped with state that expires, and only
rows of windows already closed are discarded as late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rankfold.functions.events import type_flag
from rankfold.operators.events import RECORD_KEY, decode_records

WINDOW_MINUTES = 5
WINDOW_WATERMARK = "15 minutes"

PARTITIONS = "spark.sql.shuffle.partitions"
MIN_STATE_PARTITIONS = 8

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spilled to local disk and
    checkpointed as changelogs), so per-key window and de-duplication state can
    grow past executor memory. Must be set before a query first starts; the
    choice is then part of its checkpoint."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def start_query(writer: DataStreamWriter, spark: SparkSession, available_now: bool = True) -> StreamingQuery:
    """Start a query with one shuffle partition per task that can run at once.

    Every micro-batch opens and commits the state of every partition, however little
    arrives, so the session's number, meant for whole tables, would set the pace. The
    number of the first start stays in the checkpoint.
    """
    usual = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(usual), max(MIN_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)))
    try:
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(PARTITIONS, usual)


def dealt_records(records: DataFrame) -> DataFrame:
    """Deal the records to all tasks before they are decoded, however few files or topic
    partitions they come from. De-duplication by record needs no further shuffle."""
    return records.repartition(*RECORD_KEY)


@dataclass(frozen=True)
class StreamFeatureSpec:
    key: str
    prefix: str


USER_STREAM = StreamFeatureSpec("user_id", "")
ITEM_STREAM = StreamFeatureSpec("item_id", "item_")


def windowed_counts(records: DataFrame, spec: StreamFeatureSpec) -> DataFrame:
    """The streaming aggregation: closed windows only, in append mode."""
    decoded = decode_records(dealt_records(records)).where(F.col("timestamp").isNotNull())
    started = decoded.withColumn("_start", F.window("timestamp", f"{WINDOW_MINUTES} minutes").start)
    deduped = started.withWatermark("_start", WINDOW_WATERMARK).dropDuplicatesWithinWatermark(RECORD_KEY)
    p = spec.prefix
    return deduped.groupBy(spec.key, "_start").agg(
        F.count(F.lit(1)).alias(f"{p}total_events_5m"),
        F.sum(type_flag(F.col("event_type"), "view")).cast("long").alias(f"{p}total_views_5m"),
        F.sum(type_flag(F.col("event_type"), "purchase")).cast("long").alias(f"{p}total_purchases_5m"),
        F.sum(type_flag(F.col("event_type"), "like")).cast("long").alias(f"{p}total_likes_5m"),
    ).select(
        spec.key,
        F.col("_start").alias("event_timestamp"),
        (F.col("_start") + F.expr(f"INTERVAL {WINDOW_MINUTES} MINUTES")).alias("window_end"),
        f"{p}total_events_5m",
        f"{p}total_views_5m",
        f"{p}total_purchases_5m",
        f"{p}total_likes_5m",
    )


def batch_partition_writer(table_path: str):
    """``foreachBatch`` sink: the batch's rows replace ``batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")

    return write


def start_feature_stream(
    records: DataFrame,
    spec: StreamFeatureSpec,
    table_path: str,
    checkpoint: str,
    query_name: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the feature query; it keeps its own checkpoint, so the user and item
    queries run, fail and resume independently."""
    use_rocksdb_state(records.sparkSession)
    writer = (
        windowed_counts(records, spec)
        .writeStream.outputMode("append")
        .foreachBatch(batch_partition_writer(table_path))
        .option("checkpointLocation", checkpoint)
        .queryName(query_name)
    )
    return start_query(writer, records.sparkSession, available_now)


def run_to_end(query: StreamingQuery) -> list[dict]:
    """Wait for an ``availableNow`` query to finish and return its progress
    reports; a failed query raises instead of being ignored."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {query.name} failed") from query.exception()
    return list(query.recentProgress)


def dropped_by_watermark(progress: list[dict]) -> int:
    """Rows dropped as late over the given progress reports."""
    total = 0
    for p in progress:
        for op in p.get("stateOperators", []):
            total += int(op.get("numRowsDroppedByWatermark", 0))
    return total


def read_feature_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path)
