"""The interaction-event message format and the broker topic as a source.

Each broker record carries one UTF-8 JSON event object in ``value``. The schema is
fixed and never inferred. ``timestamp`` is read as text and turned into an instant
by :func:`rankfold.functions.events.parse_utc_instant`, which rejects anything that
is not a real ISO-8601 UTC date-time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENT_JSON_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("device_type", T.StringType()),
    ]
)

EVENT_FIELDS = tuple(f.name for f in EVENT_JSON_SCHEMA.fields)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "user_events",
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the event topic and expose the broker record columns.

    Lost offsets (retention ran out) do not fail the query.
    Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().selectExpr(
        "CAST(partition AS INT) AS kafka_partition",
        "offset AS kafka_offset",
        "timestamp AS kafka_timestamp",
        "value",
    )


def read_record_files_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """A file stream of broker records with the same columns as the topic.

    Used where the broker is not reachable: files of ``RECORD_SCHEMA`` rows dropped
    into ``folder`` are picked up in arrival order.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str = "user_events") -> None:
    """Publish ``value`` strings (one JSON object each) to a topic, unkeyed.
    Needs the Kafka connector on the classpath."""
    (
        messages.selectExpr("CAST(value AS BINARY) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
