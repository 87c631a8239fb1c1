"""Turning broker records into typed events, and the record-level checks around it.

All operators here are narrow (per-row) except the record de-duplication, which
shuffles on the record key ``(kafka_partition, kafka_offset)``. That key is unique
per message, so the shuffle cannot be skewed by a hot user or item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfold.functions.events import flag_columns, parse_utc_instant
from rankfold.sources.messages import EVENT_FIELDS, EVENT_JSON_SCHEMA

RECORD_KEY = ["kafka_partition", "kafka_offset"]
DECODED_COLUMNS = RECORD_KEY + list(EVENT_FIELDS)
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
TEXT_FIELDS = ("event_id", "event_type", "timestamp", "session_id", "device_type")
#: A text field whose value is a number, true, false, an object or an array, at any
#: depth. Quotes inside JSON strings are escaped, so this can't match within one.
UNQUOTED_TEXT_FIELD = r'"(' + "|".join(TEXT_FIELDS) + r')"\s*:\s*[-0-9tf{\[]'
#: A record's object between a name and a checksum of the record.
FRAMED_EVENT = T.StructType([T.StructField("event", EVENT_JSON_SCHEMA), T.StructField("end", T.LongType())])


def decoded_struct(value: Column) -> Column:
    """Parse one record's bytes into the seven event fields.

    Null bytes, bytes that are not UTF-8 and text that is not exactly one JSON object
    give a struct of nulls. Inside an object a field is null when it is missing, null or
    of the wrong kind (a quoted or out-of-range id), and the other fields survive.

    The text is parsed once, inside a frame whose last field is the record's checksum.
    That field is only found where the text is one whole value. The parser turns other
    values into text, so the few records that may hold such a field are looked at again.
    """
    text, end = F.when(F.is_valid_utf8(value), value.cast("string")), F.crc32(value)
    framed = F.concat(F.lit('{"event":'), text, F.lit(',"end":'), end.cast("string"), F.lit("}"))
    frame = F.from_json(framed, FRAMED_EVENT, JSON_OPTIONS)
    # Bound once per record. Spark would otherwise evaluate what several fields share ahead
    # of them, and so look again at every record instead of the few odd ones.
    once = F.array(F.struct(frame.alias("frame"), end.alias("end"), text.alias("text"), text.rlike(UNQUOTED_TEXT_FIELD).alias("odd")))

    def fields(record: Column) -> Column:
        parsed = F.when(record["frame"]["end"] == record["end"], record["frame"]["event"])

        def field(name: str) -> Column:
            if name not in TEXT_FIELDS:
                return parsed[name]
            own = F.to_json(F.try_variant_get(F.try_parse_json(record["text"]), f"$.{name}", "variant"))
            kept = F.when(~record["odd"] | own.startswith('"'), parsed[name])
            return parse_utc_instant(kept) if name == "timestamp" else kept

        return F.struct(*[field(name).alias(name) for name in EVENT_FIELDS])

    return F.transform(once, fields)[0]


def decode_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode every broker record, without de-duplication (narrow).

    ``keep`` names record columns to carry next to the decoded fields. The fields come
    out of a generator, as Spark would decode again for every filter on a plain column.
    """
    return records.select(*RECORD_KEY, *(keep or []), F.inline(F.array(decoded_struct(F.col("value")))))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record key; rows with the same key are identical copies."""
    return df.dropDuplicates(RECORD_KEY)


def decode_event_messages(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed events, one row per distinct record.

    Decoding runs before the de-duplication so that the shuffle carries only the
    decoded fields a caller keeps after column pruning, not the raw payload.
    """
    return distinct_records(decode_records(records, keep))


def all_fields_null(df_cols=EVENT_FIELDS) -> Column:
    cond = F.lit(True)
    for n in df_cols:
        cond = cond & F.col(n).isNull()
    return cond


def quarantine_reason() -> Column:
    """The first check a decoded record fails, or null when it can feed features."""
    return (
        F.when(all_fields_null(), F.lit("unreadable"))
        .when(F.col("timestamp").isNull(), F.lit("no_timestamp"))
        .when(F.col("user_id").isNull(), F.lit("no_user"))
        .when(F.col("item_id").isNull(), F.lit("no_item"))
    )


def quarantine_bad_messages(records: DataFrame) -> DataFrame:
    """Records that cannot feed features, with the raw bytes and the first reason."""
    decoded = decode_event_messages(records, keep=["kafka_timestamp", "value"])
    return decoded.select(
        *RECORD_KEY, "kafka_timestamp", "value", quarantine_reason().alias("reason")
    ).where(F.col("reason").isNotNull())


def event_type_flags(events: DataFrame) -> DataFrame:
    """0/1 ``is_view``, ``is_purchase``, ``is_like`` by exact type match."""
    return events.withColumns(flag_columns(F.col("event_type")))


def dedupe_payloads(records: DataFrame) -> DataFrame:
    """Keep one record per distinct payload: the earliest broker time, then the
    lowest partition, then the lowest offset. Null payloads are dropped.

    Implemented as a grouped ``min`` over a struct ordered by those three keys, so
    it is one partially-aggregated shuffle on the payload bytes; a payload that is
    repeated many times is combined map-side before the shuffle.
    """
    recs = distinct_records(records.select(*RECORD_KEY, "kafka_timestamp", "value")).where(
        F.col("value").isNotNull()
    )
    first = recs.groupBy("value").agg(
        F.min(F.struct("kafka_timestamp", "kafka_partition", "kafka_offset")).alias("_k")
    )
    return first.select(
        F.col("_k.kafka_partition").alias("kafka_partition"),
        F.col("_k.kafka_offset").alias("kafka_offset"),
        F.col("_k.kafka_timestamp").alias("kafka_timestamp"),
        "value",
    )


def event_to_json(events: DataFrame) -> DataFrame:
    """One UTF-8 JSON object per event, timestamps written to the microsecond in UTC."""
    body = F.struct(
        "event_id",
        "user_id",
        "item_id",
        "event_type",
        F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
        "session_id",
        "device_type",
    )
    return events.select(*RECORD_KEY, F.to_json(body).alias("value"))
