"""Batch jobs over the interaction-event topic.

Every job takes ``(spark, data_dir)``: it reads the raw broker records from
``<data_dir>/event_messages.parquet``, decodes them and returns a DataFrame. Jobs
that land a table write it below the session's shared folder and return what they
wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.operators import events as ev_ops
from rankfold.operators import reports, sessions, windows
from rankfold.session import prepare, table_dir
from rankfold.sources.tables import commit_table, read_input

USER_WINDOW_COLUMNS = ["user_id", "event_timestamp", "window_end", "total_events_5m", "total_views_5m",
                       "total_purchases_5m", "total_likes_5m"]
ITEM_WINDOW_COLUMNS = ["item_id", "event_timestamp", "window_end", "item_total_events_5m",
                       "item_total_views_5m", "item_total_purchases_5m", "item_total_likes_5m"]
TYPED_EVENT_COLUMNS = ev_ops.DECODED_COLUMNS + ["event_date"]


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_input(spark, data_dir, "event_messages")


def decoded_events(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return ev_ops.decode_event_messages(raw_records(spark, data_dir), keep)


def decode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events, one per distinct broker record; bad input gives nulls."""
    return decoded_events(spark, data_dir).select(*ev_ops.DECODED_COLUMNS)


def event_type_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, case-sensitive view / purchase / like flags per record."""
    return ev_ops.event_type_flags(decoded_events(spark, data_dir)).select(
        "kafka_partition", "kafka_offset", "event_type", "is_view", "is_purchase", "is_like"
    )


def write_feature_table(df: DataFrame, path: str) -> DataFrame:
    """Land window features partitioned by the date of the window start."""
    return commit_table(df.withColumn("event_date", F.to_date("event_timestamp")), path, "event_date")


def user_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute user counters over the whole event table, landed as ``user_features``."""
    feats = windows.user_window_features(decoded_events(spark, data_dir))
    return write_feature_table(feats, table_dir(spark, "user_features")).select(*USER_WINDOW_COLUMNS)


def item_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute item counters over the whole event table, landed as ``item_features``."""
    feats = windows.item_window_features(decoded_events(spark, data_dir))
    return write_feature_table(feats, table_dir(spark, "item_features")).select(*ITEM_WINDOW_COLUMNS)


def user_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day: all events, views, purchases and likes."""
    return windows.daily_features(decoded_events(spark, data_dir), "user_id")


def sliding_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, one-hour windows sliding every five minutes."""
    return windows.sliding_activity(decoded_events(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot feed features, with their first failing check, landed
    as the ``quarantine`` table."""
    bad = ev_ops.quarantine_bad_messages(raw_records(spark, data_dir))
    return commit_table(bad, table_dir(spark, "quarantine"))


def dedupe_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per distinct payload: producer retries removed."""
    return ev_ops.dedupe_payloads(raw_records(spark, data_dir))


def ingest_events_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic as a typed event table partitioned by ``event_date``.

    Decoding happens once; the result is split into the typed table (records with
    a timestamp) and the quarantine (records without one). Both are written
    as a new whole version, so a rerun over the same input leaves the same table and
    never duplicates a row.
    """
    decoded = decoded_events(spark, data_dir, keep=["kafka_timestamp", "value"]).cache()
    try:
        typed = decoded.where(F.col("timestamp").isNotNull()).withColumn("event_date", F.to_date("timestamp"))
        events = commit_table(typed.select(*TYPED_EVENT_COLUMNS), table_dir(spark, "events"), "event_date")
        no_time = decoded.withColumn("reason", ev_ops.quarantine_reason()).where(
            F.col("reason").isin("unreadable", "no_timestamp")
        )
        commit_table(
            no_time.select("kafka_partition", "kafka_offset", "kafka_timestamp", "value", "reason"),
            table_dir(spark, "events_quarantine"),
        )
    finally:
        decoded.unpersist()
    return events.select(*TYPED_EVENT_COLUMNS)


def publish_event_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events as UTF-8 JSON messages, one object per line in a text folder.

    The folder stands in for the topic; the returned rows carry each message with
    its record key. ``out_dir`` must not exist yet; without it every run gets a
    folder of its own.
    """
    decoded = decoded_events(spark, data_dir).where(F.col("timestamp").isNotNull())
    messages = ev_ops.event_to_json(decoded)
    messages.select("value").write.text(out_dir or f"{table_dir(spark, 'published_events')}/run={uuid.uuid4().hex}")
    return messages


def event_quality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly data-quality counts of the topic."""
    return reports.event_quality_by_hour(decoded_events(spark, data_dir, keep=["kafka_timestamp"]))


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily approximate percentiles of broker arrival lag."""
    return reports.ingest_lag_percentiles(decoded_events(spark, data_dir, keep=["kafka_timestamp"]))


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest users and their share of events."""
    return reports.top_active_users(decoded_events(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per user."""
    return reports.user_activity_summary(decoded_events(spark, data_dir))


def item_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers, likers, buyers and view-to-purchase share per item."""
    return reports.item_conversion_funnel(decoded_events(spark, data_dir))


def daily_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most interacted-with items of each day."""
    return reports.daily_top_items(decoded_events(spark, data_dir))


def event_counts_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event and user counts for every subtotal of day x device x type."""
    return reports.event_counts_cube(decoded_events(spark, data_dir))


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per item and day."""
    return reports.approx_daily_reach(decoded_events(spark, data_dir))


def relevance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest interaction grade per user-item pair."""
    return reports.relevance_labels(decoded_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits split by 30 minutes of inactivity."""
    return sessions.user_sessions(decoded_events(spark, data_dir))


def session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of visits that end in a purchase, per day and device."""
    return sessions.session_conversion(decoded_events(spark, data_dir))


def item_co_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Also viewed' lists: top 20 co-visited items per item."""
    return reports.item_co_views(decoded_events(spark, data_dir))
