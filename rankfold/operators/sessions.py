"""Visits: a user's events split by periods of inactivity.

A window partitioned by user alone would put every event of a hot user (a
load-test account can send a third of all traffic) into one task. Instead the
events are partitioned by ``(user, time bucket)``; the only state that crosses a
bucket boundary, the previous event time and the start of the visit still open,
is carried between buckets through small per-bucket summary tables. Buckets are
5 minutes wide by default: a summary has at most one row per non-empty bucket,
while one bucket bounds how many of a hot user's events a task sorts at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfold.config import SESSION_GAP_SECONDS

BUCKET_SECONDS = 300


def assign_sessions(
    events: DataFrame,
    key: str = "user_id",
    gap_seconds: int = SESSION_GAP_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add ``session_start`` to every event with a non-null time and key.

    An event opens a new visit when it comes ``gap_seconds`` or more after the
    key's previous event; equal times share a visit.
    """
    ev = events.where(F.col("timestamp").isNotNull() & F.col(key).isNotNull()).withColumn(
        "_b", F.floor(F.unix_micros("timestamp") / F.lit(bucket_seconds * 1_000_000))
    )
    by_key = Window.partitionBy(key).orderBy("_b")

    # Latest event time of the nearest earlier non-empty bucket.
    buckets = ev.groupBy(key, "_b").agg(F.max("timestamp").alias("_bmax"))
    prev_max = buckets.select(key, "_b", F.lag("_bmax").over(by_key).alias("_prev_bucket_max"))

    in_bucket = Window.partitionBy(key, "_b").orderBy("timestamp")
    gap_us = gap_seconds * 1_000_000
    marked = (
        ev.join(prev_max, [key, "_b"])
        .withColumn("_prev", F.coalesce(F.lag("timestamp").over(in_bucket), F.col("_prev_bucket_max")))
        .withColumn(
            "_is_start",
            F.col("_prev").isNull() | ((F.unix_micros("timestamp") - F.unix_micros("_prev")) >= gap_us),
        )
        .withColumn(
            "_local_start",
            F.max(F.when(F.col("_is_start"), F.col("timestamp"))).over(
                in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
    )

    # Start of the visit still open when each bucket begins.
    starts = marked.where("_is_start").groupBy(key, "_b").agg(F.max("timestamp").alias("_last_start"))
    all_buckets = buckets.select(key, "_b").join(starts, [key, "_b"], "left")
    carried = all_buckets.select(
        key,
        "_b",
        F.max("_last_start").over(by_key.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"),
    )
    return (
        marked.join(carried, [key, "_b"])
        .withColumn("session_start", F.coalesce(F.col("_local_start"), F.col("_carried")))
        .drop("_b", "_bmax", "_prev_bucket_max", "_prev", "_is_start", "_local_start", "_carried")
    )


def session_conversion(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per day of the visit's start and device: visits, and those with a purchase.

    A visit's device is that of its earliest event that names one; of equal times
    the first in byte order counts.
    """
    named = F.when(F.col("device_type").isNotNull(), F.struct("timestamp", "device_type"))
    visits = (
        assign_sessions(events, "user_id", gap_seconds)
        .groupBy("user_id", "session_start")
        .agg(F.min(named).alias("_first"), F.count(F.when(F.col("event_type") == "purchase", 1)).alias("_purchases"))
    )
    per_group = visits.groupBy(F.to_date("session_start").alias("day"), F.col("_first.device_type").alias("device_type"))
    return per_group.agg(
        F.count(F.lit(1)).alias("visits"), F.count(F.when(F.col("_purchases") > 0, 1)).alias("converted")
    ).withColumn("conversion", F.col("converted") / F.col("visits"))


def user_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per visit with its first and last event time and counts."""
    return (
        assign_sessions(events, "user_id", gap_seconds)
        .groupBy("user_id", "session_start")
        .agg(
            F.max("timestamp").alias("last_event"),
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("item_id").alias("distinct_items"),
            F.sum(F.when(F.col("event_type") == "purchase", 1).otherwise(0)).cast("long").alias("purchases"),
        )
    )
