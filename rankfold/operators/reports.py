"""Aggregate reports over decoded events: activity profiles, funnels, top lists,
data quality and lag.

Each report is one or two ``groupBy`` steps with map-side partial aggregation.
Top-k lists use ``row_number`` with a literal bound so Spark plans a per-partition
group limit before the final sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfold.config import WATERMARK_SECONDS
from rankfold.functions.events import is_known_type, relevance_grade, type_flag
from rankfold.operators.events import all_fields_null


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def user_activity_summary(events: DataFrame) -> DataFrame:
    ev = events.where(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
    return ev.groupBy("user_id").agg(
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(F.to_date("timestamp")).alias("active_days"),
        F.countDistinct("item_id").alias("distinct_items"),
        _count_if(F.col("event_type") == "purchase").alias("purchases"),
    )


def top_active_users(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with most events and their share: the hot-key report.

    The top list is a per-partition top-k merged into ``k`` rows (no global sort);
    the total is a single number computed alongside.
    """
    ev = events.where(F.col("user_id").isNotNull())
    counts = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    total = ev.count()
    top = counts.orderBy(F.desc("events"), "user_id").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("events"), "user_id")).cast("int").alias("rank"),
        "user_id",
        "events",
        (F.col("events") / F.lit(max(total, 1))).alias("share"),
    )


def item_conversion_funnel(events: DataFrame) -> DataFrame:
    """Distinct viewers, likers and buyers per item and the viewer-to-buyer share.

    First collapses to one row per (item, user) with three flags, so each distinct
    count becomes a plain sum in the second aggregation.
    """
    ev = events.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    per_user = ev.groupBy("item_id", "user_id").agg(
        F.max(type_flag(F.col("event_type"), "view")).alias("v"),
        F.max(type_flag(F.col("event_type"), "like")).alias("l"),
        F.max(type_flag(F.col("event_type"), "purchase")).alias("p"),
    )
    agg = per_user.groupBy("item_id").agg(
        F.sum("v").cast("long").alias("viewers"),
        F.sum("l").cast("long").alias("likers"),
        F.sum("p").cast("long").alias("buyers"),
        F.sum(F.col("v") * F.col("p")).cast("long").alias("_vb"),
    )
    return agg.select(
        "item_id",
        "viewers",
        "likers",
        "buyers",
        F.when(F.col("viewers") > 0, F.col("_vb") / F.col("viewers")).alias("view_to_purchase"),
    )


def daily_top_items(events: DataFrame, k: int = 100) -> DataFrame:
    ev = events.where(F.col("timestamp").isNotNull() & F.col("item_id").isNotNull())
    per_item = ev.groupBy(F.to_date("timestamp").alias("day"), "item_id").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("distinct_users")
    )
    w = Window.partitionBy("day").orderBy(F.desc("events"), "item_id")
    return (
        per_item.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), "item_id", "events", "distinct_users")
    )


def event_counts_cube(events: DataFrame) -> DataFrame:
    """Counts for all eight combinations of day, device and type.

    ``cube`` would merge a real null device with a dropped dimension, so each
    dimension is wrapped in a struct (never null itself) before cubing and
    unwrapped afterwards. ``grouping_id`` over (type, device, day) is the level:
    1 when day is dropped, 2 for device, 4 for type.
    """
    ev = events.where(F.col("timestamp").isNotNull()).select(
        F.struct(F.to_date("timestamp").alias("v")).alias("d"),
        F.struct(F.col("device_type").alias("v")).alias("dv"),
        F.struct(F.col("event_type").alias("v")).alias("et"),
        "user_id",
    )
    cubed = ev.cube("et", "dv", "d").agg(
        F.grouping_id().alias("level"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("distinct_users"),
    )
    return cubed.select(
        F.col("level").cast("int"),
        F.col("d.v").alias("day"),
        F.col("dv.v").alias("device_type"),
        F.col("et.v").alias("event_type"),
        "events",
        "distinct_users",
    )


def approx_daily_reach(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Events and HyperLogLog++ distinct users per item and day.

    The sketch has a fixed size per group, so a popular item costs no more memory
    than a rare one; ``rsd`` is its relative standard deviation.
    """
    ev = events.where(F.col("timestamp").isNotNull() & F.col("item_id").isNotNull())
    return ev.groupBy(F.to_date("timestamp").alias("day"), "item_id").agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("approx_users")
    )


def event_quality_by_hour(decoded: DataFrame) -> DataFrame:
    """Hourly counts of unreadable, incomplete, oddly typed and late records."""
    unreadable = all_fields_null()
    readable = ~unreadable
    late = F.unix_micros("kafka_timestamp") - F.unix_micros("timestamp") > WATERMARK_SECONDS * 1_000_000
    return decoded.groupBy(F.date_trunc("hour", "kafka_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(unreadable).alias("unreadable"),
        _count_if(readable & F.col("timestamp").isNull()).alias("no_timestamp"),
        _count_if(readable & F.col("user_id").isNull()).alias("no_user"),
        _count_if(readable & F.col("item_id").isNull()).alias("no_item"),
        _count_if(readable & ~is_known_type(F.col("event_type"))).alias("odd_type"),
        _count_if(F.coalesce(late, F.lit(False))).alias("late_10m"),
    )


def ingest_lag_percentiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily approximate lag percentiles (seconds) with exact count and maximum.

    ``percentile_approx`` keeps a bounded summary per group; with ``accuracy``
    10,000 its rank error is at most 1/10,000 of the group size.
    """
    lag = (F.unix_micros("kafka_timestamp") - F.unix_micros("timestamp")) / F.lit(1e6)
    ev = decoded.where(F.col("timestamp").isNotNull()).select(
        F.to_date("kafka_timestamp").alias("day"), lag.alias("lag_s")
    )
    q = ev.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("lag_s", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max("lag_s").alias("max_lag_s"),
    )
    return q.select(
        "day",
        "records",
        F.col("_q")[0].alias("p50_lag_s"),
        F.col("_q")[1].alias("p90_lag_s"),
        F.col("_q")[2].alias("p99_lag_s"),
        "max_lag_s",
    )


def relevance_labels(events: DataFrame) -> DataFrame:
    ev = events.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    return ev.groupBy("user_id", "item_id").agg(
        F.max(relevance_grade(F.col("event_type"))).cast("int").alias("grade"),
        F.count(F.lit(1)).alias("events"),
    )


def item_co_views(events: DataFrame, max_visit_items: int = 100, k: int = 20) -> DataFrame:
    """Items seen in the same visit, counted once per visit, top ``k`` per item.

    Visits with more than ``max_visit_items`` distinct items are bots and are left
    out, which also bounds the pairs a single visit can produce.
    """
    ev = events.where(
        F.col("user_id").isNotNull() & F.col("session_id").isNotNull() & F.col("item_id").isNotNull()
    )
    visit_items = ev.select("user_id", "session_id", "item_id").distinct()
    sizes = visit_items.groupBy("user_id", "session_id").agg(F.count(F.lit(1)).alias("_n"))
    kept = visit_items.join(sizes.where(F.col("_n") <= max_visit_items), ["user_id", "session_id"], "left_semi")
    a = kept.alias("a")
    b = kept.select("user_id", "session_id", F.col("item_id").alias("other_item_id")).alias("b")
    pairs = a.join(b, ["user_id", "session_id"]).where(F.col("item_id") != F.col("other_item_id"))
    counts = pairs.groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("sessions"))
    w = Window.partitionBy("item_id").orderBy(F.desc("sessions"), "other_item_id")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("item_id", F.col("rank").cast("int"), "other_item_id", "sessions")
    )
