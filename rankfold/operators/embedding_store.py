"""A store of user embeddings that embeds only users with new events.

The store is a folder of one model version with a partition ``run=<date>`` for each
daily run. A run appends the users that it embeds, so it writes in proportion to the
day's active users and not to the store. A user's latest row is the stored embedding.
Rows also hold how many events the user had (``seen``): a repeated run finds nothing new
and embeds nobody, and one with late events embeds only the users they belong to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.operators.tower_inputs import user_tower_inputs
from rankfold.operators.towers import TowerModel
from rankfold.sources.tables import path_exists

STORE_SCHEMA = "user_id long, seen long, embedding array<float>, run date"


def store_rows(spark: SparkSession, store: str) -> DataFrame:
    """Every row that runs have written; none before the first run."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(store)


def stored_embeddings(spark: SparkSession, store: str) -> DataFrame:
    """One row per user: ``last_run``, the number of dates whose run embedded the user
    (``runs``), and the latest ``embedding``."""
    latest = F.max_by("embedding", F.struct("run", "seen")).alias("embedding")
    return store_rows(spark, store).groupBy("user_id").agg(F.max("run").alias("last_run"), F.count_distinct("run").alias("runs"), latest)


def users_to_embed(history: DataFrame, stored: DataFrame, day: dt.date) -> DataFrame:
    """``(user_id, seen)`` of the users that the run of ``day`` has to embed: those with
    an event that arrived on that day, and those the store doesn't know. Users whose
    events this run has already seen are left out.

    ``history`` has one row per event with ``user_id`` and ``arrived``, the date it came in.
    """
    users = history.groupBy("user_id").agg(F.count("*").alias("seen"), F.max("arrived").alias("active"))
    done = stored.groupBy("user_id").agg(F.max(F.struct("run", "seen")).alias("done"))
    again = (F.col("active") == F.lit(day)) & ((F.col("done.run") < F.lit(day)) | (F.col("done.seen") != F.col("seen")))
    return users.join(done, "user_id", "left").where(F.col("done").isNull() | again).select("user_id", "seen")


def run_daily_upkeep(events: DataFrame, store: str, day: dt.date, tower: TowerModel) -> int:
    """Embed the users that need it, from their events that arrived up to and including
    ``day``, and add them to the store. Returns how many were embedded.

    ``events`` are decoded events with ``arrived``; events without a user are ignored.
    Behaviour is counted back from the end of the day. Days have to run in order.
    """
    spark = events.sparkSession
    history = events.where(F.col("user_id").isNotNull() & (F.col("arrived") <= F.lit(day))).withColumn("user_id", F.col("user_id").cast("long"))
    stored = store_rows(spark, store).where(F.col("run") <= F.lit(day))
    pending = users_to_embed(history, stored, day).checkpoint()
    embedded = pending.count()
    if embedded:
        day_end = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
        inputs = user_tower_inputs(history, pending.select("user_id", day_end.alias("as_of")))
        vectors = tower.encode(inputs, "user_id", "features").join(pending, "user_id")
        rows = vectors.select("user_id", "seen", "embedding", F.lit(day).alias("run"))
        rows.write.mode("append").partitionBy("run").parquet(store)
    return embedded
