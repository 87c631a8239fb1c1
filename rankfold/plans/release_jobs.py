"""Releases: everything that answers a day's requests, made and published together.

A release holds both towers, the item index, the ranker, and the features of users and
items as of one moment. It learns only from what had arrived by then. Its manifest is
written last; requests are served from a manifest's versions and from nothing else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.config import FEATURE_TTL_SECONDS, FRESHNESS_HALF_LIFE_HOURS, USER_FEATURE_DIM, RankerParams
from rankfold.operators import index as index_ops
from rankfold.operators import ranking, tower_inputs
from rankfold.operators.ranker import PairwiseRanker, train_pairwise_ranker
from rankfold.operators.recommend import request_candidates, require_items
from rankfold.operators.tower_training import TrainConfig, train_towers
from rankfold.operators.towers import ITEM_TOWER, USER_TOWER, TowerModel
from rankfold.plans.catalog_jobs import accepted_requests
from rankfold.plans.event_jobs import decoded_events
from rankfold.plans.ranking_jobs import ranked_responses
from rankfold.plans.tower_jobs import item_tower_inputs, positive_pairs, towers
from rankfold.session import table_dir
from rankfold.sources.tables import VersionedTable, commit_table, next_version

NEXT_DAY = dt.datetime(2024, 3, 17, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def user_snapshot(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Share of likes and purchases among each user's events of the day before."""
    return _last_day(events, as_of).where("user_id is not null").groupBy(F.col("user_id").cast("long").alias("user_id")).agg(F.avg("liked").alias("user_ctr"))


def item_snapshot(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The same share per item, and how fresh its latest event is."""
    hours = (F.unix_micros(F.lit(as_of)) - F.max(F.unix_micros("timestamp"))) / F.lit(3_600_000_000.0)
    rows = _last_day(events, as_of).where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id"))
    return rows.agg(F.avg("liked").alias("item_ctr"), F.pow(F.lit(0.5), hours / F.lit(FRESHNESS_HALF_LIFE_HOURS)).alias("time_decay"))


def _last_day(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    inside = F.col("timestamp").between(F.lit(as_of - dt.timedelta(seconds=FEATURE_TTL_SECONDS)), F.lit(as_of))
    return events.where(inside).withColumn("liked", F.coalesce(F.col("event_type").isin("like", "purchase"), F.lit(False)).cast("int"))


class Release:
    """One published version; reads only what its manifest names."""

    def __init__(self, spark: SparkSession, version: int | None = None):
        self.spark, self.root = spark, table_dir(spark, "releases")
        self.manifest = VersionedTable(spark, f"{self.root}/manifest")
        self.version = self.manifest.latest_version() if version is None else version

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        return self.table(name).read(self.version)

    def embed_users(self, users: DataFrame) -> DataFrame:
        """``(user_id, embedding)``; users without any event have all features zero."""
        none = F.array_repeat(F.lit(0.0).cast("float"), USER_FEATURE_DIM)
        known = users.select("user_id").distinct().join(self.read("user_inputs"), "user_id", "left")
        tower = TowerModel.load(self.spark, f"{self.root}/towers", USER_TOWER, self.version)
        return tower.encode(known.withColumn("features", F.coalesce("features", none)), "user_id", "features")

    def answer(self, requests: DataFrame) -> DataFrame:
        """Ranked lists for accepted requests, from this release alone."""
        items = self.read("index").select("item_id", "embedding")
        found = request_candidates(requests, self.embed_users(requests), items, F.col("candidates_to_fetch"))
        rows = found.join(self.read("users"), "user_id", "left").join(self.read("items"), "item_id", "left").fillna(0.0, ["user_ctr", "item_ctr", "time_decay"])
        ranker = PairwiseRanker.load(self.spark, f"{self.root}/ranker", self.version)
        return ranked_responses(requests, ranker.score(rows, "rank_score"))


def publish_release(spark: SparkSession, data_dir: str, as_of: dt.datetime, steps: int = 5, params: RankerParams = RankerParams()) -> Release:
    """Make and publish the next release from what had arrived before ``as_of``. Earlier
    releases stay. An empty catalogue is an error."""
    release = Release(spark)
    release.version = version = next_version(spark, release.manifest.root)
    catalogue = item_tower_inputs(spark, data_dir, as_of).select("item_id", "features")
    require_items(catalogue)
    events = decoded_events(spark, data_dir, keep=["kafka_timestamp"]).where(F.col("kafka_timestamp") < F.lit(as_of))
    events = commit_table(events.drop("kafka_timestamp", "kafka_partition", "kafka_offset"), table_dir(spark, "release_events"))
    release.table("users").write(user_snapshot(events, as_of), version)
    release.table("items").write(item_snapshot(events, as_of), version)
    seen = events.where("user_id is not null").select(F.col("user_id").cast("long").alias("user_id")).distinct()
    inputs = tower_inputs.user_tower_inputs(events, seen.withColumn("as_of", F.lit(as_of)))
    release.table("user_inputs").write(inputs.select("user_id", "features"), version)

    user, item, _ = train_towers(positive_pairs(spark, data_dir, as_of), *towers(spark), TrainConfig(steps=steps))
    for tower in (user, item):
        tower.save(f"{release.root}/towers", version)
    placed = TowerModel.load(spark, f"{release.root}/towers", ITEM_TOWER, version).encode(catalogue, "item_id", "features")
    index_ops.build_index(spark, placed, release.table("index"), release.table("centroids"), version)

    # Labels take a day to settle, so the ranker learns from requests a day older.
    asked = accepted_requests(spark, data_dir).where(F.col("received_at") < F.lit(as_of - DAY))
    found = request_candidates(asked, release.embed_users(asked), release.read("index").select("item_id", "embedding"), F.col("candidates_to_fetch"))
    found = commit_table(found, table_dir(spark, "release_candidates"))
    rows = commit_table(ranking.next_day_labels(ranking.rank_features(found, events), events), table_dir(spark, "release_ranking_set"))
    train_pairwise_ranker(rows, params).save(f"{release.root}/ranker", version)
    release.manifest.write(spark.createDataFrame([(version, as_of)], "version int, as_of timestamp"), version)
    return release


def next_day_recommendations(spark: SparkSession, data_dir: str, as_of: dt.datetime = NEXT_DAY) -> DataFrame:
    """Publish a release as of ``as_of`` and answer the requests of the day after it from
    this release alone. The answers are landed as ``next_day_responses``."""
    release = publish_release(spark, data_dir, as_of)
    requests = accepted_requests(spark, data_dir).where((F.col("received_at") >= F.lit(as_of)) & (F.col("received_at") < F.lit(as_of + DAY)))
    return commit_table(release.answer(requests), table_dir(spark, "next_day_responses"))
