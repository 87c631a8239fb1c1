"""Feature views as plain arguments: selecting a view from a feature table,
looking up the latest features of candidates, and resolving retrieval hits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfold.config import FeatureView


def feature_view_select(table: DataFrame, view: FeatureView) -> DataFrame:
    """The view's entity key, time column and typed (bigint) features."""
    return table.select(
        F.col(view.key),
        F.col(view.time_column),
        *[F.col(f).cast("long").alias(f) for f in view.features],
    )


def latest_feature_lookup(
    rows: DataFrame,
    snapshot: DataFrame,
    view: FeatureView,
    as_of: Column,
    prefix: str = "",
    on: tuple[str, ...] = (),
    time: str | None = None,
) -> DataFrame:
    """Left-join each row to the entity's snapshot row; features older than the
    view's time to live (relative to ``as_of``) or newer than ``as_of`` are null.

    The snapshot holds one row per entity and value of the ``on`` columns, so this is
    a plain equi-join; it is broadcast only when the caller knows the snapshot is
    small. ``time`` names a column for the time of the features used.
    """
    snap = snapshot.select(
        F.col(view.key),
        *on,
        F.col(view.time_column).alias(f"_{prefix}ft"),
        *[F.col(f).alias(f"_{prefix}{f}") for f in view.features],
    )
    joined = rows.join(snap, [view.key, *on], "left")
    age_us = F.unix_micros(as_of) - F.unix_micros(F.col(f"_{prefix}ft"))
    fresh = (age_us >= 0) & (age_us <= F.lit(view.ttl_seconds * 1_000_000))
    return joined.select(
        *[F.col(c) for c in rows.columns],
        *([F.when(fresh, F.col(f"_{prefix}ft")).alias(time)] if time else []),
        *[F.when(fresh, F.col(f"_{prefix}{f}")).alias(f"{prefix}{f}") for f in view.features],
    )


def daily_snapshots(features: DataFrame, view: FeatureView) -> DataFrame:
    """The online snapshot of every midnight (UTC): each entity's newest row of the
    day up to ``snapshot_day``. For views that live for at most a day.

    A row at midnight is in that snapshot, and can still be the newest of the next.
    """
    day = F.to_date(view.time_column)
    at_midnight = F.col(view.time_column) == day.cast("timestamp")
    days = F.when(at_midnight, F.array(day, F.date_add(day, 1))).otherwise(F.array(F.date_add(day, 1)))
    row = F.struct(view.time_column, *view.features)
    newest = features.withColumn("snapshot_day", F.explode(days)).groupBy(view.key, "snapshot_day").agg(F.max(row).alias("_row"))
    return newest.select(view.key, "snapshot_day", "_row.*")


def listed_periods(changes: DataFrame) -> DataFrame:
    """When items were on sale: ``item_id``, ``listed_from`` and ``listed_until``, which
    is null for items still listed. Of changes at the same time the last id counts."""
    order = Window.partitionBy("item_id").orderBy("changed_at", "change_id")
    listed = (F.col("action") == "list").alias("listed")
    states = changes.where("item_id IS NOT NULL").select("item_id", "changed_at", "change_id", listed).distinct()
    turns = states.withColumn("before", F.lag("listed").over(order)).where(~F.col("before").eqNullSafe(F.col("listed")))
    return (
        turns.withColumn("listed_until", F.lead("changed_at").over(order))
        .where("listed")
        .select("item_id", F.col("changed_at").alias("listed_from"), "listed_until")
    )


def resolve_candidates(
    hits: DataFrame, catalogue: DataFrame, key: str = "item_id", as_of: Column | None = None
) -> DataFrame:
    """Keep only hits whose item is in the catalogue, with their retrieval rank. With
    ``as_of``, the catalogue has the periods of :func:`listed_periods`, and the item
    must be on sale at that time."""
    if as_of is not None:
        listed = catalogue.withColumnRenamed(key, "_listed")
        open_then = (as_of >= F.col("listed_from")) & (F.col("listed_until").isNull() | (as_of < F.col("listed_until")))
        return hits.join(listed, (hits[key] == F.col("_listed")) & open_then, "left_semi")
    return hits.join(catalogue.select(key).distinct(), key, "left_semi")
