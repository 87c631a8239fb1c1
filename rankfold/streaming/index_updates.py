"""Item indexes kept in step with streams: catalogue pushes, and changes to what is on
sale. Each micro-batch writes only the items it changes; readers merge them in."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankfold.functions.text import hashed_bag_features
from rankfold.operators.requests import current_item_catalogue, validate_item_pushes
from rankfold.operators.towers import TowerModel
from rankfold.sources.change_table import ChangeTable
from rankfold.sources.tables import write_table

COMPACT_EVERY = 10


def pushed_item_index(spark: SparkSession, root: str) -> ChangeTable:
    """Items by their newest push: ``(item_id, received_at, source_push_id, removed,
    embedding)``."""
    return ChangeTable(spark, root, "item_id", ["received_at", "source_push_id"])


def catalogue_index(spark: SparkSession, root: str) -> ChangeTable:
    """Items on sale by their newest change: ``(item_id, change_id, changed_at, removed,
    embedding)``."""
    return ChangeTable(spark, root, "item_id", ["changed_at", "change_id"])


def _embed(items: DataFrame, item_tower: TowerModel) -> DataFrame:
    """``items`` (one row per ``item_id``) with ``embedding`` in place of ``text_content``."""
    features = hashed_bag_features(items, "item_id", "text_content")
    return items.drop("text_content").join(item_tower.encode(features, "item_id", "features"), "item_id")


def embed_pushes(pushes: DataFrame, item_tower: TowerModel, rejects_path: str | None = None) -> DataFrame:
    """Validate one set of pushes and embed the newest accepted text of every item.
    Rejected rows are written to ``rejects_path``."""
    checked = validate_item_pushes(pushes)
    if rejects_path:
        write_table(checked.where(~F.col("accepted")), rejects_path)
    newest = current_item_catalogue(checked).withColumnRenamed("push_id", "source_push_id")
    return _embed(newest, item_tower).withColumn("removed", F.lit(False))


def embed_changes(changes: DataFrame, item_tower: TowerModel) -> DataFrame:
    """The newest change of every item, embedded where it puts the item on sale. A null
    text counts as empty; any action but ``list`` takes the item off sale; changes without
    an item are ignored."""
    latest = F.max(F.struct("changed_at", "change_id", "action", "text_content")).alias("c")
    newest = changes.where("item_id IS NOT NULL").groupBy("item_id").agg(latest).select("item_id", "c.*")
    newest = newest.withColumn("removed", ~F.col("action").eqNullSafe("list")).drop("action")
    gone = newest.where("removed").drop("text_content").withColumn("embedding", F.lit(None).cast("array<float>"))
    return _embed(newest.where("NOT removed"), item_tower).unionByName(gone)


def _start(
    stream: DataFrame, index: ChangeTable, embed: Callable[[DataFrame, int], DataFrame], checkpoint: str, name: str,
    available_now: bool,
) -> StreamingQuery:
    """Micro-batch ``b`` becomes changes ``b + 1``, which searches see as a whole or not at
    all. A replayed batch finds its changes written and adds nothing, so an index belongs to
    one checkpoint."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        index.add(embed(batch, batch_id), batch_id + 1)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            index.compact()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).queryName(name)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_index_update_stream(
    pushes: DataFrame,
    start_index: DataFrame,
    index: ChangeTable,
    item_tower: TowerModel,
    checkpoint: str,
    rejects_path: str | None = None,
    name: str = "item_index_updates",
    available_now: bool = True,
) -> StreamingQuery:
    """Apply pushes to an index that begins with the vectors ``(item_id, embedding)`` of
    ``start_index``; any push is newer than these. Rejected pushes of a batch go to its own
    folder below ``rejects_path``."""
    stored = start_index.select(
        "item_id", F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("long").alias("source_push_id"),
        F.lit(False).alias("removed"), "embedding",
    )
    index.start_from(stored)

    def embed(batch: DataFrame, batch_id: int) -> DataFrame:
        return embed_pushes(batch, item_tower, rejects_path and f"{rejects_path}/batch_id={batch_id}")

    return _start(pushes, index, embed, checkpoint, name, available_now)


def start_catalogue_stream(
    changes: DataFrame,
    index: ChangeTable,
    item_tower: TowerModel,
    checkpoint: str,
    name: str = "catalogue_index",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``index`` at exactly the items on sale by the changes read so far, in whatever
    order they arrive. A new index starts empty."""
    empty = "item_id long, change_id long, changed_at timestamp, removed boolean, embedding array<float>"
    index.start_from(changes.sparkSession.createDataFrame([], empty))
    return _start(changes, index, lambda batch, _: embed_changes(batch, item_tower), checkpoint, name, available_now)
