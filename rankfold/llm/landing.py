"""Intermediate tables in the cluster's shared folder.

A landed table cuts the plan there, survives lost executors, and is computed once.
Every run writes to a folder of its own, so runs never touch each other's files.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rankfold.session import shared_dir
from rankfold.sources.tables import delete_path

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def run_folder(spark: SparkSession, name: str) -> str:
    """A folder that no other run uses, below ``spark.checkpoint.dir``."""
    return f"{shared_dir(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex}"


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def land(df: DataFrame, name: str, instead_of: DataFrame | None = None) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder and read it back. Its shuffle files
    go as soon as it is written; nothing reads them again. ``instead_of`` is an earlier
    result of this function that isn't needed any more; its files go too."""
    spark = df.sparkSession
    folder, before = run_folder(spark, name), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(CLEANUP, before)
    if instead_of is not None:
        delete_path(spark, _FOLDERS.pop(instead_of))
    landed = spark.read.schema(df.schema).parquet(folder)
    _FOLDERS[landed] = folder
    return landed
