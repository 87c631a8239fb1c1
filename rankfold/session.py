"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()
_LOCAL_DIRS: dict[str, str] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session's
    SparkContext, once per context, with ``addPyFile``."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    fd, archive = tempfile.mkstemp(prefix="rankfold-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on (UTC time, adaptive execution) and
    ship the package to the Python workers."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    ship_package(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, model versions and stream checkpoints below it, so
    every executor, a restarted job and later applications see them. Spark's own
    ``checkpoint()`` data goes to a per-application folder inside it. On a local
    master with no folder configured, a fresh folder is created and used; a
    cluster must name one.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_DIRS.get(sc.applicationId)
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = _LOCAL_DIRS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="rankfold-"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def table_dir(spark: SparkSession, name: str) -> str:
    """Location of one of the project's output tables in the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/tables/{name}"
