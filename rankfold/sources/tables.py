"""Reading the raw input tables and writing the project's own tables.

Inputs are Parquet tables, one folder or file per table. Outputs are written with
``overwrite`` so that a rerun replaces its rows instead of appending them, and
model or index tables are written as numbered versions so that readers never see a
version that is still being written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw input table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(
    df: DataFrame, path: str, partition_by: str | list[str] | None = None, replace_partitions_only: bool = False
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what a previous run wrote.

    By default the whole table is replaced, which is right for jobs that compute
    the complete table. ``replace_partitions_only`` replaces just the partitions
    ``df`` contains (dynamic partition overwrite), for jobs that add one slice at a
    time.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        mode = "dynamic" if replace_partitions_only else "static"
        writer = writer.partitionBy(*cols).option("partitionOverwriteMode", mode)
    writer.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


class VersionedTable:
    """A table kept as numbered versions below one root folder.

    ``<root>/version=<n>/`` holds version ``n``. A version counts once Spark's
    commit has written its ``_SUCCESS`` marker, so a reader of the latest version
    never sees one that is half written. Writing a version again replaces it, which
    makes replays of the same batch idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/version={version:010d}"

    def versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith("version="):
                v = int(name.split("=", 1)[1])
                if path_exists(self.spark, f"{self.path(v)}/_SUCCESS"):
                    out.append(v)
        return sorted(out)

    def latest_version(self) -> int | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def write(self, df: DataFrame, version: int, partition_by: str | None = None) -> str:
        target = self.path(version)
        writer = df.write.mode("overwrite").option("maxRecordsPerFile", 1_000_000)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(target)
        return target

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.path(v))


def next_version(spark: SparkSession, root: str) -> int:
    """The number after the highest version below ``root``, complete or not."""
    return 1 + max((int(n.split("=")[1]) for n in list_children(spark, root) if n.startswith("version=")), default=0)


def commit_table(df: DataFrame, root: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as the next version below ``root`` and return that version.

    Earlier versions stay, so a result returned by an earlier run keeps working while
    and after a later run writes.
    """
    table = VersionedTable(df.sparkSession, root)
    version = (table.latest_version() or 0) + 1
    table.write(df, version, partition_by)
    return table.read(version)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str,
    lower_bound,
    upper_bound,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read a feature table through a SQL query, split into ``num_partitions``
    parallel range reads on ``partition_column`` (a numeric, date or timestamp
    column). Credentials come from ``properties``, supplied by the caller."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) AS src")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_batch_to_jdbc(
    batch: DataFrame,
    batch_id: int,
    url: str,
    table: str,
    properties: dict | None = None,
    delete_batch: Callable[[int], None] | None = None,
) -> None:
    """Idempotent micro-batch sink for a database table: rows carry their
    ``batch_id``, and a replayed batch first removes its earlier rows with the
    caller's ``delete_batch`` before appending."""
    if delete_batch is not None:
        delete_batch(batch_id)
    batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").jdbc(url, table, properties=properties or {})


def input_fingerprint(spark: SparkSession, data_dir: str, names: list[str], extra: str = "") -> str:
    """A short hash of the named input tables (path, size, modification time) and
    ``extra`` settings: equal fingerprints mean a model trained on one can serve
    the other."""
    import hashlib

    parts = [extra]
    for name in names:
        path = f"{data_dir.rstrip('/')}/{name}.parquet"
        fs, jpath = _fs(spark, path)
        if fs.exists(jpath):
            summary = fs.getContentSummary(jpath)
            status = fs.getFileStatus(jpath)
            parts.append(f"{fs.makeQualified(jpath).toString()}:{summary.getLength()}:{status.getModificationTime()}")
        else:
            parts.append(f"{path}:missing")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
