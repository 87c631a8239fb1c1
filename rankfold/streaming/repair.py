"""Repairing a streamed feature table after late data.

The streaming job drops events that arrive after their window closed and never
emits the last open windows. A batch job recomputes the windows it should hold
and merges the difference in place: only ``batch_id`` partitions that contain a
wrong row are rewritten, missing windows go to a separate repair partition, and
a table that is already right is not written at all, so a rerun changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPAIR_BATCH_ID = -1


def repair_feature_table(
    spark: SparkSession, table_path: str, expected: DataFrame, key: str, counters: list[str]
) -> DataFrame:
    """Merge ``expected`` (the windows the table must hold, with exact counts)
    into the table at ``table_path``; returns the table after the merge."""
    current = spark.read.parquet(table_path)
    cols = [key, "event_timestamp", "window_end", *counters]
    c = current.select(*cols, "batch_id").alias("c")
    e = expected.select(*cols).alias("e")
    cond = F.col(f"c.{key}").eqNullSafe(F.col(f"e.{key}")) & (F.col("c.event_timestamp") == F.col("e.event_timestamp"))
    joined = c.join(e, cond, "full_outer")
    same = F.lit(True)
    for n in counters:
        same = same & F.col(f"c.{n}").eqNullSafe(F.col(f"e.{n}"))
    status = (
        F.when(F.col("c.event_timestamp").isNull(), F.lit("missing"))
        .when(F.col("e.event_timestamp").isNull(), F.lit("extra"))
        .when(same, F.lit("ok"))
        .otherwise(F.lit("changed"))
    )
    diff = joined.withColumn("_status", status).checkpoint()
    dirty = diff.where(F.col("_status").isin("changed", "extra")).select(F.col("c.batch_id").alias("batch_id")).distinct()
    rewritten = (
        diff.where(F.col("c.batch_id").isNotNull() & (F.col("_status") != "extra"))
        .select(*[F.col(f"e.{n}").alias(n) for n in cols], F.col("c.batch_id").alias("batch_id"))
        .join(dirty, "batch_id", "left_semi")
    )
    missing = diff.where(F.col("_status") == "missing").select(
        *[F.col(f"e.{n}").alias(n) for n in cols], F.lit(REPAIR_BATCH_ID).alias("batch_id")
    )
    if dirty.isEmpty() and missing.isEmpty():
        return spark.read.parquet(table_path)
    prior_repairs = diff.where(
        (F.col("c.batch_id") == REPAIR_BATCH_ID) & (F.col("_status") == "ok")
    ).select(*[F.col(f"c.{n}").alias(n) for n in cols], F.col("c.batch_id").alias("batch_id"))
    fix = rewritten.unionByName(missing)
    if not missing.isEmpty():
        fix = fix.unionByName(prior_repairs.join(dirty, "batch_id", "left_anti"))
    fix = fix.checkpoint()
    (
        fix.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(table_path)
    )
    return spark.read.parquet(table_path)
