"""Table writers: whole-table replacement, partition replacement and versions."""

from __future__ import annotations

import os
import tempfile

from rankfold.sources.tables import VersionedTable, write_table


def test_whole_table_write_drops_stale_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tables-test-"), "t")
    write_table(spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string"), path, "p")
    write_table(spark.createDataFrame([(3, "a")], "v int, p string"), path, "p")
    assert sorted((r.v, r.p) for r in spark.read.parquet(path).collect()) == [(3, "a")]


def test_partition_write_keeps_other_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tables-test-"), "t")
    write_table(spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string"), path, "p")
    write_table(spark.createDataFrame([(3, "a")], "v int, p string"), path, "p", replace_partitions_only=True)
    assert sorted((r.v, r.p) for r in spark.read.parquet(path).collect()) == [(2, "b"), (3, "a")]


def test_versions_count_only_when_committed(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="tables-test-"), "versions")
    table = VersionedTable(spark, root)
    table.write(spark.createDataFrame([(1,)], "v int"), 1)
    table.write(spark.createDataFrame([(2,)], "v int"), 2)
    os.remove(os.path.join(table.path(2), "_SUCCESS"))
    assert table.versions() == [1] and table.read().first().v == 1
