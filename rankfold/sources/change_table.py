"""A keyed table that takes small changes without being rewritten.

Every set of changes is one numbered version of its own, so a write costs what changed.
Readers merge the changes into the last full copy; now and then ``compact`` writes a new
full copy. The newest row of a key wins by the ``newest`` columns, whatever order changes
arrive in. A row with ``removed`` true takes its key out; it stays in full copies, so that
an older row arriving later doesn't bring the key back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.sources.tables import VersionedTable


class ChangeTable:
    """Rows ``(key, *newest, removed, ...)`` below ``root``. Equal ``newest`` values of a
    key mark copies of one row; nulls are older than all else."""

    def __init__(self, spark: SparkSession, root: str, key: str, newest: list[str]):
        self.key = key
        self.age = F.struct(*newest)
        self.full = VersionedTable(spark, f"{root.rstrip('/')}/full")
        self.changes = VersionedTable(spark, f"{root.rstrip('/')}/changes")

    def add(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` as changes ``version``. They show once all of them are written;
        a version that is there already was written by an earlier try and stays."""
        if version not in self.changes.versions():
            self.changes.write(self._newest(rows), version)

    def compact(self) -> None:
        """Merge all changes so far into a new full copy."""
        last = self.changes.latest_version()
        if last is not None and last != self.full.latest_version():
            self.full.write(self._merged(last), last)

    def start_from(self, rows: DataFrame) -> None:
        """Begin with ``rows`` as the full copy before the first changes."""
        if self.full.latest_version() is None:
            self.full.write(self._newest(rows), 0)

    def read(self) -> DataFrame:
        """The newest row of every key that isn't removed."""
        last = max(self.changes.latest_version() or 0, self.full.latest_version() or 0)
        return self._merged(last).where("NOT removed").drop("removed")

    def _newest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c != self.key]
        best = rows.groupBy(self.key).agg(F.max_by(F.struct(*others), self.age).alias("_row"))
        return best.select(self.key, *(F.col(f"_row.{c}").alias(c) for c in others))

    def _merged(self, last: int) -> DataFrame:
        """The full copy with the changes up to ``last``. Only changes are grouped; of the
        full copy no more than keys and ages is shuffled to find changes that came late."""
        base = max((v for v in self.full.versions() if v <= last), default=None)
        later = [self.changes.read(v) for v in self.changes.versions() if (-1 if base is None else base) < v <= last]
        if not later:
            return self.full.read(base)
        changed = self._newest(reduce(DataFrame.unionByName, later))
        if base is None:
            return changed
        full = self.full.read(base)
        known = full.select(F.col(self.key).alias("_key"), self.age.alias("_age"))
        news = changed.join(known, (F.col(self.key) == F.col("_key")) & (F.col("_age") >= self.age), "left_anti")
        replaced = news.select(F.col(self.key).alias("_key"))
        return full.join(replaced, F.col(self.key) == F.col("_key"), "left_anti").unionByName(news)
