"""Tables that take small changes, and item indexes fed by streams of catalogue changes."""

from __future__ import annotations

import datetime as dt
from rankfold.sources.change_table import ChangeTable
from rankfold.streaming.features import run_to_end

ROWS = "id long, age long, removed boolean, value string"


def _values(table):
    return {r.id: r.value for r in table.read().collect()}


def test_newest_row_wins_in_any_order_before_and_after_compaction(spark, tmp_path):
    table = ChangeTable(spark, str(tmp_path), "id", ["age"])
    table.start_from(spark.createDataFrame([(1, None, False, "a"), (2, None, False, "b"), (4, None, False, "d")], ROWS))
    assert _values(table) == {1: "a", 2: "b", 4: "d"}
    table.add(spark.createDataFrame([(1, 5, False, "a5"), (1, 3, False, "a3"), (2, 9, True, None)], ROWS), 1)
    assert _values(table) == {1: "a5", 4: "d"}
    table.compact()
    table.add(spark.createDataFrame([(1, 4, False, "late"), (2, 8, False, "late"), (3, 1, False, "c")], ROWS), 2)
    assert _values(table) == {1: "a5", 3: "c", 4: "d"}
    table.add(spark.createDataFrame([(3, 2, False, "other")], ROWS), 2)
    table.add(spark.createDataFrame([(2, 10, False, "back")], ROWS), 3)
    expected = {1: "a5", 2: "back", 3: "c", 4: "d"}
    assert _values(table) == expected
    table.compact()
    assert _values(table) == expected and table.full.versions() == [0, 1, 3]
