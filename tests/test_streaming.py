"""Streaming feature jobs on small staged record files."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from rankfold.sources.messages import RECORD_SCHEMA, read_record_files_stream
from rankfold.streaming.features import USER_STREAM, dropped_by_watermark, run_to_end, start_feature_stream

BASE = dt.datetime(2024, 3, 5, 0, 0, 0)


def _records(spark, offsets_times):
    rows = []
    for offset, minute, second in offsets_times:
        ts = BASE + dt.timedelta(minutes=minute, seconds=second)
        body = {"event_id": f"evt_{offset:08x}", "user_id": 1, "item_id": 5, "event_type": "view",
                "timestamp": ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), "session_id": "sess_00001", "device_type": "mobile"}
        rows.append((0, offset, ts, json.dumps(body).encode()))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_late_data_restart_per_file(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, table, ck = f"{root}/source", f"{root}/table", f"{root}/ck"
    files = [
        [(0, 1, 0), (1, 4, 59), (2, 5, 0)],
        [(3, 17, 0)],
        [(4, 2, 0), (5, 6, 0)],
        [(6, 40, 0)],
    ]
    emitted, dropped = [], []
    for i, batch in enumerate(files):
        _records(spark, batch).coalesce(1).write.mode("overwrite").parquet(f"{source}/f{i}")
        stream = read_record_files_stream(spark, f"{source}/f*")
        progress = run_to_end(start_feature_stream(stream, USER_STREAM, table, ck, f"late_test_{i}"))
        dropped.append(dropped_by_watermark(progress))
        rows = spark.read.parquet(table).collect() if i else []
        emitted.append(sorted((r.event_timestamp.strftime("%H:%M"), r.total_events_5m) for r in rows))
    assert emitted[1] == [("00:00", 2)]
    assert emitted[2] == [("00:00", 2)]
    assert dropped[2] == 1
    assert emitted[3] == [("00:00", 2), ("00:05", 2), ("00:15", 1)]


def test_state_has_no_more_partitions_than_tasks_run_at_once(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    _records(spark, [(0, 1, 0), (1, 40, 0)]).coalesce(1).write.parquet(f"{root}/source/f0")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        stream = read_record_files_stream(spark, f"{root}/source/f*")
        progress = run_to_end(start_feature_stream(stream, USER_STREAM, f"{root}/table", f"{root}/ck", "partitions_test"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    states = [state["numShufflePartitions"] for p in progress for state in p["stateOperators"]]
    assert states and set(states) == {8}
