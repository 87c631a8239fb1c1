"""Decoding of single broker records, odd ones above all."""

from __future__ import annotations

import datetime as dt

from rankfold.operators.events import decode_records

GOOD = b'{"event_id":"e","user_id":1,"item_id":2,"event_type":"view","timestamp":"2024-03-04T00:00:01Z","session_id":"s","device_type":"tv"}'
TIME = dt.datetime(2024, 3, 4, 0, 0, 1)
WHOLE = ("e", 1, 2, "view", TIME, "s", "tv")
NOTHING = (None,) * 7
CASES = {
    GOOD: WHOLE,
    b"  " + GOOD + b"\n": WHOLE,
    b'{"meta":{"timestamp":5,"event_type":[1]},' + GOOD[1:]: WHOLE,
    GOOD + b"] junk": NOTHING,
    GOOD + b"} junk": NOTHING,
    GOOD + b',"end":1}': NOTHING,
    GOOD + GOOD: NOTHING,
    GOOD[:-1]: NOTHING,
    GOOD[:40]: NOTHING,
    b"[" + GOOD + b"]": NOTHING,
    b'"text"': NOTHING,
    b"": NOTHING,
    b"\xff" + GOOD: NOTHING,
    b'{"user_id":"1","item_id":3000000000,"event_type":7,"timestamp":1709510401,"session_id":"s"}': (None, None, None, None, None, "s", None),
    b'{"event_type":" View ","timestamp":"2024-02-30T00:00:00Z","item_id":2.5}': (None, None, None, " View ", None, None, None),
}


def test_records_decode_strictly(spark):
    values = [*CASES, None]
    rows = spark.createDataFrame([(i, 0, bytearray(v) if v is not None else None) for i, v in enumerate(values)], "kafka_partition int, kafka_offset long, value binary")
    found = {r[0]: tuple(r)[2:] for r in decode_records(rows).collect()}
    assert found == {i: CASES.get(v, NOTHING) for i, v in enumerate(values)}


def test_each_record_is_parsed_once(spark):
    """Spark copies shared expressions into filters and fields; parsing isn't one of them."""
    rows = spark.createDataFrame([(0, 0, bytearray(GOOD))], "kafka_partition int, kafka_offset long, value binary")
    late = decode_records(rows).where("timestamp > '2024-01-01' and event_type = 'view'").select("user_id", "timestamp", "event_type")
    assert late._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert late.count() == 1
