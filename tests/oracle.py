"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("event_messages", "recommend_requests", "item_pushes", "item_vectors", "user_vectors", "catalogue_changes")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(r[c].asDict() if hasattr(r[c], "asDict") else r[c] for c in columns))
    return out


def assert_same(df, data_dir: str, sql: str, places: int = 6) -> int:
    cols, expected = duckdb_rows(data_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df, cols)
    def key(row):
        return tuple((x is None, str(x)) for x in row)

    e = sorted((tuple(_norm(x, places) for x in r) for r in expected), key=key)
    g = sorted((tuple(_norm(x, places) for x in r) for r in got), key=key)
    assert len(g) == len(e), (len(g), len(e))
    diffs = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diffs, diffs[:5]
    return len(g)
