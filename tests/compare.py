"""Helpers that compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("box_log", "device_registry", "channel_lineup", "vod_offers", "program_guide", "airings")


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_rows, duck_rows, ordered: bool, label: str = "") -> None:
    """Rows must agree; ``ordered`` also checks their order."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"{label}: {len(a)} Spark rows vs {len(b)} DuckDB rows"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"{label}: row {i} differs: Spark {x!r} vs DuckDB {y!r}"
