"""Compare a DataFrame with result SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["stations", "daily_readings", "station_export", "observation_messages",
          "api_responses", "published_summaries"]


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _row_values(row):
    out = []
    for v in row:
        if hasattr(v, "asDict"):
            v = tuple(v)
        out.append(v)
    return out


def assert_matches_sql(df, base_dir: str, sql: str, digits: int = 9):
    """The DataFrame equals the SQL result as a multiset of rows (floats to ``digits``)."""
    cols, expected = duckdb_rows(base_dir, sql)
    got = [_row_values(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    g = Counter(tuple(_norm(v, digits) for v in r) for r in got)
    e = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"rows: got {len(got)} expected {len(expected)}; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
