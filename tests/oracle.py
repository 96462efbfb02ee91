"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("business", "users", "review", "tip", "photos", "business_updates", "raw_lines", "review_texts")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duck_rows(folder: str, sql: str):
    con = duck(folder)
    try:
        rel = con.sql(sql)
        return rel.columns, rel.fetchall()
    finally:
        con.close()


def assert_same(df, folder: str, sql: str):
    cols, expected = duck_rows(folder, sql)
    assert df.columns == list(cols), (df.columns, cols)
    got = normalize(tuple(r) for r in df.collect())
    want = normalize(expected)
    only_got = [r for r in got if r not in want][:5]
    only_want = [r for r in want if r not in got][:5]
    assert len(got) == len(want), (len(got), len(want), only_got, only_want)
    assert got == want, (only_got, only_want)
