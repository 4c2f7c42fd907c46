"""Result comparison between a Spark DataFrame and a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_connection(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), places)
    return v


def _sort_key(row):
    return tuple((x is None, repr(type(x).__name__), repr(x)) for x in row)


def rows_of_spark(df, places: int = 6):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c], places) for c in cols) for r in df.collect()), key=_sort_key)


def rows_of_duck(con, sql: str, cols, places: int = 6):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i], places) for i in idx) for r in rel.fetchall()), key=_sort_key)


def assert_same(df, con, sql: str, places: int = 6, tol: float = 1e-6):
    cols, got = rows_of_spark(df, places)
    want = rows_of_duck(con, sql, cols, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        if a == b:
            continue
        for x, y, c in zip(a, b, cols):
            if isinstance(x, float) and isinstance(y, float) and abs(x - y) <= tol * max(1.0, abs(y)):
                continue
            assert x == y, f"column {c}: {x!r} != {y!r}\nrow spark={a}\nrow duck ={b}"
