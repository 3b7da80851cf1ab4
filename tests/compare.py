"""Comparing a Spark result with DuckDB SQL over the same Parquet tables,
ignoring row order: decimals and floats compare numerically, timestamps
in UTC."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        src = os.path.join(path, "**", "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{src}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_same(df, tables_dir: str, sql: str) -> None:
    """The Spark DataFrame and the SQL give the same columns and rows."""
    cols, expected = duck(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = sorted(rows_of(df), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"unexpected {extra}; missing {missing}")
