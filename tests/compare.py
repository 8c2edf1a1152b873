"""Compare a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["click_log", "test_clicks", "feed_lines", "model_scores"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, v)
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (3, v)
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    if hasattr(v, "__float__") and not isinstance(v, str):
        return (2, float(v))
    return (6, str(v))


def _close(a, b, rel=1e-9):
    if a[0] != b[0]:
        # ints and floats compare by value
        if {a[0], b[0]} == {2, 3}:
            return math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=1e-9)
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, rel: float = 1e-9):
    cols, expected = duck(data_dir, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    key = lambda r: tuple((x[0], str(x[1]) if x[0] != 2 else round(x[1], 6)) for x in r)
    got.sort(key=key)
    exp.sort(key=key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
