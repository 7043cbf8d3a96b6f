"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "sparkrec" / "plans" / "sql"
TABLE_NAMES = ("ratings", "movies", "tags", "csv_lines", "rating_events")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def oracle_rows(folder: str, name: str):
    sql = (SQL_DIR / f"{name}.sql").read_text()
    con = duck_connection(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), repr(x)) for x in row)


def assert_same_rows(spark_df, folder: str, name: str, rel_tol: float = 1e-6):
    cols, expected = oracle_rows(folder, name)
    assert list(spark_df.columns) == cols, f"{name}: columns {spark_df.columns} != {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"{name}: {len(got)} rows, oracle has {len(expected)}"
    got_n = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    exp_n = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    for g, e in zip(got_n, exp_n):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), f"{name}.{c}: {a} != {b}\n{g}\n{e}"
            else:
                assert a == b, f"{name}.{c}: {a!r} != {b!r}\n{g}\n{e}"
