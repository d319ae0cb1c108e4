"""Comparison helpers: DuckDB over the same Parquet files, and bag equality of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["ratings", "movies", "movie_lines", "rating_lines", "rating_feed"]


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows: list[tuple], digits: int = 7) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_sort_key)


def assert_same_bag(actual: list[tuple], expected: list[tuple], digits: int = 7, tol: float = 1e-6):
    a, e = normalized(actual, digits), normalized(expected, digits)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (ra, re_)
            else:
                assert x == y, (ra, re_)


def assert_matches_sql(df, sql: str, tables_dir: str, digits: int = 7):
    cols, expected = duck_rows(sql, tables_dir)
    scols, actual = spark_rows(df)
    assert [c.lower() for c in scols] == [c.lower() for c in cols], (scols, cols)
    assert_same_bag(actual, expected, digits)
