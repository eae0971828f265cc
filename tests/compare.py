"""Row-set comparison of Spark results with DuckDB or Python results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["site_pages", "crawl_targets", "team_results", "player_rows", "model_params"]


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(actual, expected):
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"{len(a)} rows vs {len(e)} expected"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
