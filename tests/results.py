"""Comparing a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb

TABLES = ("ride_events", "trip_records", "taxi_zones")


def _norm(v, places):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "<null>"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        return f"{round(v, places):.{places}f}"
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def normalized(rows, columns, json_columns=(), places=6):
    jidx = {i for i, c in enumerate(columns) if c in json_columns}
    out = []
    for row in rows:
        out.append(tuple(
            json.dumps(json.loads(v), sort_keys=True) if i in jidx and v is not None else _norm(v, places)
            for i, v in enumerate(row)))
    return out


def assert_same(df, con, sql, ordered=False, json_columns=("payload",)):
    """Assert that a DataFrame equals the rows of expected-result SQL."""
    rel = con.sql(sql)
    expected_cols = rel.columns
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected_cols], (df.columns, expected_cols)
    got = normalized([tuple(r) for r in df.collect()], df.columns, json_columns)
    want = normalized(rel.fetchall(), expected_cols, json_columns)
    if not ordered:
        got, want = sorted(got), sorted(want)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ; first {bad[0]}"


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
