"""Comparison helpers: Spark results against DuckDB reference SQL, as multisets of rows."""

from __future__ import annotations

import decimal

import duckdb

TABLES = ("delivery_events", "late_events", "event_lines", "partner_stats_prior")


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(values):
    return sorted((tuple(_norm(v) for v in r) for r in values), key=_key)


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return rows(con.sql(sql).fetchall())


def spark_rows(df):
    return rows(df.collect())


def assert_same(got, expected):
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if got != expected:
        g, e = set(got), set(expected)
        raise AssertionError(f"only got: {sorted(g - e, key=_key)[:3]}; only expected: {sorted(e - g, key=_key)[:3]}")
