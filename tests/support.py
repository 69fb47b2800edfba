"""Comparing Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("title_records", "export_lines", "viewer_profiles")


def norm(v):
    if v is None:
        return ("<null>",)
    if isinstance(v, float):
        return ("<nan>",) if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    return tuple(repr(x) for x in row)


def duck_result(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=sort_key)


def spark_result(df):
    return list(df.columns), sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)


def assert_same(df, base_dir: str, sql: str) -> None:
    cols_s, rows_s = spark_result(df)
    cols_d, rows_d = duck_result(base_dir, sql)
    assert cols_s == cols_d
    if rows_s != rows_d:
        only_s = [r for r in rows_s if r not in set(rows_d)][:3]
        only_d = [r for r in rows_d if r not in set(rows_s)][:3]
        raise AssertionError(f"{len(rows_s)} vs {len(rows_d)} rows; only Spark: {only_s}; only DuckDB: {only_d}")
