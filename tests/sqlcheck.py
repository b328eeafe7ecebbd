"""Comparing a Spark result with reference SQL run on DuckDB over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["district_codes", "fetch_runs", "api_responses", "raw_trades", "trade_store"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_cell(v) for v in r) for r in records]


def spark_rows(df) -> list[tuple]:
    return rows_of(df.collect())


def sql_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def assert_same_rows(got: list[tuple], expected: list[tuple], ordered: bool = False):
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, b) in enumerate(zip(got, expected)):
        assert a == b, f"row {i}: {a} != {b}"


def assert_matches_sql(df, con, sql: str, ordered: bool = False):
    cols = con.execute(sql).description
    assert df.columns == [c[0] for c in cols], f"{df.columns} != {[c[0] for c in cols]}"
    assert_same_rows(spark_rows(df), sql_rows(con, sql), ordered=ordered)
