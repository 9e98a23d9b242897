"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

from adtrail.tables import TABLE_NAMES


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if hasattr(v, "__int__") and not isinstance(v, (int, dt.date)):
        return int(v)
    return v


def _key(row):
    return repr(row)


def spark_rows(df: DataFrame) -> list:
    return sorted((_norm(r) for r in df.collect()), key=_key)


def duck_rows(folder: str, sql: str) -> list:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return sorted((_norm(tuple(r)) for r in rel.fetchall()), key=_key)


def assert_same(df: DataFrame, folder: str, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(folder, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got  {g}\n want {w}"
