"""Table writes: appends, day replacement including empty days, the push layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adtrail.sinks import writers as W
from adtrail.sinks.sessions import load_sessions, read_loaded

SCHEMA = "id string, n bigint, date date"
D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def stored(spark, path):
    return sorted((r["id"], r["n"], r["date"]) for r in spark.read.parquet(path).collect())


def test_replace_days_clears_a_day_with_no_new_rows(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    W.overwrite(table(spark, [("a", 1, D1), ("b", 2, D2), ("c", 3, D3)]), path, ("date",))
    schema = table(spark, []).schema
    W.replace_days(spark, table(spark, [("x", 9, D2)]), path, schema, [D1, D2])
    assert stored(spark, path) == [("c", 3, D3), ("x", 9, D2)]
    W.replace_days(spark, table(spark, [("x", 9, D2)]), path, schema, [D1, D2])
    assert stored(spark, path) == [("c", 3, D3), ("x", 9, D2)]


def test_append_is_not_idempotent(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    W.append(table(spark, [("a", 1, D1)]), path)
    W.append(table(spark, [("a", 1, D1)]), path)
    assert stored(spark, path) == [("a", 1, D1), ("a", 1, D1)]


def test_push_layout(spark):
    from adtrail.schemas import METRICS_SCHEMA

    row = {f.name: None for f in METRICS_SCHEMA.fields}
    row.update(date=D1, id="c1", channel="ios_push", variation_name="A", revenue=12.9, conversions=3)
    df = spark.createDataFrame([tuple(row[f.name] for f in METRICS_SCHEMA.fields)], METRICS_SCHEMA)
    (out,) = W.conform_to_push_layout(df).collect()
    assert out["date"] == dt.datetime(2024, 1, 1) and out["varation_name"] == "A"
    assert out["revenue"] == 12 and out["conversions"] == 3 and "id" not in out.asDict()


def test_session_load_partitions_by_day_and_quarantines(spark, scratch_dir):
    # Made-up sessions; one carries an impossible day string.
    rows = [
        ("1", 1, 1704067200, "20240101", ("google", "organic", None), (1, None, None, None)),
        ("2", 2, 1704153600, "20240102", ("1000001", "crm", "9000001"), (1, 1, None, 5)),
        ("3", 3, 1704153600, "20240230", ("1000001", "crm", "9000001"), (1, 1, None, 5)),
    ]
    schema = ("fullVisitorId string, visitId bigint, visitStartTime bigint, date string, "
              "trafficSource struct<source:string,medium:string,campaign:string>, "
              "totals struct<visits:bigint,bounces:bigint,transactions:bigint,totalTransactionRevenue:bigint>")
    df = spark.createDataFrame(rows, schema)
    load_sessions(df, f"{scratch_dir}/s", f"{scratch_dir}/q")
    load_sessions(df.where(F.col("visitId") == 2), f"{scratch_dir}/s", f"{scratch_dir}/q2")
    got = sorted((r["day"], r["visitId"]) for r in read_loaded(spark, f"{scratch_dir}/s").collect())
    assert got == [(D1, 1), (D2, 2)]
    assert [r["visitId"] for r in spark.read.parquet(f"{scratch_dir}/q").collect()] == [3]
