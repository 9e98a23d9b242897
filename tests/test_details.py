"""Campaign-details responses: the narrow send-time rule, business-day membership,
channel classes and forward-only updates.  All responses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from adtrail.functions.times import narrow_send_time

DAY = dt.date(2024, 1, 5)


def details(spark, rows):
    out = [(cid, fetched, None if p is None else (p if isinstance(p, str) else json.dumps(p))) for cid, fetched, p in rows]
    return spark.createDataFrame(out, "id string, fetched_at timestamp_ntz, payload string")


def test_narrow_send_time_rule(spark):
    cases = {
        "2024-01-05T20:00:00+09:00": dt.datetime(2024, 1, 5, 20),
        "2024-01-05T01:00:00Z": dt.datetime(2024, 1, 5, 1),
        "2024-01-05T01:00:00.123Z": None,
        "2024-01-05T01:00:00": None,
        "2024-02-30T01:00:00+00:00": None,
        "2024-01-05 01:00:00+00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", narrow_send_time(F.col("s")).alias("t")).collect()}
    assert got == cases
