"""Quality counts of session days."""

from __future__ import annotations

import re

from adtrail.operators.audits import sessions_quality_daily

SCHEMA = (
    "fullVisitorId string, visitId long, visitStartTime long, date string, trafficSource struct<source:string,medium:string,campaign:string>, "
    "totals struct<visits:long,bounces:long,transactions:long,totalTransactionRevenue:long>"
)


def test_repeats_are_told_apart_without_holding_whole_rows(spark):
    start = 1704067200  # 2024-01-01 09:00 at UTC+9
    row = ("a", 1, start, "20240101", ("s", "m", "c"), (1, None, None, None))
    others = [
        ("a", 1, start, "20240101", ("s", "m", "c"), (None, 1, None, None)),
        ("a", 1, start, "20240101", ("s", "m", None), (1, None, None, None)),
        ("a", 1, start, "20240101", ("s", "m", "null"), (1, None, None, None)),
        ("a", 1, start, "20240101", None, (1, None, None, None)),
        ("a", 1, start, "20240101", (None, None, None), (1, None, None, None)),
        ("a", 1, None, "20240101", ("s", "m", "c"), (1, None, None, None)),
    ]
    bad = ("b", 2, start, None, ("s", "m", "c"), None)
    found = sessions_quality_daily(spark.createDataFrame([row, row, row, *others, bad, bad], SCHEMA))
    assert {tuple(r) for r in found.collect()} == {("20240101", 9, 2, 1), (None, 2, 1, 2)}
    keys = re.findall(r"Aggregate\(keys=\[(.*?)\], functions", found._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("trafficSource" in k or "fullVisitorId" in k for k in keys)
