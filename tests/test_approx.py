"""Approximate session statistics stay within their stated error of the exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from adtrail import Tables
from adtrail.functions.times import compact_day
from adtrail.operators import approx as X


def test_distinct_visitors_within_error(spark, sf001):
    s = Tables(spark, sf001).web_sessions
    est = X.approx_distinct_visitors_by_tag(s)
    keys = ["date", "source", "medium", "campaign"]
    exact = s.groupBy(
        compact_day(F.col("date")).alias("date"), F.col("trafficSource.source").alias("source"),
        F.col("trafficSource.medium").alias("medium"), F.col("trafficSource.campaign").alias("campaign"),
    ).agg(F.count_distinct("fullVisitorId").alias("exact"))
    rows = exact.join(est, [est[k].eqNullSafe(exact[k]) for k in keys], "full").collect()
    assert len(rows) == exact.count() == est.count()
    ok = sum(1 for r in rows if abs(r["visitors_est"] - r["exact"]) <= 0.05 * r["exact"] + 1)
    assert ok >= 0.99 * len(rows) and min(r["visitors_est"] for r in rows) >= 1


def test_sketches_of_few_visitors_are_small(spark, sf001):
    """There are far more tags with a few visitors than tasks could hold full sketches of."""
    sizes = X.visitor_sketches(Tables(spark, sf001).web_sessions).select(F.length("visitors").alias("n"), F.hll_sketch_estimate("visitors").alias("visitors"))
    few = sizes.where("visitors <= 20").agg(F.count("*").alias("groups"), F.max("n").alias("largest")).first()
    assert few["groups"] > 100 and few["largest"] < 500


def test_revenue_quantiles_are_group_values_near_target_rank(spark, sf001):
    s = Tables(spark, sf001).web_sessions
    est = {r["source"]: r for r in X.approx_revenue_quantiles_by_source(s).collect()}
    rev = s.where(F.col("totals.totalTransactionRevenue").isNotNull())
    groups = rev.groupBy(F.col("trafficSource.source").alias("source")).agg(
        F.sort_array(F.collect_list("totals.totalTransactionRevenue")).alias("v")
    ).collect()
    for g in groups:
        values, n = g["v"], len(g["v"])
        r = est[g["source"]]
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sampled_kpis_within_bound(spark, sf001):
    s = Tables(spark, sf001).web_sessions
    p = 0.1
    est = {r["date"]: r for r in X.sampled_session_kpis(s, p).collect()}
    exact = {r["d"]: r["n"] for r in s.groupBy(compact_day(F.col("date")).alias("d")).count().withColumnRenamed("count", "n").collect()}
    days = [d for d in exact if d in est]
    good = sum(1 for d in days if abs(est[d]["sessions_est"] - exact[d]) <= 4 * math.sqrt(exact[d] * (1 - p) / p))
    assert days and good >= 0.99 * len(days)


def test_top_tags_are_the_largest_counts(spark, sf001):
    s = Tables(spark, sf001).web_sessions
    top = X.top_session_tags(s).collect()
    by_day = {}
    for r in top:
        by_day.setdefault(r["date"], []).append(r["count_est"])
    assert all(len(v) <= 10 and v == sorted(v, reverse=True) for v in by_day.values())
