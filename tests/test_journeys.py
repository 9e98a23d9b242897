"""Crediting of purchases on made-up visitor histories, and campaign response over days."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from adtrail.operators.journeys import DAY_SECONDS, campaign_response_curve, last_touch_attribution
from adtrail.plans import jobs

SESSION = (
    "fullVisitorId string, visitStartTime long, date string, trafficSource struct<source: string, medium: string, campaign: string>, "
    "totals struct<visits: long, bounces: long, transactions: long, totalTransactionRevenue: long>"
)
TAGS = "utm_campaign_source string, utm_campaign_medium string, utm_campaign_name string"


def session(visitor, time, tags=("google", None, None), bought=None, day="20240301"):
    return (visitor, time, day, tags, (1, None, bought, None if bought is None else 100 * bought))


def credited(spark, rows, campaigns, days=2):
    out = last_touch_attribution(spark.createDataFrame(campaigns, TAGS), spark.createDataFrame(rows, SESSION), days)
    return {(r["date"] and r["date"].day, r["source"], r["medium"], r["campaign"]): tuple(r)[4:] for r in out.collect()}


def test_limits_ties_and_repeats(spark):
    a, b, c, t = ("1", "crm", "a"), ("1", "crm", "b"), ("2", "crm", "a"), 20_000 * DAY_SECONDS + 7
    rows = [
        session("exact limit", t, a), session("exact limit", t + 2 * DAY_SECONDS, bought=1),
        session("too late", t, a), session("too late", t + 2 * DAY_SECONDS + 1, bought=2),
        session("own session", t, a), session("own session", t + 5, b, 4),
        session("tie", t, a), session("tie", t, c), session("tie", t, b), session("tie", t + 1, bought=8),
        session("touch after", t + 1, a), session("touch after", t, bought=16),
        session("case counts", t, ("1", "CRM", "a")), session("case counts", t, bought=32),
        session("repeated", t, bought=64), session("repeated", t, bought=64),
        session("bad day", t, b, 128, "20240230"), session("zero", t, b, 0), (None, t, "20240301", a, (1, None, 256, None)),
    ]
    assert credited(spark, rows, [a, b, c, a]) == {
        (1, *a): (1, 1, 100),
        (1, *b): (2, 4, 400),
        (1, *c): (1, 8, 800),
        (1, None, None, None): (5, 2 + 16 + 32 + 64 + 256, 100 * (2 + 16 + 32 + 64)),
        (None, *b): (1, 128, 12800),
    }


def test_histories_match_a_plain_search(spark):
    rng, start = random.Random(6), 19_800 * DAY_SECONDS
    campaigns = [(str(i), "crm", "x") for i in range(4)]
    rows = [
        session(rng.choice("ab"), start + rng.randrange(12 * 24) * 3600, rng.choice([*campaigns, ("google", None, None)]), rng.choice([None, None, 1]))
        for _ in range(800)
    ]
    wanted: dict = {}
    for visitor, time, _, _, totals in set(r for r in rows if r[4][2]):
        before = [(s[1], *s[3]) for s in rows if s[0] == visitor and s[3] in campaigns and time - 2 * DAY_SECONDS <= s[1] <= time]
        tags = max(before)[1:] if before else (None,) * 3
        n, bought, revenue = wanted.get((1, *tags), (0, 0, 0))
        wanted[(1, *tags)] = (n + 1, bought + totals[2], revenue + totals[3])
    assert credited(spark, rows, campaigns) == wanted


def test_a_response_curve_starts_at_the_daily_report(spark, sf001):
    report = jobs.attribution_report_unfanned(spark, sf001)
    curve = jobs.campaign_response_curve(spark, sf001)
    columns = ["date", "id", "original_name", "GA_visit", "GA_transaction", "GA_revenue"]
    first = curve.where((F.col("day_offset") == 0) & (F.col("date") == F.lit(jobs.REPORT_DAY))).select(columns)
    one_off = report.where(F.col("original_name").startswith(jobs.REPORT_DAY.strftime("%y%m%d_"))).select(columns)
    assert first.count() > 0 and sorted(map(repr, first.collect())) == sorted(map(repr, one_off.collect()))
    assert campaign_response_curve(spark.read.parquet(f"{sf001}/metric_history.parquet").where("false"), spark.createDataFrame([], SESSION), 3).count() == 0
