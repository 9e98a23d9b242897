"""Totals and comparisons over the stored metrics and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.operators.audits import dedupe


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def _all_sent():
    return _zero("sent") + _zero("ios_push.sent") + _zero("android_push.sent")


def channel_daily_totals(metrics: DataFrame) -> DataFrame:
    """Per day and stored channel label: campaigns, sends (flat and both push platforms),
    clicks, conversions and revenue, repeated rows counted once."""
    rows = dedupe(metrics)
    return rows.groupBy("date", "channel").agg(
        F.count_distinct("id").alias("n_campaigns"),
        F.sum(_all_sent()).cast("bigint").alias("sent_total"),
        F.sum(_zero("clicks")).cast("bigint").alias("clicks_total"),
        F.sum(_zero("conversions")).cast("bigint").alias("conversions_total"),
        F.sum(F.coalesce(F.col("revenue"), F.lit(0.0))).alias("revenue_total"),
    )


def campaign_lifetime_totals(metrics: DataFrame) -> DataFrame:
    """Per campaign over all stored days: first and last day, active days, sends,
    conversions, revenue and its distinct names."""
    rows = dedupe(metrics)
    return rows.groupBy("id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_days"),
        F.sum(_all_sent()).cast("bigint").alias("sent_total"),
        F.sum(_zero("conversions")).cast("bigint").alias("conversions_total"),
        F.sum(F.coalesce(F.col("revenue"), F.lit(0.0))).alias("revenue_total"),
        F.sort_array(F.collect_set("original_name")).alias("names"),
    )


def ab_variation_comparison(metrics: DataFrame) -> DataFrame:
    """Side-by-side A/B variations of campaign days with two or more named variations."""
    rows = dedupe(metrics).where(F.col("variation_name").isNotNull() & (F.col("variation_name") != ""))
    per_var = rows.groupBy("date", "id", "variation_name").agg(
        F.sum(_all_sent()).cast("bigint").alias("sent"),
        F.sum(_zero("unique_clicks")).cast("bigint").alias("unique_clicks"),
        F.sum(_zero("conversions")).cast("bigint").alias("conversions"),
        F.sum(F.coalesce(F.col("revenue"), F.lit(0.0))).alias("revenue"),
    )
    n_var = F.count(F.lit(1)).over(Window.partitionBy("date", "id"))
    out = per_var.withColumn("n_var", n_var).where(F.col("n_var") >= 2)
    return out.select(
        "date", "id", "variation_name", "sent", "unique_clicks", "conversions", "revenue",
        rate("unique_clicks").alias("click_rate"), rate("conversions").alias("conversion_rate"),
    )


def rate(c: str):
    """`c` per send; NULL when nothing was sent."""
    return F.when(F.col("sent") != 0, F.col(c) / F.col("sent")).cast("double")


def top_campaigns_by_revenue(report: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the `k` report rows with the highest web revenue (repeats counted once)."""
    rows = dedupe(report).where(F.col("GA_revenue").isNotNull())
    w = Window.partitionBy("date").orderBy(
        F.col("GA_revenue").desc(), F.col("id").asc(), F.col("original_name").asc(), F.col("utm_campaign_name").asc()
    )
    ranked = rows.select("date", "id", "original_name", "utm_campaign_name", "GA_revenue").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("date", "rank", "id", "original_name", "utm_campaign_name", "GA_revenue")


_SENT_SQL = "coalesce(sent, 0) + coalesce(ios_push.sent, 0) + coalesce(android_push.sent, 0)"

# Reference SQL (DuckDB) of daily totals per stored channel label.
CHANNEL_DAILY_TOTALS_SQL = f"""
SELECT date, channel, count(DISTINCT id) AS n_campaigns, sum({_SENT_SQL})::BIGINT AS sent_total,
  sum(coalesce(clicks, 0))::BIGINT AS clicks_total, sum(coalesce(conversions, 0))::BIGINT AS conversions_total,
  sum(coalesce(revenue, 0.0)) AS revenue_total
FROM (SELECT DISTINCT * FROM metric_history) GROUP BY date, channel
"""

# Reference SQL (DuckDB) of lifetime totals per campaign.
CAMPAIGN_LIFETIME_TOTALS_SQL = f"""
SELECT id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_days,
  sum({_SENT_SQL})::BIGINT AS sent_total, sum(coalesce(conversions, 0))::BIGINT AS conversions_total,
  sum(coalesce(revenue, 0.0)) AS revenue_total, list_sort(list(DISTINCT original_name)) AS names
FROM (SELECT DISTINCT * FROM metric_history) GROUP BY id
"""

# Reference SQL (DuckDB) of the side-by-side A/B variations.
AB_VARIATION_COMPARISON_SQL = f"""
WITH v AS (
  SELECT date, id, variation_name, sum({_SENT_SQL})::BIGINT AS sent,
    sum(coalesce(unique_clicks, 0))::BIGINT AS unique_clicks, sum(coalesce(conversions, 0))::BIGINT AS conversions,
    sum(coalesce(revenue, 0.0)) AS revenue
  FROM (SELECT DISTINCT * FROM metric_history) WHERE variation_name IS NOT NULL AND variation_name <> ''
  GROUP BY ALL)
SELECT date, id, variation_name, sent, unique_clicks, conversions, revenue,
  CASE WHEN sent <> 0 THEN unique_clicks / sent END AS click_rate,
  CASE WHEN sent <> 0 THEN conversions / sent END AS conversion_rate
FROM v QUALIFY count(*) OVER (PARTITION BY date, id) >= 2
"""

# Reference SQL (DuckDB) of the ten report rows with the highest web revenue per day.
TOP_CAMPAIGNS_BY_REVENUE_SQL = """
SELECT date, rank, id, original_name, utm_campaign_name, GA_revenue FROM (
  SELECT date, id, original_name, utm_campaign_name, GA_revenue,
    row_number() OVER (PARTITION BY date ORDER BY GA_revenue DESC, id, original_name, utm_campaign_name)::INTEGER AS rank
  FROM (SELECT DISTINCT * FROM report_history) WHERE GA_revenue IS NOT NULL)
WHERE rank <= 10
"""


def channel_funnel_daily(metrics: DataFrame) -> DataFrame:
    """Per day and stored channel label, the send-to-conversion funnel of the stored
    metrics (repeated loads counted once): sends (flat and both push platforms),
    deliveries, unique opens, unique clicks and conversions, with each step's rate
    over the step before it (NULL when the earlier step is 0)."""
    rows = dedupe(metrics)
    out = rows.groupBy("date", "channel").agg(
        F.sum(_all_sent()).cast("bigint").alias("sent"),
        F.sum(_zero("delivered")).cast("bigint").alias("delivered"),
        F.sum(_zero("unique_opens")).cast("bigint").alias("unique_opens"),
        F.sum(_zero("unique_clicks")).cast("bigint").alias("unique_clicks"),
        F.sum(_zero("conversions")).cast("bigint").alias("conversions"),
    )

    def step(num: str, den: str):
        return F.when(F.col(den) != 0, F.col(num) / F.col(den)).cast("double")

    return out.select(
        "date", "channel", "sent", "delivered", "unique_opens", "unique_clicks", "conversions",
        step("delivered", "sent").alias("delivery_rate"),
        step("unique_opens", "delivered").alias("open_rate"),
        step("unique_clicks", "unique_opens").alias("click_through_rate"),
        step("conversions", "sent").alias("conversion_rate"),
    )


# Reference SQL (DuckDB) of the daily funnel per channel label.
CHANNEL_FUNNEL_DAILY_SQL = f"""
WITH t AS (
  SELECT date, channel, sum({_SENT_SQL})::BIGINT AS sent, sum(coalesce(delivered, 0))::BIGINT AS delivered,
    sum(coalesce(unique_opens, 0))::BIGINT AS unique_opens, sum(coalesce(unique_clicks, 0))::BIGINT AS unique_clicks,
    sum(coalesce(conversions, 0))::BIGINT AS conversions
  FROM (SELECT DISTINCT * FROM metric_history) GROUP BY date, channel)
SELECT *, CASE WHEN sent <> 0 THEN delivered / sent END AS delivery_rate,
  CASE WHEN delivered <> 0 THEN unique_opens / delivered END AS open_rate,
  CASE WHEN unique_opens <> 0 THEN unique_clicks / unique_opens END AS click_through_rate,
  CASE WHEN sent <> 0 THEN conversions / sent END AS conversion_rate
FROM t
"""
