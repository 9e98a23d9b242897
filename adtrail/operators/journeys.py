"""What visitors do after a campaign has reached them: purchases credited to the last
campaign that a visitor came through, and visits over the days after a send."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.tags import one_off_day
from adtrail.functions.times import compact_day
from adtrail.operators.attribution import session_kpis
from adtrail.schemas import TAG_COLUMNS
from adtrail.scratch import stored

SOURCE_TAGS = ("source", "medium", "campaign")
DAY_SECONDS = 86_400


def campaign_tags(metrics: DataFrame) -> DataFrame:
    """The UTM tag triples of all stored metrics, named as a session's traffic source."""
    return metrics.select(*[F.col(c).alias(s) for c, s in zip(TAG_COLUMNS, SOURCE_TAGS)]).dropna().distinct()


def last_touch_attribution(metrics: DataFrame, sessions: DataFrame, lookback_days: int) -> DataFrame:
    """Purchases, transactions and revenue per day and the tags they are credited to.

    A purchase belongs to the last session of its visitor that came through a campaign, no
    later than the purchase and at most `lookback_days` before it; ties go to the greatest
    tags.  Without such a session the three tags are NULL, so that a day's rows add up to all
    its purchases.  Exact repeats of a session count once.

    Each visitor's history is cut into days, and the last touch of the days before is
    handed to each day: a visitor with millions of sessions is no single task."""
    source, time = F.col("trafficSource"), F.col("visitStartTime")
    tagged = sessions.where(F.col("fullVisitorId").isNotNull()).select(
        "fullVisitorId", time.alias("time"), *[source[c].alias(c) for c in SOURCE_TAGS]
    )
    touches = tagged.join(campaign_tags(metrics), list(SOURCE_TAGS), "left_semi").select(
        "fullVisitorId", "time", F.struct("time", *SOURCE_TAGS).alias("touch")
    )
    totals = F.struct(
        compact_day(F.col("date")).alias("date"),
        F.col("totals.transactions").alias("transactions"),
        F.col("totals.totalTransactionRevenue").alias("revenue"),
    )
    purchases = sessions.where("totals.transactions is not null").distinct().select("fullVisitorId", time.alias("time"), totals.alias("purchase"))
    events = stored(touches.unionByName(purchases, allowMissingColumns=True).withColumn("block", F.floor(F.col("time") / DAY_SECONDS)))

    ends = events.groupBy("fullVisitorId", "block").agg(F.max("touch").alias("touch"))
    earlier = Window.partitionBy("fullVisitorId").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.withColumn("touch", F.max("touch").over(earlier)).where("touch is not null").withColumn("time", F.col("touch.time"))
    so_far = Window.partitionBy("fullVisitorId", "block").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    history = events.unionByName(handed, allowMissingColumns=True).withColumn("last", F.max("touch").over(so_far))

    counts = F.col("last.time") >= F.col("time") - lookback_days * DAY_SECONDS
    credited = history.where("purchase is not null").withColumn("last", F.when(counts, F.col("last")))
    return credited.groupBy(F.col("purchase.date").alias("date"), *[F.col(f"last.{c}").alias(c) for c in SOURCE_TAGS]).agg(
        F.count("*").alias("purchases"),
        F.sum("purchase.transactions").alias("transactions"),
        F.coalesce(F.sum("purchase.revenue"), F.lit(0)).cast("bigint").alias("revenue"),
    )


def campaign_response_curve(metrics: DataFrame, sessions: DataFrame, days: int) -> DataFrame:
    """Visits, transactions and revenue of each one-off campaign on its send day and the
    `days` days after it, one row per day also without sessions.  Campaigns that share
    tags each get full credit."""
    key = ("date", "id", "original_name", *TAG_COLUMNS)
    campaigns = metrics.where(one_off_day(F.col("original_name")) == F.col("date")).select(*key).distinct()
    grid = campaigns.withColumn("day_offset", F.explode(F.sequence(F.lit(0), F.lit(days))))
    daily = session_kpis(sessions).withColumnRenamed("date", "day")
    same = F.col("day") == F.date_add("date", F.col("day_offset"))
    for tag, column in zip(TAG_COLUMNS, SOURCE_TAGS):
        same &= F.col(tag) == F.col(column)
    none = F.lit(0).cast("bigint")
    return grid.join(daily, same, "left").select(
        *key,
        "day_offset",
        F.coalesce("GA_visit", none).alias("GA_visit"),
        F.coalesce("GA_transaction", none).alias("GA_transaction"),
        "GA_revenue",
    )


# Purchases credited to the visitor's last campaign session within {days} days (DuckDB).
LAST_TOUCH_SQL = """
WITH tags AS (
  SELECT DISTINCT utm_campaign_source AS source, utm_campaign_medium AS medium, utm_campaign_name AS campaign FROM metric_history),
touches AS (
  SELECT DISTINCT fullVisitorId AS v, visitStartTime AS t, g.source, g.medium, g.campaign
  FROM web_sessions s JOIN tags g ON s.trafficSource.source = g.source AND s.trafficSource.medium = g.medium
    AND s.trafficSource.campaign = g.campaign),
purchases AS (
  SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM web_sessions WHERE totals.transactions IS NOT NULL)),
credited AS (
  SELECT p.*, t.source, t.medium, t.campaign,
    row_number() OVER (PARTITION BY n ORDER BY t.t DESC NULLS LAST, t.source DESC, t.medium DESC, t.campaign DESC) AS place
  FROM purchases p LEFT JOIN touches t
    ON p.fullVisitorId = t.v AND t.t BETWEEN p.visitStartTime - {days} * 86400 AND p.visitStartTime)
SELECT CASE WHEN regexp_full_match(date, '[0-9]{{8}}') THEN try_strptime(date, '%Y%m%d')::DATE END AS date, source, medium, campaign,
  count(*) AS purchases, sum(totals.transactions)::BIGINT AS transactions,
  coalesce(sum(totals.totalTransactionRevenue), 0)::BIGINT AS revenue
FROM credited WHERE place = 1 GROUP BY ALL
"""

# Sessions of each one-off campaign on day 0 to {days} after its send (DuckDB).
RESPONSE_CURVE_SQL = """
WITH campaigns AS (
  SELECT DISTINCT date, id, original_name, utm_campaign_source, utm_campaign_medium, utm_campaign_name FROM metric_history
  WHERE regexp_matches(original_name, '(?s)^[0-9]{{6}}_.+') AND starts_with(original_name, strftime(date, '%y%m%d'))),
grid AS (SELECT *, unnest(range({days} + 1))::INTEGER AS day_offset FROM campaigns)
SELECT g.*, count(s.totals.visits) AS GA_visit, count(s.totals.transactions) AS GA_transaction,
  sum(s.totals.totalTransactionRevenue)::BIGINT AS GA_revenue
FROM grid g LEFT JOIN web_sessions s ON s.date = strftime(g.date + day_offset, '%Y%m%d')
  AND s.trafficSource.source = utm_campaign_source AND s.trafficSource.medium = utm_campaign_medium
  AND s.trafficSource.campaign = utm_campaign_name
GROUP BY ALL
"""
