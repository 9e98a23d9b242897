"""Attribution of web sessions and business conversions to campaign metrics.

A metric row's UTM tags (source, medium, campaign) are matched exactly to a
session's traffic source and, ignoring medium, to business-conversion rows of
the same day.  The report groups metric rows by day, campaign, name and tags.

Joining row by row before grouping would multiply sessions by metric and BI
rows and pile the hottest tag into one task, so each side is aggregated to its
join keys first (with map-side partial aggregation) and the small aggregates
are joined.  The fan-out factor of the row-level formulation,
`m * max(b, 1)`, is then applied arithmetically; the unfanned report uses 1.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.times import compact_day
from adtrail.schemas import (
    REPORT_COLUMNS,
    REPORT_KEYS,
    REPORT_SCHEMA,
    REPORT_VALUE_COLUMNS,
)

SESSION_KPIS = ("GA_visit", "GA_bounces", "GA_transaction", "GA_revenue")
#: Keys of the aggregates of metrics, sessions and BI rows.
AGGREGATE_KEYS = (REPORT_KEYS, ("s_date", "s_source", "s_medium", "s_campaign"), ("b_date", "b_source", "b_campaign"))


def as_day(value) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def _compact(value) -> str:
    return as_day(value).strftime("%Y%m%d")


def sessions_between(sessions: DataFrame, first, last) -> DataFrame:
    """Sessions whose `yyyyMMdd` day string lies in `[first, last]`, with `day` as a date.
    The string range is pushed to the scan before the day is parsed."""
    lo, hi = _compact(first), _compact(last)
    rows = sessions.where((F.col("date") >= lo) & (F.col("date") <= hi))
    rows = rows.withColumn("day", compact_day(F.col("date")))
    return rows.where(F.col("day").isNotNull())


def metrics_between(metrics: DataFrame, first, last) -> DataFrame:
    return metrics.where(F.col("date").between(F.lit(as_day(first)), F.lit(as_day(last))))


def bi_between(bi: DataFrame, first, last) -> DataFrame:
    return bi.where(F.col("date").between(F.lit(as_day(first)), F.lit(as_day(last))))


def session_kpi_columns() -> list[Column]:
    totals = F.col("totals")
    return [
        F.count(totals["visits"]).alias("GA_visit"),
        F.count(totals["bounces"]).alias("GA_bounces"),
        F.count(totals["transactions"]).alias("GA_transaction"),
        F.sum(totals["totalTransactionRevenue"]).alias("GA_revenue"),
    ]


def session_kpis(sessions: DataFrame) -> DataFrame:
    """Per session day and traffic-source triple: sessions with visits, bounces and
    transactions, and summed revenue (NULL when no revenue is present)."""
    src = F.col("trafficSource")
    return sessions.groupBy(
        compact_day(F.col("date")).alias("date"),
        src["source"].alias("source"),
        src["medium"].alias("medium"),
        src["campaign"].alias("campaign"),
    ).agg(*session_kpi_columns())


def session_aggregate(sessions_with_day: DataFrame) -> DataFrame:
    src = F.col("trafficSource")
    return sessions_with_day.groupBy(
        F.col("day").alias("s_date"),
        src["source"].alias("s_source"),
        src["medium"].alias("s_medium"),
        src["campaign"].alias("s_campaign"),
    ).agg(*session_kpi_columns())


def bi_aggregate(bi: DataFrame) -> DataFrame:
    return bi.groupBy(
        F.col("date").alias("b_date"),
        F.col("chnl_no").alias("b_source"),
        F.col("chnl_detail_no_num").alias("b_campaign"),
    ).agg(
        F.count(F.lit(1)).alias("b"),
        F.max("conversion").alias("BI_conversion"),
        F.max("conversion_revenue").alias("BI_revenue"),
    )


def representative_values(metrics: DataFrame) -> DataFrame:
    """One row per report key: the row count `n_rows` and, per column, a non-null
    value found among the group's rows (the greatest), without summing."""
    return metrics.groupBy(*REPORT_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.max(c).alias(c) for c in REPORT_VALUE_COLUMNS],
    )


def merged(parts: DataFrame) -> DataFrame:
    """One aggregate from those of several parts of an input: counts and session KPIs are
    summed, and of other values the greatest stays."""
    keys = next(k for k in AGGREGATE_KEYS if set(k) <= set(parts.columns))
    summed = ("n_rows", "b", *SESSION_KPIS)
    return parts.groupBy(*keys).agg(*[(F.sum(c) if c in summed else F.max(c)).alias(c) for c in parts.columns if c not in keys])


def report(metrics: DataFrame, sessions_with_day: DataFrame, bi: DataFrame, fanned: bool = True) -> DataFrame:
    """Attribution report over already date-filtered inputs.  With `fanned`, session
    KPIs are multiplied by the metric row count times the BI row count (at least 1)."""
    return joined_report(representative_values(metrics), session_aggregate(sessions_with_day), bi_aggregate(bi), fanned)


def joined_report(groups: DataFrame, ses: DataFrame, bia: DataFrame, fanned: bool = True) -> DataFrame:
    """The report from the three inputs' aggregates."""
    joined = groups.join(
        ses,
        (F.col("date") == F.col("s_date"))
        & (F.col("utm_campaign_source") == F.col("s_source"))
        & (F.col("utm_campaign_medium") == F.col("s_medium"))
        & (F.col("utm_campaign_name") == F.col("s_campaign")),
        "left",
    ).join(
        bia,
        (F.col("date") == F.col("b_date"))
        & (F.col("utm_campaign_source") == F.col("b_source"))
        & (F.col("utm_campaign_name") == F.col("b_campaign")),
        "left",
    )
    f = (F.col("n_rows") * F.coalesce(F.col("b"), F.lit(1))) if fanned else F.lit(1).cast("bigint")
    out = joined
    for kpi in ("GA_visit", "GA_bounces", "GA_transaction"):
        out = out.withColumn(kpi, f * F.coalesce(F.col(kpi), F.lit(0)))
    out = out.withColumn("GA_revenue", f * F.col("GA_revenue"))
    return out.select(*[F.col(c).cast(REPORT_SCHEMA[c].dataType).alias(c) for c in REPORT_COLUMNS])


def attribution_report(metrics: DataFrame, sessions: DataFrame, bi: DataFrame, day, fanned: bool = True) -> DataFrame:
    """The report of one day from the stored metrics, that day's sessions and BI rows."""
    return report_date_range(metrics, sessions, bi, day, day, fanned)


def report_date_range(metrics: DataFrame, sessions: DataFrame, bi: DataFrame, first, last, fanned: bool = True) -> DataFrame:
    """Reports of every day in `[first, last]`; each day uses only its own sessions and BI rows."""
    return report(
        metrics_between(metrics, first, last),
        sessions_between(sessions, first, last),
        bi_between(bi, first, last),
        fanned,
    )


METRIC_JOIN_COLUMNS = (
    "date",
    "id",
    "original_name",
    "utm_campaign_source",
    "utm_campaign_medium",
    "utm_campaign_name",
    "variation_name",
)


def _left_join_skew_safe(left: DataFrame, right: DataFrame, on: Column, right_keys: list[str], extra: list[str]) -> DataFrame:
    """Left join written as an inner join plus the unmatched left rows, so that a
    hot key on the large right side can be split or the small left side
    broadcast by adaptive execution (neither is possible for a left outer join
    whose large side is the right one)."""
    matched = left.join(right, on, "inner").select(*METRIC_JOIN_COLUMNS, *extra)
    keys = right.select(*right_keys).distinct()
    unmatched = left.join(keys, on, "left_anti").select(
        *METRIC_JOIN_COLUMNS, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in extra]
    )
    return matched.unionByName(unmatched)


def session_attribution_join(metrics: DataFrame, sessions: DataFrame, day) -> DataFrame:
    """One day's metric rows left-joined to that day's sessions on the three UTM tags."""
    left = metrics.where(F.col("date") == F.lit(as_day(day))).select(*METRIC_JOIN_COLUMNS)
    right = sessions.where(F.col("date") == _compact(day)).select(
        F.col("trafficSource.source").alias("s_source"),
        F.col("trafficSource.medium").alias("s_medium"),
        F.col("trafficSource.campaign").alias("s_campaign"),
        "fullVisitorId",
        "visitId",
        F.col("totals.visits").alias("visits"),
        F.col("totals.bounces").alias("bounces"),
        F.col("totals.transactions").alias("transactions"),
        F.col("totals.totalTransactionRevenue").alias("totalTransactionRevenue"),
    )
    on = (
        (F.col("utm_campaign_source") == F.col("s_source"))
        & (F.col("utm_campaign_medium") == F.col("s_medium"))
        & (F.col("utm_campaign_name") == F.col("s_campaign"))
    )
    extra = ["fullVisitorId", "visitId", "visits", "bounces", "transactions", "totalTransactionRevenue"]
    return _left_join_skew_safe(left, right, on, ["s_source", "s_medium", "s_campaign"], extra)


def bi_attribution_join(metrics: DataFrame, bi: DataFrame, day) -> DataFrame:
    """One day's metric rows left-joined to that day's BI rows on source and campaign tag."""
    left = metrics.where(F.col("date") == F.lit(as_day(day))).select(*METRIC_JOIN_COLUMNS)
    right = bi.where(F.col("date") == F.lit(as_day(day))).select(
        F.col("chnl_no").alias("b_source"),
        F.col("chnl_detail_no_num").alias("b_campaign"),
        "conversion",
        "conversion_revenue",
        "loaded_at",
    )
    on = (F.col("utm_campaign_source") == F.col("b_source")) & (F.col("utm_campaign_name") == F.col("b_campaign"))
    return _left_join_skew_safe(left, right, on, ["b_source", "b_campaign"], ["conversion", "conversion_revenue", "loaded_at"])


def shared_tag_credit_audit(metrics: DataFrame) -> DataFrame:
    """Tag triples that two or more campaigns share on one day, with those campaign ids."""
    keys = ["date", "utm_campaign_source", "utm_campaign_medium", "utm_campaign_name"]
    pairs = metrics.select(*keys, "id").distinct()
    return (
        pairs.groupBy(*keys)
        .agg(F.count("id").alias("n_ids"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("n_ids") >= 2)
    )


def _metric_tag_keys(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        F.col("date").alias("m_date"),
        F.col("utm_campaign_source").alias("m_source"),
        F.col("utm_campaign_medium").alias("m_medium"),
        F.col("utm_campaign_name").alias("m_campaign"),
    ).distinct()


def unattributed_sessions(metrics: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per valid session day: sessions and revenue that no metric row of that day claims, and their share."""
    src = F.col("trafficSource")
    per_tag = (
        sessions.withColumn("day", compact_day(F.col("date")))
        .where(F.col("day").isNotNull())
        .groupBy(
            F.col("day"),
            src["source"].alias("source"),
            src["medium"].alias("medium"),
            src["campaign"].alias("campaign"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.sum("totals.totalTransactionRevenue").alias("rev"))
    )
    keys = _metric_tag_keys(metrics).withColumn("claimed", F.lit(True))
    tagged = per_tag.join(
        keys,
        (F.col("day") == F.col("m_date"))
        & (F.col("source") == F.col("m_source"))
        & (F.col("medium") == F.col("m_medium"))
        & (F.col("campaign") == F.col("m_campaign")),
        "left",
    )
    free = F.col("claimed").isNull()
    out = tagged.groupBy(F.col("day").alias("date")).agg(
        F.sum(F.when(free, F.col("n")).otherwise(F.lit(0))).alias("n_sessions"),
        F.coalesce(F.sum(F.when(free, F.col("rev"))), F.lit(0)).cast("bigint").alias("revenue"),
        F.sum("n").alias("n_all"),
    )
    return out.select(
        "date",
        F.col("n_sessions").cast("bigint").alias("n_sessions"),
        "revenue",
        (F.col("n_sessions") / F.col("n_all")).cast("double").alias("share"),
    )


def orphan_bi_conversions(metrics: DataFrame, bi: DataFrame) -> DataFrame:
    """Per day, BI rows whose source and campaign tag match no metric row of that day."""
    per_key = bi.groupBy("date", "chnl_no", "chnl_detail_no_num").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("conversion").alias("conv"),
        F.sum("conversion_revenue").alias("rev"),
    )
    keys = metrics.select(
        F.col("date").alias("m_date"),
        F.col("utm_campaign_source").alias("m_source"),
        F.col("utm_campaign_name").alias("m_campaign"),
    ).distinct()
    orphans = per_key.join(
        keys,
        (F.col("date") == F.col("m_date"))
        & (F.col("chnl_no") == F.col("m_source"))
        & (F.col("chnl_detail_no_num") == F.col("m_campaign")),
        "left_anti",
    )
    return orphans.groupBy("date").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("conv"), F.lit(0)).cast("bigint").alias("conversions"),
        F.sum("rev").cast("bigint").alias("revenue"),
    )


def _duck_struct_max(c: str) -> str:
    """DuckDB form of Spark's greatest struct, whose NULL fields order first."""
    key = ", ".join(f"f{i} := coalesce({c}.{f}, -9223372036854775808)" for i, f in enumerate(("sent", "direct_opens", "total_opens", "bounces", "body_clicks")))
    return f"arg_max({c}, struct_pack({key})) FILTER (WHERE {c} IS NOT NULL)"


_FLAT = ("sent", "impressions", "clicks", "first_button_clicks", "second_button_clicks", "opens", "unique_opens",
         "unique_clicks", "delivered", "conversions", "conversions1", "conversions2", "conversions3",
         "unique_recipients", "revenue")
_REPORT_VALUES_SQL = ",\n  ".join(
    ["max(channel) AS channel", "original_name", "utm_campaign_source", "utm_campaign_medium", "utm_campaign_name",
     f"{_duck_struct_max('ios_push')} AS ios_push", f"{_duck_struct_max('android_push')} AS android_push"]
    + [f"max({c}) AS {c}" for c in _FLAT]
)

# Reference SQL (DuckDB) of the report of days `{first}` to `{last}`, written literally:
# join metric rows to sessions and BI rows first, then group, so fan-out happens for real.
REPORT_DATE_RANGE_SQL = (
    """
WITH m AS (SELECT * FROM metric_history WHERE date BETWEEN DATE '{first}' AND DATE '{last}'),
s AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{{8}}') THEN try_strptime(date, '%Y%m%d')::DATE END AS day
  FROM web_sessions),
b AS (SELECT * FROM bi_conversions WHERE date BETWEEN DATE '{first}' AND DATE '{last}'),
j AS (
  SELECT m.*, s.totals AS totals, b.conversion AS bi_conv, b.conversion_revenue AS bi_rev
  FROM m
  LEFT JOIN s ON s.day = m.date AND m.utm_campaign_source = s.trafficSource.source
    AND m.utm_campaign_medium = s.trafficSource.medium AND m.utm_campaign_name = s.trafficSource.campaign
  LEFT JOIN b ON b.date = m.date AND m.utm_campaign_source = b.chnl_no AND m.utm_campaign_name = b.chnl_detail_no_num)
SELECT date, id,
  """
    + _REPORT_VALUES_SQL
    + """,
  count(totals.visits) AS GA_visit, count(totals.bounces) AS GA_bounces,
  count(totals.transactions) AS GA_transaction, sum(totals.totalTransactionRevenue)::BIGINT AS GA_revenue,
  max(bi_conv) AS BI_conversion, max(bi_rev) AS BI_revenue
FROM j
GROUP BY date, id, original_name, utm_campaign_source, utm_campaign_medium, utm_campaign_name
"""
)

# Reference SQL (DuckDB) of the unfanned report of day `{day}`: each matching session and BI row once.
UNFANNED_REPORT_SQL = (
    """
WITH m AS (SELECT * FROM metric_history WHERE date = DATE '{day}'),
g AS (
  SELECT date, id, """
    + _REPORT_VALUES_SQL
    + """
  FROM m GROUP BY date, id, original_name, utm_campaign_source, utm_campaign_medium, utm_campaign_name),
s AS (
  SELECT trafficSource.source AS src, trafficSource.medium AS med, trafficSource.campaign AS camp,
    count(totals.visits) AS v, count(totals.bounces) AS bo, count(totals.transactions) AS tr,
    sum(totals.totalTransactionRevenue)::BIGINT AS rev
  FROM web_sessions WHERE date = strftime(DATE '{day}', '%Y%m%d') GROUP BY ALL),
b AS (
  SELECT chnl_no, chnl_detail_no_num, max(conversion) AS bc, max(conversion_revenue) AS br
  FROM bi_conversions WHERE date = DATE '{day}' GROUP BY ALL)
SELECT g.date, g.id, g.channel, g.original_name, g.utm_campaign_source, g.utm_campaign_medium, g.utm_campaign_name,
  g.ios_push, g.android_push, g.sent, g.impressions, g.clicks, g.first_button_clicks, g.second_button_clicks,
  g.opens, g.unique_opens, g.unique_clicks, g.delivered, g.conversions, g.conversions1, g.conversions2,
  g.conversions3, g.unique_recipients, g.revenue,
  coalesce(s.v, 0) AS GA_visit, coalesce(s.bo, 0) AS GA_bounces, coalesce(s.tr, 0) AS GA_transaction,
  s.rev AS GA_revenue, b.bc AS BI_conversion, b.br AS BI_revenue
FROM g
LEFT JOIN s ON g.utm_campaign_source = s.src AND g.utm_campaign_medium = s.med AND g.utm_campaign_name = s.camp
LEFT JOIN b ON g.utm_campaign_source = b.chnl_no AND g.utm_campaign_name = b.chnl_detail_no_num
"""
)

# Reference SQL (DuckDB) of the representative values per report key, with the row count.
REPRESENTATIVE_VALUES_SQL = (
    "SELECT date, id, "
    + _REPORT_VALUES_SQL
    + ", count(*) AS n_rows FROM metric_history "
    "GROUP BY date, id, original_name, utm_campaign_source, utm_campaign_medium, utm_campaign_name"
)

# Reference SQL (DuckDB) of the session KPIs per day and traffic-source triple.
SESSION_KPIS_SQL = """
SELECT CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE END AS date,
  trafficSource.source AS source, trafficSource.medium AS medium, trafficSource.campaign AS campaign,
  count(totals.visits) AS GA_visit, count(totals.bounces) AS GA_bounces,
  count(totals.transactions) AS GA_transaction, sum(totals.totalTransactionRevenue)::BIGINT AS GA_revenue
FROM web_sessions GROUP BY ALL
"""

_JOIN_LEFT = "date, id, original_name, utm_campaign_source, utm_campaign_medium, utm_campaign_name, variation_name"

# Reference SQL (DuckDB) of day `{day}`'s metric rows left-joined to its sessions.
SESSION_ATTRIBUTION_JOIN_SQL = f"""
SELECT m.date, m.id, m.original_name, m.utm_campaign_source, m.utm_campaign_medium, m.utm_campaign_name,
  m.variation_name, s.fullVisitorId, s.visitId, s.totals.visits AS visits, s.totals.bounces AS bounces,
  s.totals.transactions AS transactions, s.totals.totalTransactionRevenue AS totalTransactionRevenue
FROM (SELECT {_JOIN_LEFT} FROM metric_history WHERE date = DATE '{{day}}') m
LEFT JOIN (SELECT * FROM web_sessions WHERE date = strftime(DATE '{{day}}', '%Y%m%d')) s
  ON m.utm_campaign_source = s.trafficSource.source AND m.utm_campaign_medium = s.trafficSource.medium
  AND m.utm_campaign_name = s.trafficSource.campaign
"""

# Reference SQL (DuckDB) of day `{day}`'s metric rows left-joined to its BI rows.
BI_ATTRIBUTION_JOIN_SQL = f"""
SELECT m.date, m.id, m.original_name, m.utm_campaign_source, m.utm_campaign_medium, m.utm_campaign_name,
  m.variation_name, b.conversion, b.conversion_revenue, b.loaded_at
FROM (SELECT {_JOIN_LEFT} FROM metric_history WHERE date = DATE '{{day}}') m
LEFT JOIN (SELECT * FROM bi_conversions WHERE date = DATE '{{day}}') b
  ON m.utm_campaign_source = b.chnl_no AND m.utm_campaign_name = b.chnl_detail_no_num
"""

# Reference SQL (DuckDB) of tag triples shared by several campaigns on one day.
SHARED_TAG_CREDIT_SQL = """
SELECT date, utm_campaign_source, utm_campaign_medium, utm_campaign_name,
  count(DISTINCT id) AS n_ids, list_sort(list(DISTINCT id)) AS ids
FROM metric_history GROUP BY ALL HAVING count(DISTINCT id) >= 2
"""

# Reference SQL (DuckDB) of sessions that no metric row of their day claims.
UNATTRIBUTED_SESSIONS_SQL = """
WITH s AS (
  SELECT *, try_strptime(date, '%Y%m%d')::DATE AS day FROM web_sessions
  WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL),
k AS (SELECT DISTINCT date, utm_campaign_source, utm_campaign_medium, utm_campaign_name FROM metric_history),
c AS (
  SELECT s.day, s.totals.totalTransactionRevenue AS rev,
    EXISTS (SELECT 1 FROM k WHERE k.date = s.day AND k.utm_campaign_source = s.trafficSource.source
      AND k.utm_campaign_medium = s.trafficSource.medium AND k.utm_campaign_name = s.trafficSource.campaign) AS claimed
  FROM s)
SELECT day AS date, count(*) FILTER (WHERE NOT claimed) AS n_sessions,
  coalesce(sum(rev) FILTER (WHERE NOT claimed), 0)::BIGINT AS revenue,
  (count(*) FILTER (WHERE NOT claimed))::DOUBLE / count(*) AS share
FROM c GROUP BY day
"""

# Reference SQL (DuckDB) of BI rows matching no metric row of their day.
ORPHAN_BI_SQL = """
SELECT b.date, count(*) AS n_rows, coalesce(sum(b.conversion), 0)::BIGINT AS conversions,
  sum(b.conversion_revenue)::BIGINT AS revenue
FROM bi_conversions b
WHERE NOT EXISTS (SELECT 1 FROM metric_history m WHERE m.date = b.date AND m.utm_campaign_source = b.chnl_no
  AND m.utm_campaign_name = b.chnl_detail_no_num)
GROUP BY b.date
"""

# Reference SQL (DuckDB) of the stored report with day `{first}` (= `{last}`) rebuilt and appended.
REPORT_APPEND_SQL = "SELECT * FROM report_history UNION ALL (" + REPORT_DATE_RANGE_SQL + ")"

# Reference SQL (DuckDB) of the stored report with day `{first}` (= `{last}`) replaced.
REPORT_REPLACE_DAY_SQL = (
    "SELECT * FROM report_history WHERE date <> DATE '{first}' UNION ALL (" + REPORT_DATE_RANGE_SQL + ")"
)
