"""Audits of stored tables and landed inputs: repeated loads, late arrivals and input volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.tags import one_off_day
from adtrail.functions.times import compact_day, compact_key
from adtrail.operators.catalog import LIST_ENTRIES_SQL
from adtrail.schemas import REPORT_KEYS
from adtrail.sources.pages import list_entries


def metrics_duplicate_audit(metrics: DataFrame, after) -> DataFrame:
    """Rows per day, campaign, name and sent figures after `after`, ordered by date, name and id."""
    keys = [
        F.col("date"),
        F.col("id"),
        F.col("original_name"),
        F.col("sent"),
        F.col("android_push.sent").alias("android_sent"),
        F.col("ios_push.sent").alias("ios_sent"),
    ]
    rows = metrics.where(F.col("date") > F.lit(after).cast("date"))
    out = rows.groupBy(*keys).agg(F.count("original_name").alias("n"))
    return out.orderBy("date", "original_name", "id")


def report_duplicate_audit(report: DataFrame, after) -> DataFrame:
    """As the metrics audit, with visits and BI conversions in the key."""
    keys = [
        F.col("date"),
        F.col("id"),
        F.col("original_name"),
        F.col("sent"),
        F.col("android_push.sent").alias("android_sent"),
        F.col("ios_push.sent").alias("ios_sent"),
        F.col("GA_visit"),
        F.col("BI_conversion"),
    ]
    rows = report.where(F.col("date") > F.lit(after).cast("date"))
    out = rows.groupBy(*keys).agg(F.count("original_name").alias("n"))
    return out.orderBy("date", "original_name", "id")


def ordered_report(report: DataFrame) -> DataFrame:
    """The stored report in date order; ids order a day, so that a large day can be split."""
    return report.orderBy("date", "id", "original_name")


def dedupe(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal.  Map-side partial
    aggregation collapses repeats before the shuffle."""
    return df.dropDuplicates()


def late_series_arrivals(series: DataFrame) -> DataFrame:
    """Per statistics day: responses, late responses (fetched three or more days
    after), the greatest lag in days and how many campaigns were fetched again."""
    lag = F.datediff(F.to_date("fetched_at"), F.col("date"))
    late_from = F.date_add(F.col("date"), 3).cast("timestamp_ntz")
    per_id = series.groupBy("date", "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("fetched_at") >= late_from, 1).otherwise(0)).alias("n_late"),
        F.max(lag).alias("lag"),
    )
    return per_id.groupBy("date").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum("n_late").cast("bigint").alias("n_late"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count(F.when(F.col("n") > 1, 1)).alias("n_refetched"),
    )


def sessions_quality_daily(sessions: DataFrame) -> DataFrame:
    """Per session day string: rows, exact repeats, and rows whose start time
    (epoch seconds at UTC+9) falls on another day than the string names."""
    local_day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor((F.col("visitStartTime") + 9 * 3600) / 86400).cast("int"))
    off = F.coalesce(local_day != compact_day(F.col("date")), F.lit(True))
    # Nearly all rows differ, so that each task holds all of its rows: their digests take far less room.
    text = F.to_json(F.struct(*sessions.columns), {"ignoreNullFields": "false"})
    rows = sessions.select("date", off.alias("off"), F.unhex(F.sha2(text, 256)).alias("row"))
    per_row = rows.groupBy("date", "off", "row").agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy(F.col("date").alias("date_string")).agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
        F.sum(F.when(F.col("off"), F.col("n")).otherwise(0)).cast("bigint").alias("n_off_day"),
    )


def daily_slice_scan(metrics: DataFrame, sessions: DataFrame, bi: DataFrame, day) -> DataFrame:
    """Row counts of the three inputs one day's report reads: that day's metrics
    and sessions, and the whole BI table."""
    d = F.lit(day).cast("date")
    m = metrics.where(F.col("date") == d).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("metrics").alias("input"), "n_rows")
    s = sessions.where(F.col("date") == compact_key(d)).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("sessions").alias("input"), "n_rows")
    b = bi.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("bi").alias("input"), "n_rows")
    return m.unionByName(s).unionByName(b)


def load_gap_audit(pages: DataFrame, catalog: DataFrame, metrics: DataFrame, report: DataFrame) -> DataFrame:
    """Per day, what the daily load lacks or holds twice; days without gaps have no row.

    `missing_catalog` counts listed one-off campaigns of the day that the catalog lacks,
    `missing_metrics` stored ones without a metric row of the day, `missing_report` report
    keys of the day's metrics without a report row, and `repeated_report` report keys
    with more than one."""
    day, none = one_off_day(F.col("name")).alias("date"), F.lit(0).cast("bigint")
    sent = lambda rows: rows.where("id is not null").select(day, "id").where("date is not null").distinct()
    unlisted = sent(list_entries(pages)).join(catalog.select("id").distinct(), "id", "left_anti")
    unlisted = unlisted.groupBy("date").agg(F.count("*").alias("missing_catalog"))

    # One union and one aggregation per kind of key tell what each table holds of it.
    held = sent(catalog).withColumn("loaded", F.lit(0)).unionByName(metrics.select("date", "id", F.lit(1).alias("loaded")))
    unloaded = held.groupBy("date", "id").agg(F.max("loaded").alias("loaded")).where("loaded = 0")
    unloaded = unloaded.groupBy("date").agg(F.count("*").alias("missing_metrics"))

    rows = metrics.select(*REPORT_KEYS, F.lit(0).alias("reports")).unionByName(report.select(*REPORT_KEYS, F.lit(1).alias("reports")))
    reports = rows.groupBy(*REPORT_KEYS).agg(F.sum("reports").alias("reports")).where("date is not null")
    reports = reports.groupBy("date").agg(F.count_if(F.col("reports") == 0).alias("missing_report"), F.count_if(F.col("reports") > 1).alias("repeated_report"))

    counts = ("missing_catalog", "missing_metrics", "missing_report", "repeated_report")
    gaps = unlisted.unionByName(unloaded, allowMissingColumns=True).unionByName(reports, allowMissingColumns=True)
    gaps = gaps.groupBy("date").agg(*[F.coalesce(F.sum(c), none).alias(c) for c in counts])
    return gaps.where(F.greatest(*counts) > 0)


# Reference SQL (DuckDB) of the metrics duplicate audit after day `{after}`.
METRICS_DUPLICATE_AUDIT_SQL = """
SELECT date, id, original_name, sent, android_push.sent AS android_sent, ios_push.sent AS ios_sent,
  count(original_name) AS n
FROM metric_history WHERE date > DATE '{after}'
GROUP BY ALL ORDER BY date, original_name, id
"""

# Reference SQL (DuckDB) of the report duplicate audit after day `{after}`.
REPORT_DUPLICATE_AUDIT_SQL = """
SELECT date, id, original_name, sent, android_push.sent AS android_sent, ios_push.sent AS ios_sent,
  GA_visit, BI_conversion, count(original_name) AS n
FROM report_history WHERE date > DATE '{after}'
GROUP BY ALL ORDER BY date, original_name, id
"""

# Reference SQL (DuckDB) of the stored report in date order.
ORDERED_REPORT_SQL = "SELECT * FROM report_history ORDER BY date"

# Reference SQL (DuckDB) of the stored metrics without repeated rows.
METRICS_DEDUPE_SQL = "SELECT DISTINCT * FROM metric_history"

# Reference SQL (DuckDB) of late and repeated statistics responses per day.
LATE_SERIES_ARRIVALS_SQL = """
WITH per_id AS (
  SELECT date, id, count(*) AS n,
    count(*) FILTER (WHERE fetched_at >= (date + INTERVAL 3 DAY)) AS n_late,
    max(date_diff('day', date, fetched_at::DATE)) AS lag
  FROM campaign_series GROUP BY date, id)
SELECT date, sum(n)::BIGINT AS n_rows, sum(n_late)::BIGINT AS n_late, max(lag)::INTEGER AS max_lag_days,
  count(*) FILTER (WHERE n > 1) AS n_refetched
FROM per_id GROUP BY date
"""

# Reference SQL (DuckDB) of per-day session row quality.
SESSIONS_QUALITY_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM web_sessions GROUP BY ALL)
SELECT date AS date_string, sum(n)::BIGINT AS n_rows, (sum(n) - count(*))::BIGINT AS n_repeats,
  coalesce(sum(n) FILTER (WHERE make_timestamp((visitStartTime + 32400) * 1000000)::DATE
    IS DISTINCT FROM (CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE END)
    OR NOT regexp_full_match(date, '[0-9]{8}') OR try_strptime(date, '%Y%m%d') IS NULL), 0)::BIGINT AS n_off_day
FROM d GROUP BY date
"""

# Reference SQL (DuckDB) of the row counts one day's report reads.
DAILY_SLICE_SCAN_SQL = """
SELECT 'metrics' AS input, count(*) AS n_rows FROM metric_history WHERE date = DATE '{day}'
UNION ALL SELECT 'sessions', count(*) FROM web_sessions WHERE date = strftime(DATE '{day}', '%Y%m%d')
UNION ALL SELECT 'bi', count(*) FROM bi_conversions
"""

# Gaps of the daily load (DuckDB); the landed pages' entries are those of the catalog's listing SQL.
LOAD_GAP_SQL = LIST_ENTRIES_SQL.format() + """,
listed AS (
  SELECT DISTINCT id, try_strptime('20' || left(name, 6), '%Y%m%d')::DATE AS date FROM entries
  WHERE regexp_matches(name, '(?s)^[0-9]{6}_.+') AND id IS NOT NULL),
stored AS (
  SELECT DISTINCT id, try_strptime('20' || left(name, 6), '%Y%m%d')::DATE AS date FROM campaign_catalog
  WHERE regexp_matches(name, '(?s)^[0-9]{6}_.+') AND id IS NOT NULL),
keys AS (
  SELECT DISTINCT date, id, original_name, utm_campaign_source AS s, utm_campaign_medium AS m, utm_campaign_name AS n FROM metric_history),
reports AS (
  SELECT date, id, original_name, utm_campaign_source AS s, utm_campaign_medium AS m, utm_campaign_name AS n, count(*) AS rows
  FROM report_history GROUP BY ALL),
gaps AS (
  SELECT date, 1 AS a, 0 AS b, 0 AS c, 0 AS d FROM listed WHERE id NOT IN (SELECT id FROM campaign_catalog WHERE id IS NOT NULL)
  UNION ALL SELECT date, 0, 1, 0, 0 FROM stored t WHERE NOT EXISTS (FROM metric_history h WHERE h.id = t.id AND h.date = t.date)
  UNION ALL SELECT date, 0, 0, 1, 0 FROM keys k WHERE NOT EXISTS (FROM reports r WHERE r.date = k.date AND r.id IS NOT DISTINCT FROM k.id
    AND r.original_name IS NOT DISTINCT FROM k.original_name AND r.s = k.s AND r.m = k.m AND r.n = k.n)
  UNION ALL SELECT date, 0, 0, 0, 1 FROM reports WHERE rows > 1)
SELECT date, sum(a)::BIGINT AS missing_catalog, sum(b)::BIGINT AS missing_metrics, sum(c)::BIGINT AS missing_report,
  sum(d)::BIGINT AS repeated_report
FROM gaps WHERE date IS NOT NULL GROUP BY date
"""
