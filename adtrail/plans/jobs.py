"""Runnable jobs: each reads the workload tables from a folder and returns a DataFrame.

Every job takes `(spark, folder)` plus keyword parameters with defaults, so a
scheduler can call it directly.  Day parameters default to days inside the
workload's span; ranges default to every stored day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.tags import ab_tags, name_parts, utm_tags
from adtrail.functions.times import compact_day, compact_key, day_end, day_start, list_cutoff
from adtrail.operators import approx as X
from adtrail.operators import attribution as A
from adtrail.operators import audits as U
from adtrail.operators import catalog as K
from adtrail.operators import details as T
from adtrail.operators import journeys as J
from adtrail.operators import metrics as M
from adtrail.operators import totals as O
from adtrail.operators import variations as V
from adtrail.plans import backfill as BF
from adtrail.schemas import CATALOG_SCHEMA, METRIC_COLUMNS, METRICS_SCHEMA, REPORT_SCHEMA
from adtrail.sinks import sessions as S
from adtrail.sinks import writers as W
from adtrail.sinks.tables import StoredTable
from adtrail.sinks.writers import conform_to_push_layout
from adtrail.sources import catalog as SC
from adtrail.sources import pages as SP
from adtrail.sources.api import land_campaign_data, recorded_client
from adtrail.tables import Tables

# Default days: a stored report day, a landed statistics day, and the workload's span.
REPORT_DAY = dt.date(2024, 2, 14)
LOAD_DAY = dt.date(2024, 3, 12)
SPAN_FIRST = dt.date(2024, 1, 1)
SPAN_LAST = dt.date(2024, 3, 31)
# Days of the backfill: every day with landed statistics.
BACKFILL_FIRST = dt.date(2024, 2, 20)
BACKFILL_LAST = SPAN_LAST
# Day after which the duplicate audits look for repeated loads.
AUDIT_AFTER = dt.date(2024, 1, 31)
# Days in which a purchase is credited to a campaign, and days of a campaign's response curve.
LOOKBACK_DAYS = 30
RESPONSE_DAYS = 7
# Month token of the name search: campaigns sent in February 2024.
SEARCH_TOKEN = "2402"


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _written(spark: SparkSession, rows: DataFrame, schema, name: str, partition_by: tuple[str, ...] = ("date",)) -> DataFrame:
    """Appends `rows` to the table `name`, created with `schema` if absent, and reads it back."""
    path = f"{BF.warehouse_root(spark, name)}/{name}"
    W.append(rows.to(schema), path, partition_by)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


# --- metrics flattening ---------------------------------------------------------------------

def push_variation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return M.push_variation_metrics(t.campaign_catalog, t.campaign_series)


def webhook_variation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return M.webhook_variation_metrics(t.campaign_catalog, t.campaign_series)


def email_variation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return M.email_variation_metrics(t.campaign_catalog, t.campaign_series)


def in_app_variation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return M.in_app_variation_metrics(t.campaign_catalog, t.campaign_series)


def multi_channel_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return M.multi_channel_metrics(t.campaign_catalog, t.campaign_series)


def union_channel_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return M.union_channel_rows(t.campaign_catalog, t.campaign_series)


def campaign_metrics(spark: SparkSession, folder: str, day=LOAD_DAY) -> DataFrame:
    """Flattens the day's statistics into the metrics table and returns the day's rows."""
    t = _t(spark, folder)
    return _written(spark, M.campaign_metrics(t.campaign_catalog, t.campaign_series, day), METRICS_SCHEMA, "metrics")


def metrics_rejects(spark: SparkSession, folder: str, day=LOAD_DAY) -> DataFrame:
    t = _t(spark, folder)
    return M.metrics_rejects(t.campaign_catalog, t.campaign_series, day)


def explode_variations(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return V.explode_variations(t.campaign_catalog, t.campaign_series)


def exclude_control_group(spark: SparkSession, folder: str) -> DataFrame:
    return V.exclude_control_group(_t(spark, folder).campaign_series)


def active_variations(spark: SparkSession, folder: str) -> DataFrame:
    return V.active_variations(_t(spark, folder).campaign_series)


def variation_utm_tag(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return V.variation_utm_tags(t.campaign_catalog, t.campaign_series)


def zero_to_null_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return V.zero_to_null_metrics(_t(spark, folder).campaign_series)


def channel_label(spark: SparkSession, folder: str) -> DataFrame:
    return V.channel_label(_t(spark, folder).campaign_series)


def merge_partial_day_push(spark: SparkSession, folder: str) -> DataFrame:
    return V.merge_partial_day_push(_t(spark, folder).campaign_series)


def channel_snapshot(spark: SparkSession, folder: str, day=LOAD_DAY) -> DataFrame:
    t = _t(spark, folder)
    return V.channel_snapshot(t.campaign_catalog, t.campaign_series, day)


def campaign_series_lookup(spark: SparkSession, folder: str, day=LOAD_DAY) -> DataFrame:
    t = _t(spark, folder)
    return V.campaign_series_lookup(t.campaign_catalog, t.campaign_series, day)


def missing_one_off_series(spark: SparkSession, folder: str, first=SPAN_FIRST, last=SPAN_LAST) -> DataFrame:
    t = _t(spark, folder)
    return V.missing_one_off_series(t.campaign_catalog, t.campaign_series, first, last)


def series_payload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses of all landed statistics responses; unusable ones are written to a quarantine table."""
    t = _t(spark, folder)
    rows = V.series_with_status(t.campaign_series)
    W.append(rows.where(~F.col("status").isin("ok", "superseded")), f"{BF.warehouse_root(spark, 'quarantine')}/campaign_series", ())
    return rows.select("id", "date", "fetched_at", "status")


def late_series_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return U.late_series_arrivals(_t(spark, folder).campaign_series)


# --- names and tags -------------------------------------------------------------------------

def _named_pairs(t: Tables) -> DataFrame:
    return t.campaign_catalog.where(F.col("name").isNotNull()).select("id", "name").distinct()


def utm_tags_of_names(spark: SparkSession, folder: str) -> DataFrame:
    src, med, camp, ok = utm_tags(F.col("name"))
    return _named_pairs(_t(spark, folder)).select(
        "id", "name", src.alias("utm_source"), med.alias("utm_medium"), camp.alias("utm_campaign"), ok.alias("well_formed")
    )


def ab_test_tags(spark: SparkSession, folder: str) -> DataFrame:
    _, _, camp, _ = utm_tags(F.col("name"))
    return _named_pairs(_t(spark, folder)).select("id", "name", camp.alias("utm_campaign"), ab_tags(camp).alias("ab_tags"))


def malformed_name_report(spark: SparkSession, folder: str) -> DataFrame:
    n = F.size(name_parts(F.col("name")))
    return _named_pairs(_t(spark, folder)).where(n < 4).select("id", "name", n.cast("int").alias("n_parts"))


def business_day_keys(spark: SparkSession, folder: str) -> DataFrame:
    days = _t(spark, folder).web_sessions.select(F.col("date").alias("date_string")).distinct()
    d = compact_day(F.col("date_string"))
    return days.select(
        "date_string",
        d.alias("day"),
        day_start(d).alias("day_start"),
        day_end(d).alias("day_end"),
        list_cutoff(d).alias("list_cutoff"),
        F.date_format(d, "yyyy-MM-dd").alias("iso_key"),
        compact_key(d).alias("compact_key"),
        F.date_format(d, "yyMMdd").alias("short_key"),
    )


# --- catalog --------------------------------------------------------------------------------

def campaign_list_scan(spark: SparkSession, folder: str) -> DataFrame:
    return SP.list_entries(_t(spark, folder).campaign_pages)


def campaign_list_incremental(spark: SparkSession, folder: str, day=LOAD_DAY) -> DataFrame:
    return SP.incremental_entries(_t(spark, folder).campaign_pages, day)


def campaign_catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return SC.catalog_scan(SC.read_catalog(spark, t.path("campaign_catalog")))


def one_off_campaigns(spark: SparkSession, folder: str, day=LOAD_DAY) -> DataFrame:
    return SC.one_off_campaigns(_t(spark, folder).campaign_catalog, day)


def campaign_name_search(spark: SparkSession, folder: str, token: str = SEARCH_TOKEN) -> DataFrame:
    return SC.name_search(_t(spark, folder).campaign_catalog, token)


def new_campaigns(spark: SparkSession, folder: str, day=LOAD_DAY) -> DataFrame:
    t = _t(spark, folder)
    return K.new_campaigns(t.campaign_pages, t.campaign_catalog, day)


def _appended(
    spark: SparkSession, name: str, before: DataFrame, additions, schema, partition_by: tuple[str, ...] = ("date",), store: str | None = None
) -> DataFrame:
    """The table `name` after the rows `additions(table)` were appended in one batch.

    In the folder `store` the table lasts, starting as `before`, and each call adds its
    rows.  Without `store` only the new rows are written, to a new folder."""
    if store is None:
        return before.to(schema).select(*schema.fieldNames()).unionByName(_written(spark, additions(before), schema, name, partition_by))
    table = StoredTable(spark, f"{store}/{name}", schema, partition_by, before)
    table.append(additions(table.read()))
    return table.read()


def _append_to_catalog(spark: SparkSession, t: Tables, additions, store: str | None) -> DataFrame:
    return _appended(spark, "catalog", t.campaign_catalog, additions, CATALOG_SCHEMA, (), store)


def catalog_sync(spark: SparkSession, folder: str, day=LOAD_DAY, store: str | None = None) -> DataFrame:
    """Appends the campaigns `day`'s incremental listing adds, once per id."""
    t = _t(spark, folder)
    return _append_to_catalog(spark, t, lambda stored: K.new_catalog_rows(SP.incremental_entries(t.campaign_pages, day), stored), store)


def catalog_full_refresh(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Appends every campaign of the full listings that the catalog lacks, once per id."""
    t = _t(spark, folder)
    listed = SP.list_entries(SP.full_fetches(t.campaign_pages))
    return _append_to_catalog(spark, t, lambda stored: K.new_catalog_rows(listed, stored), store)


def campaign_catalog_append(spark: SparkSession, folder: str, day=LOAD_DAY, store: str | None = None) -> DataFrame:
    """Appends `day`'s listing entries that the folder's catalog lacks exactly as fetched, repeats included."""
    t = _t(spark, folder)
    fresh = K.listed_as_catalog_rows(K.new_campaigns(t.campaign_pages, t.campaign_catalog, day))
    return _append_to_catalog(spark, t, lambda _: fresh, store)


def campaign_rename_update(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return K.campaign_rename_update(t.campaign_catalog, t.campaign_pages)


def catalog_rename_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return K.catalog_rename_history(t.campaign_catalog, t.campaign_pages)


def stale_catalog_names(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return K.stale_catalog_names(t.campaign_catalog, t.campaign_pages)


# --- details --------------------------------------------------------------------------------

def campaign_detail_summary(spark: SparkSession, folder: str) -> DataFrame:
    return T.campaign_detail_summary(_t(spark, folder).campaign_details)


def last_sent_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return T.last_sent_timestamp(_t(spark, folder).campaign_details)


def sent_in_business_day(spark: SparkSession, folder: str, day=LOAD_DAY) -> DataFrame:
    return T.sent_in_business_day(_t(spark, folder).campaign_details, day)


def channel_class(spark: SparkSession, folder: str) -> DataFrame:
    return T.channel_class(_t(spark, folder).campaign_details)


def recent_sends_by_channel(spark: SparkSession, folder: str, day=LOAD_DAY) -> DataFrame:
    return T.recent_sends_by_channel(_t(spark, folder).campaign_details, day)


def details_payload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses of all landed details responses; unusable ones are written to a quarantine table."""
    t = _t(spark, folder)
    rows = T.details_with_status(t.campaign_details)
    W.append(rows.where(F.col("status") != "ok"), f"{BF.warehouse_root(spark, 'quarantine')}/campaign_details", ())
    return rows.select("id", "fetched_at", "status")


def details_monotonic_update(spark: SparkSession, folder: str) -> DataFrame:
    return T.details_monotonic_update(_t(spark, folder).campaign_details)


def campaign_details_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return T.campaign_details_lookup(t.campaign_catalog, t.campaign_details)


# --- attribution ----------------------------------------------------------------------------

def attribution_report(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    """Writes the day's attribution to the report table and returns the day's rows."""
    t = _t(spark, folder)
    return _written(spark, A.attribution_report(t.metric_history, t.web_sessions, t.bi_conversions, day), REPORT_SCHEMA, "report")


def attribution_report_unfanned(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    t = _t(spark, folder)
    return A.attribution_report(t.metric_history, t.web_sessions, t.bi_conversions, day, fanned=False)


def report_date_range(spark: SparkSession, folder: str, first=SPAN_FIRST, last=SPAN_LAST) -> DataFrame:
    t = _t(spark, folder)
    return A.report_date_range(t.metric_history, t.web_sessions, t.bi_conversions, first, last)


def session_attribution_join(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    t = _t(spark, folder)
    return A.session_attribution_join(t.metric_history, t.web_sessions, day)


def bi_attribution_join(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    t = _t(spark, folder)
    return A.bi_attribution_join(t.metric_history, t.bi_conversions, day)


def campaign_representative_values(spark: SparkSession, folder: str) -> DataFrame:
    out = A.representative_values(_t(spark, folder).metric_history)
    order = [c for c in METRIC_COLUMNS if c != "variation_name"]
    return out.select(*order, "n_rows")


def session_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return A.session_kpis(_t(spark, folder).web_sessions)


def shared_tag_credit_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.shared_tag_credit_audit(_t(spark, folder).metric_history)


def unattributed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.unattributed_sessions(t.metric_history, t.web_sessions)


def orphan_bi_conversions(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.orphan_bi_conversions(t.metric_history, t.bi_conversions)


def daily_slice_scan(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    t = _t(spark, folder)
    return U.daily_slice_scan(t.metric_history, t.web_sessions, t.bi_conversions, day)


def last_touch_attribution(spark: SparkSession, folder: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    t = _t(spark, folder)
    return J.last_touch_attribution(t.metric_history, t.web_sessions, lookback_days)


def campaign_response_curve(spark: SparkSession, folder: str, days: int = RESPONSE_DAYS) -> DataFrame:
    t = _t(spark, folder)
    return J.campaign_response_curve(t.metric_history, t.web_sessions, days)


# --- audits and totals ----------------------------------------------------------------------

def metrics_duplicate_audit(spark: SparkSession, folder: str, after=AUDIT_AFTER) -> DataFrame:
    return U.metrics_duplicate_audit(_t(spark, folder).metric_history, after)


def report_duplicate_audit(spark: SparkSession, folder: str, after=AUDIT_AFTER) -> DataFrame:
    return U.report_duplicate_audit(_t(spark, folder).report_history, after)


def ordered_report(spark: SparkSession, folder: str) -> DataFrame:
    return U.ordered_report(_t(spark, folder).report_history)


def load_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return U.load_gap_audit(t.campaign_pages, t.campaign_catalog, t.metric_history, t.report_history)


def sessions_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    return U.sessions_quality_daily(_t(spark, folder).web_sessions)


def channel_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return O.channel_daily_totals(_t(spark, folder).metric_history)


def campaign_lifetime_totals(spark: SparkSession, folder: str) -> DataFrame:
    return O.campaign_lifetime_totals(_t(spark, folder).metric_history)


def ab_variation_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return O.ab_variation_comparison(_t(spark, folder).metric_history)


def top_campaigns_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return O.top_campaigns_by_revenue(_t(spark, folder).report_history)


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    return conform_to_push_layout(_t(spark, folder).metric_history)


# --- reference SQL (DuckDB, tables as views under their names) -------------------------------

# Catalog names split into UTM tags.
UTM_TAGS_SQL = """
SELECT id, name,
  CASE WHEN len(string_split(name, '$')) > 3 THEN string_split(name, '$')[-3] ELSE '' END AS utm_source,
  CASE WHEN len(string_split(name, '$')) > 3 THEN string_split(name, '$')[-2] ELSE '' END AS utm_medium,
  CASE WHEN len(string_split(name, '$')) > 3 THEN string_split(name, '$')[-1] ELSE '' END AS utm_campaign,
  len(string_split(name, '$')) > 3 AS well_formed
FROM (SELECT DISTINCT id, name FROM campaign_catalog WHERE name IS NOT NULL)
"""

# A/B tags of each catalog name's UTM campaign.
AB_TEST_TAGS_SQL = """
SELECT id, name, utm_campaign, string_split(utm_campaign, ',') AS ab_tags FROM (
  SELECT id, name,
    CASE WHEN len(string_split(name, '$')) > 3 THEN string_split(name, '$')[-1] ELSE '' END AS utm_campaign
  FROM (SELECT DISTINCT id, name FROM campaign_catalog WHERE name IS NOT NULL))
"""

# Catalog names with fewer than four `$` parts.
MALFORMED_NAME_SQL = """
SELECT id, name, len(string_split(name, '$'))::INTEGER AS n_parts
FROM (SELECT DISTINCT id, name FROM campaign_catalog WHERE name IS NOT NULL)
WHERE len(string_split(name, '$')) < 4
"""

# One-off campaigns of day `{day}`.
ONE_OFF_CAMPAIGNS_SQL = """
SELECT DISTINCT id, name FROM campaign_catalog
WHERE regexp_matches(name, '(?s)^[0-9]{{6}}_.+') AND starts_with(name, strftime(DATE '{day}', '%y%m%d'))
"""

# Catalog rows whose name contains `{token}`.
NAME_SEARCH_SQL = "SELECT * FROM campaign_catalog WHERE contains(name, '{token}')"

# Catalog ids and names as stored.
CATALOG_SCAN_SQL = "SELECT id, name FROM campaign_catalog"

# Business-day bounds and keys of each session day string.
BUSINESS_DAY_KEYS_SQL = """
SELECT date_string, day, day - INTERVAL 1 DAY + INTERVAL 15 HOUR AS day_start,
  day + INTERVAL 15 HOUR AS day_end, day - INTERVAL 2 DAY + INTERVAL 15 HOUR AS list_cutoff,
  strftime(day, '%Y-%m-%d') AS iso_key, strftime(day, '%Y%m%d') AS compact_key, strftime(day, '%y%m%d') AS short_key
FROM (SELECT date_string,
  CASE WHEN regexp_full_match(date_string, '[0-9]{8}') THEN try_strptime(date_string, '%Y%m%d')::DATE END AS day
  FROM (SELECT DISTINCT date AS date_string FROM web_sessions))
"""

# Stored metric rows in the push metrics layout.
CONFORM_TO_SCHEMA_SQL = """
SELECT date::TIMESTAMP AS date, channel, original_name, utm_campaign_source, utm_campaign_medium,
  utm_campaign_name, variation_name AS varation_name, ios_push, android_push, conversions, conversions1,
  conversions2, conversions3, unique_recipients, trunc(revenue)::BIGINT AS revenue
FROM metric_history
"""

# Listed campaigns of the pages before each fetch's first empty page.
CAMPAIGN_LIST_SCAN_SQL = """
WITH stops AS (
  SELECT fetch_id, min(page) AS stop FROM campaign_pages
  WHERE campaigns IS NULL OR len(campaigns) = 0 GROUP BY fetch_id),
kept AS (
  SELECT p.* FROM campaign_pages p LEFT JOIN stops s USING (fetch_id) WHERE s.stop IS NULL OR p.page < s.stop),
e AS (SELECT fetch_id, page, unnest(range(len(campaigns))) AS pos, unnest(campaigns) AS c FROM kept)
SELECT fetch_id, page, pos::INTEGER AS pos, c.id AS id, c.name AS name, c.is_api_campaign AS is_api_campaign,
  c.tags AS tags, c.last_edited AS last_edited
FROM e
"""


# --- approximate statistics -----------------------------------------------------------------

def approx_distinct_visitors_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_distinct_visitors_by_tag(_t(spark, folder).web_sessions)


def approx_revenue_quantiles_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_revenue_quantiles_by_source(_t(spark, folder).web_sessions)


def sampled_session_kpis(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    return X.sampled_session_kpis(_t(spark, folder).web_sessions, fraction)


def approx_top_session_tags(spark: SparkSession, folder: str) -> DataFrame:
    return X.top_session_tags(_t(spark, folder).web_sessions)


# --- stored tables --------------------------------------------------------------------------

def _warehouse(spark: SparkSession, t: Tables, first, last):
    """A warehouse with the folder's catalog and its stored metrics and report of the days to rebuild."""
    wh = BF.Warehouse(BF.warehouse_root(spark, "backfill"))
    within = F.col("date").between(F.lit(first), F.lit(last))
    BF.bootstrap(spark, wh, t.campaign_catalog, t.metric_history.where(within), t.report_history.where(within))
    return wh


def backfill_days(spark: SparkSession, folder: str, first=BACKFILL_FIRST, last=BACKFILL_LAST) -> DataFrame:
    """Backfill of `[first, last]`, starting from the folder's stored tables."""
    t, first, last = _t(spark, folder), A.as_day(first), A.as_day(last)
    wh = _warehouse(spark, t, first, last)
    return BF.backfill(spark, wh, t.campaign_pages, t.campaign_series, t.web_sessions, t.bi_conversions, first, last)


def backfill_restart(spark: SparkSession, folder: str, first=BACKFILL_FIRST, last=BACKFILL_LAST, stop_after="metrics") -> DataFrame:
    """A backfill stopped after `stop_after`, then resumed; ends as one uninterrupted run."""
    t, first, last = _t(spark, folder), A.as_day(first), A.as_day(last)
    wh = _warehouse(spark, t, first, last)
    args = (spark, wh, t.campaign_pages, t.campaign_series, t.web_sessions, t.bi_conversions, first, last)
    try:
        BF.backfill(*args, stop_after=stop_after)
    except BF.StopRequested:
        pass
    return BF.backfill(*args)


def metrics_append(spark: SparkSession, folder: str, day=LOAD_DAY, store: str | None = None) -> DataFrame:
    """Appends the day's flattened metrics to the stored metrics; a second run with the same `store` adds them again."""
    t = _t(spark, folder)
    fresh = M.campaign_metrics(t.campaign_catalog, t.campaign_series, day)
    return _appended(spark, "metrics", t.metric_history, lambda _: fresh, METRICS_SCHEMA, store=store)


def report_append(spark: SparkSession, folder: str, day=REPORT_DAY, store: str | None = None) -> DataFrame:
    """Appends the day's attribution report to the stored report; a second run with the same `store` adds it again."""
    t = _t(spark, folder)
    fresh = A.attribution_report(t.metric_history, t.web_sessions, t.bi_conversions, day)
    return _appended(spark, "report", t.report_history, lambda _: fresh, REPORT_SCHEMA, store=store)


def report_replace_day(spark: SparkSession, folder: str, day=REPORT_DAY, store: str | None = None) -> DataFrame:
    """Replaces one day of the stored report with a freshly built report, possibly an empty one.

    In the folder `store` the whole report lasts; without it, a new table holds that day
    alone and the folder's other days are read where they are."""
    t, d = _t(spark, folder), A.as_day(day)
    of_day = F.col("date").eqNullSafe(F.lit(d))
    initial = t.report_history if store else t.report_history.where(of_day)
    table = StoredTable(spark, f"{store or BF.warehouse_root(spark, 'report')}/report", REPORT_SCHEMA, ("date",), initial)
    table.replace_days(A.attribution_report(t.metric_history, t.web_sessions, t.bi_conversions, d), [d])
    return table.read() if store else table.read().unionByName(t.report_history.where(~of_day).to(REPORT_SCHEMA))


def metrics_dedupe_repair(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Replaces the stored metrics by their distinct rows."""
    t = _t(spark, folder)
    root = f"{store or BF.warehouse_root(spark, 'dedupe')}/metrics"
    table = StoredTable(spark, root, METRICS_SCHEMA, ("date",), t.metric_history if store else U.dedupe(t.metric_history))
    if store:
        table.replace(U.dedupe(table.read()))
    return table.read()


def sessions_day_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads sessions into a day-partitioned table, quarantining invalid day strings."""
    t = _t(spark, folder)
    root = BF.warehouse_root(spark, "sessions")
    S.load_sessions(t.web_sessions, f"{root}/web_sessions", f"{root}/quarantine")
    return S.read_loaded(spark, f"{root}/web_sessions")


def api_response_landing(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Loads the campaign data of every recorded client run into raw tables under `target`,
    by default a new folder, and returns what became of each request."""
    t = _t(spark, folder)
    runs = t.api_recordings.select("run_id", "day").distinct()
    return land_campaign_data(runs, t.campaign_catalog, recorded_client(t.api_recordings), target or BF.warehouse_root(spark, "landing"))


def channel_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    return O.channel_funnel_daily(_t(spark, folder).metric_history)
