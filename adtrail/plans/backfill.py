"""Multi-day backfill of the catalog, the metrics store and the attribution report.

For days D1..D2 the catalog is synced from all their incremental listings first.  Then each
day's one-off campaigns are reloaded from the whole catalog, whichever day listed them, and
the day's report is rebuilt.  Day D only ever touches metric rows dated D and the report of
D, so that the whole range runs as one set of DataFrame jobs:

1. catalog: every id that some day of the range lists and the catalog lacks is appended once,
   as its first day lists it;
2. metrics: each day's one-off campaigns are flattened; stored rows of every reloaded
   `(date, id)` are replaced;
3. report: each day of the range is rebuilt from the store and replaces the stored day, a
   day without rows included.

Every step is idempotent (an anti join on ids, a replacement keyed by `(date, id)`, a day
replacement).  A progress table records each finished day and step of a run, so a stopped
run goes on where it ended and leaves the same tables as an uninterrupted one.  After a
finished run, a call for the same days loads them again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType

from adtrail.functions.tags import one_off_day
from adtrail.functions.times import iso_wall_time, list_cutoff
from adtrail.operators import attribution as A
from adtrail.operators import metrics as M
from adtrail.schemas import CATALOG_SCHEMA, METRICS_SCHEMA, REPORT_SCHEMA
from adtrail.scratch import new_folder
from adtrail.sinks import writers as W
from adtrail.sources.landed import latest_series
from adtrail.sources.pages import list_entries

STEPS = ("catalog", "metrics", "report")
PROGRESS_SCHEMA = StructType(
    [
        StructField("run", StringType()),
        StructField("day", DateType()),
        StructField("first", DateType()),
        StructField("last", DateType()),
        StructField("step", StringType()),
        StructField("done_at", TimestampNTZType()),
    ]
)


class StopRequested(RuntimeError):
    """Raised to end a run after a given step, as an interrupted run would."""


class Warehouse:
    """Locations of the stored tables under one root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def catalog(self) -> str:
        return self.path("campaign_catalog")

    @property
    def metrics(self) -> str:
        return self.path("metrics")

    @property
    def report(self) -> str:
        return self.path("report")

    @property
    def progress(self) -> str:
        return self.path("backfill_progress")

    def staging(self) -> str:
        return self.path(f"_staging/{uuid.uuid4().hex}")


def bootstrap(spark: SparkSession, wh: Warehouse, catalog: DataFrame, metrics: DataFrame, report: DataFrame | None = None) -> None:
    """Creates the stored tables from initial contents where they do not exist yet."""
    if not _exists(spark, wh.catalog):
        W.overwrite(catalog.to(CATALOG_SCHEMA), wh.catalog)
    if not _exists(spark, wh.metrics):
        W.overwrite(metrics.to(METRICS_SCHEMA), wh.metrics, ("date",))
    if report is not None and not _exists(spark, wh.report):
        W.overwrite(report.to(REPORT_SCHEMA), wh.report, ("date",))


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at `path` to the end."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def range_listing(pages: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Entries of the incremental listings fetched on each day of the range,
    edited after that day's cutoff, with the fetch day as `day`."""
    fetches = pages.where(
        F.col("edited_after").isNotNull() & F.to_date("fetched_at").between(F.lit(first), F.lit(last))
    )
    fetch_day = fetches.select("fetch_id", F.to_date("fetched_at").alias("day")).distinct()
    entries = list_entries(fetches).join(fetch_day, "fetch_id")
    return entries.where(iso_wall_time(F.col("last_edited")) > list_cutoff(F.col("day")))


def catalog_additions(pages: DataFrame, catalog: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Catalog rows the range adds, one per id: of the first day that lists it, the entry
    with the latest last_edited, ties to the greatest name."""
    entries = range_listing(pages, first, last).join(catalog.select("id"), "id", "left_anti")
    entry = F.struct(iso_wall_time(F.col("last_edited")).alias("last_edited"), "name", "tags", "is_api_campaign")
    daily = entries.groupBy("id", "day").agg(F.max(entry).alias("w"))
    best = daily.groupBy("id").agg(F.min_by("w", "day").alias("w"))
    return best.select("id", "w.name", "w.tags", "w.last_edited", "w.is_api_campaign")


def reloaded_metrics(catalog: DataFrame, series: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Metric rows of the catalog's one-off campaigns sent on each day."""
    named = catalog.select("id", "name", one_off_day(F.col("name")).alias("date")).distinct()
    within = F.col("date").between(F.lit(first), F.lit(last))
    return M.flatten(named.where(within).join(latest_series(series.where(within)), ["id", "date"]))


def _open_run(spark: SparkSession, wh: Warehouse, days: list[dt.date]) -> tuple[str, set[tuple[dt.date, str]]]:
    """The range's last run and its finished days and steps; a new run if that one is finished."""
    log = W.read_or_empty(spark, wh.progress, PROGRESS_SCHEMA)
    own = log.where((F.col("first") == F.lit(days[0])) & (F.col("last") == F.lit(days[-1])))
    latest = own.groupBy("run").agg(F.max("done_at").alias("at")).orderBy(F.desc("at")).first()
    if latest:
        done = {(r["day"], r["step"]) for r in own.where(F.col("run") == latest["run"]).select("day", "step").collect()}
        if len(done) < len(days) * len(STEPS):
            return latest["run"], done
    return uuid.uuid4().hex, set()


def _record(spark: SparkSession, wh: Warehouse, run: str, span: tuple[dt.date, dt.date], days: list[dt.date], step: str) -> None:
    rows = spark.createDataFrame([(run, day, *span, step) for day in days], "run string, day date, first date, last date, step string")
    W.append(rows.withColumn("done_at", F.localtimestamp()).coalesce(1), wh.progress, ())


def _replace_metric_rows(spark: SparkSession, wh: Warehouse, reloaded_path: str, days: list[dt.date]) -> None:
    store = W.read_or_empty(spark, wh.metrics, METRICS_SCHEMA)
    reloaded = spark.read.schema(METRICS_SCHEMA).parquet(reloaded_path)
    lo, hi = F.lit(days[0]), F.lit(days[-1])
    kept = store.where(F.col("date").between(lo, hi)).join(reloaded.select("date", "id").distinct(), ["date", "id"], "left_anti")
    stage = wh.staging()
    W.overwrite(kept.unionByName(reloaded), stage, ("date",))
    W.replace_days(spark, spark.read.schema(METRICS_SCHEMA).parquet(stage), wh.metrics, METRICS_SCHEMA, days)


def _sync_catalog(spark: SparkSession, wh: Warehouse, pages: DataFrame, days: list[dt.date]) -> None:
    catalog = spark.read.schema(CATALOG_SCHEMA).parquet(wh.catalog)
    stage = wh.staging()
    W.overwrite(catalog_additions(pages, catalog, days[0], days[-1]).to(CATALOG_SCHEMA), stage)
    W.append(spark.read.schema(CATALOG_SCHEMA).parquet(stage), wh.catalog, ())


def _reload_metrics(spark: SparkSession, wh: Warehouse, series: DataFrame, days: list[dt.date]) -> None:
    catalog = spark.read.schema(CATALOG_SCHEMA).parquet(wh.catalog)
    stage = wh.staging()
    W.overwrite(reloaded_metrics(catalog, series, days[0], days[-1]), stage, ("date",))
    _replace_metric_rows(spark, wh, stage, days)


def _rebuild_report(spark: SparkSession, wh: Warehouse, sessions: DataFrame, bi: DataFrame, days: list[dt.date]) -> None:
    store = spark.read.schema(METRICS_SCHEMA).parquet(wh.metrics)
    stage = wh.staging()
    W.overwrite(A.report_date_range(store, sessions, bi, days[0], days[-1]), stage, ("date",))
    W.replace_days(spark, spark.read.schema(REPORT_SCHEMA).parquet(stage), wh.report, REPORT_SCHEMA, days)


def backfill(
    spark: SparkSession,
    wh: Warehouse,
    pages: DataFrame,
    series: DataFrame,
    sessions: DataFrame,
    bi: DataFrame,
    first: dt.date,
    last: dt.date,
    stop_after: str | tuple[dt.date, str] | None = None,
) -> DataFrame:
    """Runs (or resumes) the backfill of `[first, last]` against the warehouse and
    returns the rebuilt report days.  `stop_after` ends the run after that step,
    or after a day's step with all that comes before it; the catalog is synced for the
    whole range at once."""
    days, span = days_between(first, last), (first, last)
    run, done = _open_run(spark, wh, days)
    until, final = stop_after if isinstance(stop_after, tuple) else (last, stop_after)
    work = {
        "catalog": lambda _: _sync_catalog(spark, wh, pages, days),
        "metrics": lambda open_days: _reload_metrics(spark, wh, series, open_days),
        "report": lambda open_days: _rebuild_report(spark, wh, sessions, bi, open_days),
    }
    for step in STEPS:
        open_days = [d for d in days if (d <= until or step == "catalog") and (d, step) not in done]
        if open_days:
            work[step](open_days)
            _record(spark, wh, run, span, open_days, step)
        if step == final:
            raise StopRequested(step)

    report = spark.read.schema(REPORT_SCHEMA).parquet(wh.report).select(*REPORT_SCHEMA.fieldNames())
    return report.where(F.col("date").between(F.lit(first), F.lit(last)))


def warehouse_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for stored tables on the storage that all machines share."""
    return new_folder(spark, name)
