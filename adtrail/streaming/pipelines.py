"""Continuous versions of the daily jobs, as Structured Streaming queries.

Each pipeline reads landed rows as a stream and keeps a result table current:

* session and BI totals are streaming aggregations without a watermark, so a
  late row still updates its group; the state lives in the checkpoint and each
  micro-batch writes the (small, per-group) complete result as a new version;
* statistics responses are appended to a response log, and the metric rows of
  every campaign-day touched by a micro-batch are rebuilt from the latest
  response of that day and replace the stored rows of that day;
* list responses are logged and merged into the catalog, each micro-batch writing a
  new catalog version in which the campaigns it touched are decided anew.

Micro-batches are replayed after a failure with the same input, and every
write above is a deterministic function of that input and of state written by
earlier batches, so a restart from the checkpoint yields the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.tags import ONE_OFF_PATTERN
from adtrail.functions.times import compact_day, iso_wall_time
from adtrail.operators import catalog as K
from adtrail.operators import metrics as M
from adtrail.operators.attribution import session_kpi_columns
from adtrail.schemas import CATALOG_SCHEMA, METRICS_SCHEMA
from adtrail.sinks import writers as W
from adtrail.sinks.tables import latest_version
from adtrail.sources.landed import latest_series
from adtrail.sources.pages import list_entries

SERIES_LOG_SCHEMA = "id string, date date, fetched_at timestamp_ntz, payload string"


def run_available(query_writer, checkpoint: str) -> None:
    """Processes everything available now, then stops; progress stays in `checkpoint`."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _publish_version(target: str):
    """Micro-batch sink writing each complete result as a new version `target/v=<batch>`;
    a replayed batch rewrites only its own version."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        W.overwrite(batch, f"{target}/v={batch_id}")

    return publish


def _read_latest(spark: SparkSession, target: str) -> DataFrame:
    latest = latest_version(spark, target)
    if latest is None:
        raise FileNotFoundError(f"no completed version under {target}")
    return spark.read.parquet(latest)


def session_kpis_stream(sessions: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keeps per-day session KPIs per traffic-source triple at `target`."""
    src = F.col("trafficSource")
    totals = sessions.groupBy(
        compact_day(F.col("date")).alias("date"),
        src["source"].alias("source"),
        src["medium"].alias("medium"),
        src["campaign"].alias("campaign"),
    ).agg(*session_kpi_columns())

    run_available(totals.writeStream.outputMode("complete").foreachBatch(_publish_version(target)), checkpoint)
    return _read_latest(sessions.sparkSession, target)


def bi_daily_totals_stream(bi: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keeps daily conversion totals per channel and tag at `target`."""
    totals = bi.groupBy("date", "chnl_no", "chnl_detail_no_num").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("conversion"), F.lit(0)).cast("bigint").alias("conversion"),
        F.sum("conversion_revenue").cast("bigint").alias("conversion_revenue"),
    )

    run_available(totals.writeStream.outputMode("complete").foreachBatch(_publish_version(target)), checkpoint)
    return _read_latest(bi.sparkSession, target)


def series_metrics_stream(series: DataFrame, catalog: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keeps the metrics of every landed campaign-day at `target/metrics`, a later
    response of a campaign-day replacing the rows of an earlier one."""
    log_path, metrics_path = f"{target}/responses", f"{target}/metrics"
    spark = series.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        W.append(batch.select("id", "date", "fetched_at", "payload"), log_path, ("date",))
        touched = batch.select("id", "date").distinct()
        days = sorted({r["date"] for r in touched.select("date").distinct().collect()})
        if not days:
            return
        log = spark.read.schema(SERIES_LOG_SCHEMA).parquet(log_path).where(F.col("date").isin(*days))
        chosen = latest_series(log.join(touched, ["id", "date"], "left_semi"))
        named = catalog.where(F.col("name").rlike(ONE_OFF_PATTERN)).select("id", "name").distinct()
        named = chosen.join(named, "id").where(F.col("name").startswith(F.date_format("date", "yyMMdd")))
        rows = M.flatten(named)
        stage = f"{target}/_staging/{batch_id}"
        store = W.read_or_empty(spark, metrics_path, METRICS_SCHEMA).where(F.col("date").isin(*days))
        kept = store.join(touched, ["date", "id"], "left_anti")
        W.overwrite(kept.unionByName(rows), stage, ("date",))
        W.replace_days(spark, spark.read.schema(METRICS_SCHEMA).parquet(stage), metrics_path, METRICS_SCHEMA, days)

    run_available(series.writeStream.foreachBatch(publish), checkpoint)
    return W.read_or_empty(spark, metrics_path, METRICS_SCHEMA).select(*METRICS_SCHEMA.fieldNames())


def catalog_upsert_stream(pages: DataFrame, catalog: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keeps the catalog current from streamed list pages: new campaigns inserted, edited ones updated.

    A fetch ends with its first empty page, which may arrive in another micro-batch than the
    pages around it, before or after them.  All pages are therefore logged, and the campaigns
    of the fetches that a batch belongs to are decided anew from the log.  Versions live
    under `target/v=<batch>`."""
    spark, log = pages.sparkSession, f"{target}/pages"

    def publish(batch: DataFrame, batch_id: int) -> None:
        W.overwrite(batch, f"{log}/batch={batch_id}")
        seen = spark.read.schema(batch.schema).parquet(log).select(*batch.columns)
        of_fetches = seen.join(batch.select("fetch_id").distinct(), "fetch_id", "left_semi")
        touched = of_fetches.select(F.explode("campaigns.id").alias("touched")).distinct()
        own = F.col("id").eqNullSafe(F.col("touched"))
        previous = latest_version(spark, target)
        current = catalog if previous is None else spark.read.schema(CATALOG_SCHEMA).parquet(previous)
        wall_time = iso_wall_time(F.col("last_edited"))
        listed = list_entries(seen).join(touched, own, "left_semi").withColumn("last_edited", wall_time).where("last_edited is not null")
        decided = K.catalog_upsert(catalog if previous is None else catalog.join(touched, own, "left_semi"), listed)
        kept = current.where("false") if previous is None else current.join(touched, own, "left_anti")
        W.overwrite(kept.select(*decided.columns).unionByName(decided), f"{target}/v={batch_id}")

    run_available(pages.writeStream.foreachBatch(publish), checkpoint)
    latest = latest_version(spark, target)
    if latest is None:
        return K.catalog_upsert(catalog, spark.createDataFrame([], CATALOG_SCHEMA))
    return spark.read.schema(CATALOG_SCHEMA).parquet(latest).select(*CATALOG_SCHEMA.fieldNames())
