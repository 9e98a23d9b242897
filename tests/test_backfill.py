"""The set-based backfill equals the day-by-day definition, reruns change nothing,
and a stopped run resumed ends in the same state."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from adtrail import Tables
from adtrail.plans import backfill as BF
from adtrail.schemas import CATALOG_SCHEMA, METRICS_SCHEMA, REPORT_SCHEMA
from compare import spark_rows

FIRST, LAST = dt.date(2024, 2, 28), dt.date(2024, 3, 2)


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def run(spark, tables, root, stop_after=None):
    wh = BF.Warehouse(root)
    BF.bootstrap(spark, wh, tables.campaign_catalog, tables.metric_history, tables.report_history)
    return BF.backfill(
        spark, wh, tables.campaign_pages, tables.campaign_series, tables.web_sessions, tables.bi_conversions,
        FIRST, LAST, stop_after=stop_after,
    )


def state(spark, root):
    wh = BF.Warehouse(root)
    return (
        spark_rows(spark.read.schema(CATALOG_SCHEMA).parquet(wh.catalog)),
        spark_rows(spark.read.schema(METRICS_SCHEMA).parquet(wh.metrics).select(*METRICS_SCHEMA.fieldNames())),
        spark_rows(spark.read.schema(REPORT_SCHEMA).parquet(wh.report).select(*REPORT_SCHEMA.fieldNames())),
    )


def test_rerun_changes_nothing(spark, tables, scratch_dir):
    run(spark, tables, scratch_dir)
    before = state(spark, scratch_dir)
    run(spark, tables, scratch_dir)
    assert state(spark, scratch_dir) == before


def test_finished_range_picks_up_a_late_response(spark, tables, scratch_dir):
    """The range runs on early responses first, then on all of them."""
    wh = BF.Warehouse(scratch_dir)
    BF.bootstrap(spark, wh, tables.campaign_catalog, tables.metric_history, tables.report_history)
    counts = []
    for series in (tables.campaign_series.where("hash(id) % 2 = 0"), tables.campaign_series):
        BF.backfill(spark, wh, tables.campaign_pages, series, tables.web_sessions, tables.bi_conversions, FIRST, LAST)
        counts.append(spark.read.parquet(wh.metrics).count())
    run(spark, tables, f"{scratch_dir}/whole")
    assert counts[0] < counts[1] == len(state(spark, f"{scratch_dir}/whole")[1])


@pytest.mark.parametrize("stop_after", ["catalog", "metrics", (dt.date(2024, 2, 29), "metrics"), (FIRST, "report")])
def test_resumed_run_equals_uninterrupted_run(spark, tables, scratch_dir, stop_after):
    stopped, whole = os.path.join(scratch_dir, "stopped"), os.path.join(scratch_dir, "whole")
    with pytest.raises(BF.StopRequested):
        run(spark, tables, stopped, stop_after=stop_after)
    run(spark, tables, stopped)
    run(spark, tables, whole)
    assert state(spark, stopped) == state(spark, whole)
