"""Plan checks: the core jobs evaluate no Python, and dated scans carry their day filters."""

from __future__ import annotations

import re

import pytest

from adtrail.operators import attribution
from adtrail.plans import jobs
from adtrail.tables import Tables


def day_report(spark, folder):
    t = Tables(spark, folder)
    return attribution.attribution_report(t.metric_history, t.web_sessions, t.bi_conversions, jobs.REPORT_DAY)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [day_report, jobs.union_channel_rows, jobs.report_date_range])
def test_no_python_evaluation(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", text)


def test_report_scans_are_pruned_and_filtered(spark, sf001):
    text = day_report(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    scans = re.findall(r"\(\d+\) Scan parquet.*?ReadSchema: ([^\n]*)", text, re.S)
    pushed = re.findall(r"PushedFilters: \[([^\n]*)\]", text)
    assert len(scans) == 3 and len(pushed) == 3
    assert all("date" in p for p in pushed)
    session_schema = next(s for s in scans if "trafficSource" in s)
    assert "fullVisitorId" not in session_schema and "visitStartTime" not in session_schema


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from compare import spark_rows

    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((spark_rows(jobs.report_date_range(spark, sf001)), spark_rows(jobs.union_channel_rows(spark, sf001))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


@pytest.mark.parametrize("job, rows, day", [(jobs.attribution_report, day_report, jobs.REPORT_DAY)])
def test_daily_jobs_write_their_day(spark, sf001, job, rows, day):
    from compare import spark_rows

    written = job(spark, sf001)
    assert written.inputFiles() and all(f"/date={day}/" in x for x in written.inputFiles())
    assert spark_rows(written) == spark_rows(rows(spark, sf001))
