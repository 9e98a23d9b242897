"""Jobs that continue a stored table: repeated appends, replaced days and a replaced table."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from adtrail.plans import jobs
from adtrail.schemas import METRICS_SCHEMA
from adtrail.sinks.tables import StoredTable, latest_version
from compare import spark_rows


def files(folder: str) -> dict[str, float]:
    found = [os.path.join(top, name) for top, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
    return {path: os.path.getmtime(path) for path in found}


def test_an_append_adds_its_rows_each_time(spark, sf001, scratch_dir):
    before = spark.read.parquet(f"{sf001}/metric_history.parquet").count()
    first = jobs.metrics_append(spark, sf001, store=scratch_dir).count()
    untouched = files(f"{scratch_dir}/metrics")
    second = jobs.metrics_append(spark, sf001, store=scratch_dir)
    assert first > before and second.count() - first == first - before
    assert untouched.items() <= files(f"{scratch_dir}/metrics").items()
    repaired = jobs.metrics_dedupe_repair(spark, sf001, store=scratch_dir)
    assert latest_version(spark, f"{scratch_dir}/metrics").endswith("v=1")
    fresh = jobs.metrics_append(spark, sf001)
    assert spark_rows(repaired) == spark_rows(fresh.distinct())


def test_only_the_replaced_day_is_written(spark, sf001, scratch_dir):
    once = spark_rows(jobs.report_replace_day(spark, sf001, store=scratch_dir))
    other_days = {p: t for p, t in files(scratch_dir).items() if str(jobs.REPORT_DAY) not in p}
    assert spark_rows(jobs.report_replace_day(spark, sf001, store=scratch_dir)) == once
    assert other_days and other_days.items() <= files(scratch_dir).items()
    assert spark_rows(jobs.report_replace_day(spark, sf001)) == once


def test_an_unfinished_replacement_is_not_read(spark, scratch_dir):
    row = {"date": dt.date(2024, 1, 1), "id": "a"}
    rows = spark.createDataFrame([row], METRICS_SCHEMA)
    table = StoredTable(spark, f"{scratch_dir}/t", METRICS_SCHEMA, ("date",), rows)
    rows.write.parquet(f"{scratch_dir}/t/v=1")
    os.rename(f"{scratch_dir}/t/v=1/_SUCCESS", f"{scratch_dir}/t/v=1/_unfinished")
    assert table.path.endswith("v=0") and table.read().count() == 1
    table.replace_days(rows.where("false"), [dt.date(2024, 1, 1)])
    assert table.read().count() == 0
    table.append(rows.withColumn("id", F.lit("b")))
    assert [r["id"] for r in table.read().collect()] == ["b"]
