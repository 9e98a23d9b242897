"""The streamed report equals the batch report, however its inputs arrive."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adtrail import Tables
from adtrail.operators.attribution import report_date_range
from adtrail.streaming import report
from adtrail.streaming.report import report_stream
from compare import spark_rows

INPUTS = ("metric_history", "web_sessions", "bi_conversions")
FIRST, LAST = "2024-02-10", "2024-02-13"


@pytest.fixture(scope="module")
def few_days(spark):
    """The three inputs of four days."""
    t = Tables(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")
    compact = F.col("date").between(FIRST.replace("-", ""), LAST.replace("-", ""))
    return {name: t.read(name).where(compact if name == "web_sessions" else F.col("date").between(FIRST, LAST)) for name in INPUTS}


def arrive(rows, folder, share):
    """Lands the rows whose hash falls into `share` as one more file."""
    part = F.pmod(F.xxhash64(F.to_json(F.struct("*"))), F.lit(3))
    rows.where(part.isin(share)).coalesce(1).write.mode("append").parquet(folder)


def test_any_order_and_a_restart_give_the_batch_report(spark, few_days, scratch_dir, monkeypatch):
    streams = [spark.readStream.schema(few_days[n].schema).option("maxFilesPerTrigger", 1) for n in INPUTS]
    run = lambda: report_stream(*[s.parquet(f"{scratch_dir}/{n}") for s, n in zip(streams, INPUTS)], f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    arrive(few_days["web_sessions"], f"{scratch_dir}/web_sessions", [0, 1])
    arrive(few_days["bi_conversions"], f"{scratch_dir}/bi_conversions", [0])
    few_days["metric_history"].where("false").write.parquet(f"{scratch_dir}/metric_history")
    assert run().count() == 0
    for share in ([2], [0, 1]):
        arrive(few_days["metric_history"], f"{scratch_dir}/metric_history", share)
    arrive(few_days["bi_conversions"], f"{scratch_dir}/bi_conversions", [1, 2])
    arrive(few_days["web_sessions"], f"{scratch_dir}/web_sessions", [2])

    def fail(*_):
        raise RuntimeError("stopped after the log was written")

    with monkeypatch.context() as broken:
        broken.setattr(report.W, "replace_days", fail)
        with pytest.raises(Exception, match="stopped after the log"):
            run()
    assert spark_rows(run()) == spark_rows(report_date_range(*few_days.values(), FIRST, LAST))
    assert spark_rows(run()) == spark_rows(report_date_range(*few_days.values(), FIRST, LAST))
