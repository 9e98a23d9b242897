"""The daily attribution report, kept current while its three inputs stream in.

Metric rows, sessions and BI loads arrive in any order.  Each micro-batch is reduced to the
aggregates that the report joins, and these are logged under the batch's number; then the
days that it touched are rebuilt from the log.  Sums and greatest values do not depend on
order or grouping, so neither does the report.  A batch that is run again after a failure
replaces its own part of the log and counts nothing twice.  The log is in order of days, so
that a few days are found by the statistics of its files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtrail.functions.times import compact_day
from adtrail.operators import attribution as A
from adtrail.schemas import REPORT_SCHEMA
from adtrail.sinks import writers as W
from adtrail.streaming.pipelines import run_available

INPUTS = ("metrics", "sessions", "bi")


def _aggregates(batch: DataFrame) -> dict[str, DataFrame]:
    """The part of each input in a batch, aggregated, with its `day`."""
    rows = {name: batch.where(F.col(name).isNotNull()).select(f"{name}.*") for name in INPUTS}
    sessions = rows["sessions"].withColumn("day", compact_day(F.col("date"))).where("day is not null")
    return {
        "metrics": A.representative_values(rows["metrics"]).withColumn("day", F.col("date")),
        "sessions": A.session_aggregate(sessions).withColumn("day", F.col("s_date")),
        "bi": A.bi_aggregate(rows["bi"]).withColumn("day", F.col("b_date")),
    }


def _logged(spark: SparkSession, target: str, name: str, schema: StructType, days: list) -> DataFrame:
    rows = W.read_or_empty(spark, f"{target}/log/{name}", schema)
    return A.merged(rows.where(F.col("day").isin(*days)).select(*[c for c in schema.fieldNames() if c != "day"]))


def report_stream(metrics: DataFrame, sessions: DataFrame, bi: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Brings the report at `target/report` up to date with three streams and returns it.

    Everything that is available now is processed; a later call with the same `target` and
    `checkpoint` goes on from there.  The result is the batch report of all days that have
    metrics, over all rows that have arrived."""
    spark = metrics.sparkSession
    parts = [rows.select(F.struct("*").alias(name)) for name, rows in zip(INPUTS, (metrics, sessions, bi))]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def publish(batch: DataFrame, batch_id: int) -> None:
        fresh = _aggregates(batch.persist())
        for name, rows in fresh.items():
            W.overwrite(rows.repartitionByRange("day"), f"{target}/log/{name}/batch={batch_id}")
        batch.unpersist()
        own = [W.read_or_empty(spark, f"{target}/log/{name}/batch={batch_id}", rows.schema).select("day") for name, rows in fresh.items()]
        days = sorted(r["day"] for r in reduce(DataFrame.union, own).where("day is not null").distinct().collect())
        if days:
            logged = [_logged(spark, target, name, rows.schema, days) for name, rows in fresh.items()]
            stage = f"{target}/staging/batch={batch_id}"
            W.overwrite(A.joined_report(*logged).hint("rebalance", "date"), stage, ("date",))
            W.replace_days(spark, W.read_or_empty(spark, stage, REPORT_SCHEMA), f"{target}/report", REPORT_SCHEMA, days)

    run_available(together.writeStream.foreachBatch(publish), checkpoint)
    return W.read_or_empty(spark, f"{target}/report", REPORT_SCHEMA).select(*REPORT_SCHEMA.fieldNames())
