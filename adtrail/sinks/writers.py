"""Writes of the catalog, metrics and report tables.

Tables are Parquet folders partitioned by `date`.  Appends are one batch
write per run.  A day is replaced through a static-partition `INSERT
OVERWRITE`, which also clears the day when the new rows are empty; other days
are never touched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from adtrail.schemas import PUSH_METRICS_SCHEMA


def conform_to_push_layout(metrics: DataFrame) -> DataFrame:
    """Metric rows in the declared 15-column push layout: timestamp date,
    `varation_name` spelling, revenue truncated to an integer."""
    renamed = metrics.withColumnRenamed("variation_name", "varation_name")
    shaped = renamed.withColumn("date", F.col("date").cast("timestamp_ntz")).withColumn(
        "revenue", F.col("revenue").cast("bigint")
    )
    return shaped.to(PUSH_METRICS_SCHEMA)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at `path`, or an empty one with `schema` when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def append(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("date",)) -> None:
    """One batch append; creates the table on first write."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_days(spark: SparkSession, df: DataFrame, path: str, schema: StructType, days: list[dt.date]) -> None:
    """Makes each of `days` in the date-partitioned table at `path` hold exactly
    the rows of `df` for that day, possibly none; other days stay untouched.
    `df` must not read `path`.

    Days with rows are written by one dynamic partition overwrite.  Stored days
    left without rows are cleared by a static-partition `INSERT OVERWRITE`
    each, since a dynamic overwrite never touches a partition it has no rows
    for.  Only sets of days, bounded by `days`, reach the driver."""
    wanted = sorted(set(days))
    rows = df.where(F.col("date").isin(*wanted)).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    present = {r["date"] for r in rows.select("date").distinct().collect()}
    if present:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)
    missing = [d for d in wanted if d not in present]
    if not missing:
        return
    stored = read_or_empty(spark, path, schema).where(F.col("date").isin(*missing))
    empty = sorted({r["date"] for r in stored.select("date").distinct().collect()})
    if not empty:
        return
    table = f"replace_{uuid.uuid4().hex}"
    cols = [f for f in schema.fields if f.name != "date"]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cols)
    spark.sql(f"CREATE TABLE {table} ({ddl}, `date` date) USING parquet PARTITIONED BY (`date`) LOCATION '{path}'")
    try:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in cols)
        for day in empty:
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (`date` = DATE'{day.isoformat()}') "
                f"SELECT * FROM (SELECT {nothing}) WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
