"""Day-partitioned load of web sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.times import compact_day


def load_sessions(sessions: DataFrame, path: str, quarantine: str) -> None:
    """Writes sessions with a valid `yyyyMMdd` day string partitioned by `day`,
    replacing only the days being loaded; other rows go to `quarantine`."""
    rows = sessions.withColumn("day", compact_day(F.col("date")))
    valid = rows.where(F.col("day").isNotNull()).hint("rebalance", "day")  # few files a day, yet no task with a whole busy day
    valid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    rows.where(F.col("day").isNull()).drop("day").write.mode("append").parquet(quarantine)


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select("day", "fullVisitorId", "visitId", "visitStartTime", "date", "trafficSource", "totals")


# Reference SQL (DuckDB) of the loaded sessions: valid day strings only, with the day as a date.
SESSIONS_DAY_LOAD_SQL = """
SELECT try_strptime(date, '%Y%m%d')::DATE AS day, fullVisitorId, visitId, visitStartTime, date, trafficSource, totals
FROM web_sessions WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
"""
