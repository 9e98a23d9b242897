"""Stored tables that outlive a run and are replaced without readers noticing.

A table is a folder of versions, `v=0`, `v=1` and so on.  Readers take the newest finished
one.  Appends and replaced days are written into it; a rewrite of the whole table becomes
the next version, which counts once it is complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtrail.scratch import stored
from adtrail.sinks import writers as W


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest finished version under `root`, if there is one."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("v=")]
    done = [n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{n}/_SUCCESS"))]
    return f"{root}/{max(done, key=lambda n: int(n[2:]))}" if done else None


class StoredTable:
    """The table at `root` with its declared `schema`; `initial` fills it when it is first used."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, partition_by: tuple[str, ...], initial: DataFrame):
        self.spark, self.root, self.schema, self.partition_by = spark, root, schema, partition_by
        if latest_version(spark, root) is None:
            self.replace(initial)

    @property
    def path(self) -> str:
        return latest_version(self.spark, self.root)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.schema.fieldNames())

    def append(self, rows: DataFrame) -> None:
        """One batch append; `rows` may be computed from the table itself."""
        W.append(stored(rows.to(self.schema)), self.path, self.partition_by)

    def replace_days(self, rows: DataFrame, days: list[dt.date]) -> None:
        """Makes `days` hold exactly their rows of `rows`, possibly none; other days are not written."""
        W.replace_days(self.spark, stored(rows), self.path, self.schema, days)

    def replace(self, rows: DataFrame) -> None:
        """Puts `rows` in the place of all that is stored."""
        latest = latest_version(self.spark, self.root)
        following = 0 if latest is None else int(latest.rsplit("=", 1)[1]) + 1
        W.overwrite(rows.to(self.schema), f"{self.root}/v={following}", self.partition_by)
