"""Shared scratch storage of a session, for cutting lineage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder of `spark.checkpoint.dir`, which all machines share.

    A local session without one gets a temporary folder; on a cluster that
    would scatter the files over the executors' disks, so it is an error."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        folder = tempfile.mkdtemp(prefix="adtrail-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(folder))
    return str(folder)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for new tables under the shared folder that no earlier run has used."""
    return os.path.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex}")


def cut(frame: DataFrame) -> DataFrame:
    """The same rows, computed now and kept on shared storage, so that no later
    loss of an executor repeats the work."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """As `cut`, but written as a table, whose size Spark then knows when it
    chooses how to join."""
    path = new_folder(frame.sparkSession, "stored")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
