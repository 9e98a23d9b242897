"""Gapless numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.scratch import cut


def numbered(rows: DataFrame, key: str, name: str) -> DataFrame:
    """`rows` with the column `name`: 0, 1, 2, … within each value of `key` (an
    integer column).  No group is brought together: each task counts its own rows,
    and only the tasks' counts are summed up.  The rows are kept on shared storage
    in between, so that a repeated task gives the same numbers."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            local = batch.groupby(key).cumcount() + batch[key].map(seen).fillna(0).astype("int64")
            for value, n in batch[key].value_counts().items():
                seen[value] = seen.get(value, 0) + n
            yield batch.assign(task_=task, local_=local)

    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, task_ int, local_ long"
    local = cut(rows.mapInPandas(count, schema))
    counts = local.groupBy(key, "task_").agg(F.count("*").alias("n_"))
    before = F.sum("n_").over(Window.partitionBy(key).orderBy("task_")) - F.col("n_")
    offsets = counts.select(key, "task_", before.alias("before_"))
    return local.join(offsets, [key, "task_"]).withColumn(name, F.col("before_") + F.col("local_")).drop("task_", "local_", "before_")
