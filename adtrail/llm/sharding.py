"""Documents dealt into shards of nearly equal bytes; equal texts stay together.

Karmarkar-Karp differencing: a partial partition holds the sums of its shards.
The two partial partitions with the largest spread are combined again and again,
the largest shard of one with the smallest of the other, until one is left.
Each task differences its own groups to one partial partition; these, one for
each task, are differenced in turn.  Only their sums reach the driver."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.numbering import numbered
from adtrail.scratch import cut


def difference(parts: list[tuple[int, ...]]) -> tuple[list[int], np.ndarray]:
    """Combines partial partitions, given by the sums of their shards.

    Returns the final sums and, for each part, the final shard of each of its shards."""
    shards = len(parts[0])
    heap, joins = [], []
    for i, sums in enumerate(parts):
        order = sorted(range(shards), key=lambda s: -sums[s])
        ordered = [sums[s] for s in order]
        heap.append((ordered[-1] - ordered[0], i, ordered, order))
    heapq.heapify(heap)
    first = {i: order for _, i, _, order in heap}
    while len(heap) > 1:
        _, a, x, _ = heapq.heappop(heap)
        _, b, y, _ = heapq.heappop(heap)
        sums = [p + q for p, q in zip(x, reversed(y))]
        order = sorted(range(shards), key=lambda s: -sums[s])
        joins.append((a, b, order))
        ordered = [sums[s] for s in order]
        heapq.heappush(heap, (ordered[-1] - ordered[0], len(parts) + len(joins) - 1, ordered, order))
    total = heap[0][2]
    # From the last join back: where each place of a joined partition ends up.
    final = {heap[0][1]: list(range(shards))}
    for i in range(len(joins) - 1, -1, -1):
        a, b, order = joins[i]
        to, place = final.pop(len(parts) + i), [0] * shards
        for rank, s in enumerate(order):
            place[s] = to[rank]
        final[a], final[b] = place, place[::-1]
    out = np.empty((len(parts), shards), np.int32)
    for i, order in first.items():
        out[i, order] = final[i]
    return total, out


def _differenced(shards: int):
    """Deals a task's groups into shards; every row also has the task's sums."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = pd.concat(list(batches) or [pd.DataFrame()])
        if len(groups):
            sums, to = difference([(int(b), *[0] * (shards - 1)) for b in groups["bytes"]])
            yield groups.assign(task=TaskContext.get().partitionId(), local=to[:, 0], sums=[sums] * len(groups))

    return run


def balanced_shards(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's shard, such that shards have nearly the same bytes.

    A document's size is that of its UTF-8 text plus one; documents with equal
    texts, null ones too, go to one shard, which sets the limit to the balance.
    Returns `doc_id`, `size`, `text_crc32` (null for a null text), `shard` and
    `slot`, the gapless place in the shard.  Repeated rows are dealt once each;
    other columns are ignored."""
    spark = docs.sparkSession
    text = F.col(text_column)
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.coalesce(F.sha2(text.cast("binary"), 256), F.lit("")).alias("same"),
    )
    groups = rows.groupBy("same").agg(F.sum("size").alias("bytes"))
    dealt = cut(groups.mapInPandas(_differenced(shards), "same string, bytes long, task int, local int, sums array<long>"))
    tasks = dealt.groupBy("task").agg(F.first("sums").alias("sums")).orderBy("task").collect()
    to = difference([tuple(r["sums"]) for r in tasks])[1] if tasks else []
    table = [(r["task"], s, int(to[i][s])) for i, r in enumerate(tasks) for s in range(shards)]
    final = spark.createDataFrame(table, "task int, local int, shard int")
    chosen = dealt.join(final, ["task", "local"]).select("same", "shard")
    return numbered(rows.join(chosen, "same").drop("same"), "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    dealt = balanced_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
