"""Exact search for the vectors with the greatest inner product.

Candidates are stored in blocks, dimension by dimension.  For a block of queries
the products are summed up one group of dimensions after the other.  What the
remaining dimensions can still add is bounded by the remaining lengths of both
vectors (Cauchy-Schwarz); candidates that cannot reach the k-th best sum any more
are dropped, and only the columns of the others are read on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CANDIDATES, QUERIES = 4096, 256  # vectors in a block
DIMENSIONS = 16  # summed up between two looks at the bounds


def _search(k: int):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, asked = np.array(row.ids), np.array(row.asked)
                columns = np.frombuffer(row.vectors, np.int64).reshape(len(ids), -1).T.copy()
                queries = np.frombuffer(row.queries, np.int64).reshape(len(asked), -1)
                if queries.shape[1] != columns.shape[0]:
                    continue
                cuts = range(0, columns.shape[0], DIMENSIONS)
                squares = np.cumsum((columns.astype(float) ** 2)[::-1], axis=0)[::-1]
                rest = np.sqrt(np.concatenate([squares, np.zeros((1, len(ids)))]))
                out = []
                for own, query in zip(asked.tolist(), queries):
                    live = np.flatnonzero(ids != own)
                    score = np.zeros(len(live), np.int64)
                    tail = np.sqrt(np.append(np.cumsum((query.astype(float) ** 2)[::-1])[::-1], 0.0))
                    for at in cuts:
                        end = min(at + DIMENSIONS, len(query))
                        score = score + query[at:end] @ columns[at:end, live]
                        if len(live) > k and end < len(query):
                            reach = rest[end, live] * tail[end] * (1 + 1e-9) + 1
                            floor = np.partition(score - reach, len(live) - k)[len(live) - k]
                            kept = score + reach >= floor
                            live, score = live[kept], score[kept]
                    top = np.lexsort((ids[live], -score))[:k]
                    out.append(pd.DataFrame({"query_id": own, "vec_id": ids[live[top]], "score": score[top]}))
                yield pd.concat(out)

    return run


def _packed(rows: DataFrame, blocks: int, ids: str, cells: str) -> DataFrame:
    """`rows` (vec_id, v) in numbered blocks, dealt out by a hash of the id."""

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(group["v"]).astype(np.int64)
        return pd.DataFrame({"block": [key[0]], ids: [group["vec_id"].tolist()], cells: [values.tobytes()]})

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    dealt = rows.groupBy(block.alias("block"), F.size("v").alias("width"))
    return dealt.applyInPandas(pack, f"block long, {ids} array<long>, {cells} binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` vectors with the greatest inner product for each query, itself left out.

    Both take `vec_id` and an integer array `v`.  Returns `query_id`, `rank` from
    1, `vec_id` and `score`; ties go to the smaller id, and a query has fewer rows
    if there are fewer vectors of its length.  Null arrays and arrays with nulls
    take no part.  Every block of queries meets every block of vectors, in rows
    of bounded size."""
    sound = F.coalesce(F.forall("v", lambda x: x.isNotNull()), F.lit(False)) & (F.size("v") > 0)
    both = [x.select("vec_id", F.col("v").cast("array<long>").alias("v")).where(sound & F.col("vec_id").isNotNull()) for x in (vectors, queries)]
    number = [max(1, -(-x.count() // size)) for x, size in zip(both, (CANDIDATES, QUERIES))]
    blocks = _packed(both[0], number[0], "ids", "vectors")
    asked = _packed(both[1], number[1], "asked", "queries").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number[0] - 1).cast("long"))))
    # Repeated for every block of vectors, the queries are far larger than Spark estimates: they must not be broadcast.
    found = blocks.join(asked.hint("merge"), "block").mapInPandas(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, components taken in 1024ths."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    scaled = rows.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("v"))
    return nearest(scaled, scaled.where(F.col("vec_id") % 100 == 0))
