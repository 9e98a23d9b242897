"""Approximate search for the vectors with the greatest inner product.

Vectors are kept in posting lists around centroids, those near a boundary in several.
The centroids come from halving a bounded sample again and again, so that the lists are
about equally long; they are found through a graph that links each to its neighbours.
A query reads the lists whose centroids are at most `reach` times as far away as the
nearest one.  The sample also tells how large `reach` must be for the wanted recall.
The nearest list is read first; what it holds bounds what is worth returning from the others.

A further coordinate brings all vectors to one length, so that the nearest ones are those
with the greatest inner product.  Equal vectors are looked for and found once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.scratch import stored

LIST = 1024  # vectors that a list aims at
SAMPLE = 20_000  # vectors that the centroids are fitted to
SAMPLE_PER_LIST = 16  # at least; beyond SAMPLE / SAMPLE_PER_LIST lists, these grow
PART = 8192  # vectors of a list, and queries, that are compared in one group
NEIGHBOURS, PIVOTS = 16, 16
BEAM = 12  # nearest centroids whose neighbours are looked at in any case
COPIES, BOUNDARY = 4, 1.05  # lists of a vector at most, and how much farther than the nearest they are
TRIAL_QUERIES = 256
BLOCK = 512  # vectors looked up in the graph together


def balanced_centroids(x: np.ndarray, lists: int, seed: int = 1) -> np.ndarray:
    """Means of `lists` parts of nearly equal size, by splits halfway between two centres."""
    rng, todo, out = np.random.default_rng(seed), [(np.arange(len(x)), lists)], []
    while todo:
        rows, parts = todo.pop()
        if parts == 1 or len(rows) < 2:
            out.append(x[rows].mean(axis=0))
            continue
        low, high = x[rng.choice(rows, 2, replace=False)]
        for _ in range(5):
            side = x[rows] @ (high - low) > (high - low) @ (high + low) / 2
            if side.all() or not side.any():
                break
            low, high = x[rows[~side]].mean(axis=0), x[rows[side]].mean(axis=0)
        cut = len(rows) * (parts // 2) // parts
        order = rows[np.argsort(x[rows] @ (high - low), kind="stable")]
        todo += [(order[:cut], parts // 2), (order[cut:], parts - parts // 2)]
    return np.array([c for c in out if np.isfinite(c).all()])


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T))


class CentroidGraph:
    """Centroids, each linked to its nearest neighbours."""

    def __init__(self, centroids: np.ndarray):
        self.centroids, n = centroids, len(centroids)
        near = [np.argsort(distances(centroids[i : i + BLOCK], centroids), axis=1)[:, 1 : NEIGHBOURS + 1] for i in range(0, n, BLOCK)]
        self.links = np.concatenate(near)
        self.pivots = np.linspace(0, n - 1, min(n, PIVOTS)).astype(np.int64)

    def near(self, x: np.ndarray, reach: float) -> np.ndarray:
        """Distances from `x` to the centroids within `reach` times the smallest; infinite for the others."""
        far = np.full((len(x), len(self.centroids)), np.inf)
        far[:, self.pivots] = distances(x, self.centroids[self.pivots])
        opened = np.zeros(far.shape, bool)
        while True:
            beam = min(BEAM, far.shape[1]) - 1
            limit = np.maximum(far.min(axis=1) * reach, np.partition(far, beam, axis=1)[:, beam])
            row, node = np.nonzero((far <= limit[:, None]) & np.isfinite(far) & ~opened)
            if not len(row):
                return np.where(far <= far.min(axis=1, keepdims=True) * reach, far, np.inf)
            opened[row, node] = True
            new = np.unique((row[:, None] * far.shape[1] + self.links[node]).ravel())
            new = new[np.isinf(far.ravel()[new])]
            row, node = np.divmod(new, far.shape[1])
            far[row, node] = np.sqrt(((x[row] - self.centroids[node]) ** 2).sum(axis=1))


@dataclass
class PostingIndex:
    """The lists of vectors of one width."""

    graph: CentroidGraph
    longest: float  # length that all vectors are brought to
    reach: float = 1.0
    sizes: np.ndarray | None = None  # vectors in each list

    def _blocks(self, x: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        whole = np.column_stack([x, last])
        for at in range(0, len(x), BLOCK):
            yield at, whole[at : at + BLOCK]

    def lists(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vector and list of each posting: the nearest list and those hardly farther away."""
        row, node = [], []
        x = x / self.longest
        for at, part in self._blocks(x, np.sqrt(np.maximum(0, 1 - (x**2).sum(axis=1)))):
            far = self.graph.near(part, BOUNDARY)
            order = np.argsort(far, axis=1)[:, :COPIES]
            i, j = np.nonzero(np.isfinite(np.take_along_axis(far, order, axis=1)))
            row.append(at + i)
            node.append(order[i, j])
        return np.concatenate(row), np.concatenate(node)

    def visits(self, x: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query and list of each visit, and whether it is the nearest one: the lists within reach,
        and if they hold fewer than `least` different vectors, the next nearest ones too."""
        row, node, first = [], [], []
        for at, part in self._blocks(directions(x), np.zeros(len(x))):
            far = self.graph.near(part, self.reach)
            read = np.isfinite(far)
            if len(short := np.flatnonzero(read @ self.sizes < least * COPIES)):
                order = np.argsort(distances(part[short], self.graph.centroids), axis=1)
                held = self.sizes[order]
                i, j = np.nonzero(np.cumsum(held, axis=1) - held < least * COPIES)
                read[short[i], order[i, j]] = True
            i, j = np.nonzero(read)
            row.append(at + i)
            node.append(j)
            first.append(j == far.argmin(axis=1)[i])
        return np.concatenate(row), np.concatenate(node), np.concatenate(first)


def directions(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x**2).sum(axis=1, keepdims=True))


def fit(sample: np.ndarray, lists: int, longest: float, k: int, recall: float) -> PostingIndex:
    """An index for `lists` lists whose reach finds the share `recall` of the `k` best in the sample.

    Among the vectors that are as near to a query as its best ones in the whole table, the
    sample holds its share: `k` is to be smaller by that."""
    x = sample / longest
    whole = np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x**2).sum(axis=1)))])
    index = PostingIndex(CentroidGraph(balanced_centroids(whole, lists)), longest)
    asked = np.linspace(0, len(x) - 1, min(len(x), TRIAL_QUERIES)).astype(np.int64)
    product = directions(x[asked]) @ x.T
    product[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-product, axis=1)[:, : min(k, len(x) - 1)]
    if best.size:
        far = distances(np.column_stack([directions(x[asked]), np.zeros(len(asked))]), index.graph.centroids)
        vector, node = index.lists(sample[best.ravel()])
        ratio = far[vector // best.shape[1], node] / far.min(axis=1)[vector // best.shape[1]]
        needed = np.full(best.size, np.inf)
        np.minimum.at(needed, vector, ratio)
        index.reach = float(np.quantile(needed, recall)) * (1 + 1e-9)
    return index


def _matrix(values: pd.Series) -> np.ndarray:
    return np.stack(values).astype(np.float64)


def _posted(indexes):
    """Each vector once for each of its lists."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby(batch["v"].map(len)):
                row, node = np.arange(len(rows)), 0
                if width in indexes.value:
                    row, node = indexes.value[width].lists(_matrix(rows["v"]))
                yield rows.iloc[row].assign(width=width, list=node)[["width", "list", "ids", "v"]]

    return run


def _visiting(indexes, least: int):
    """Each query once for each list that it reads."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby(batch["v"].map(len)):
                row, node, first = np.arange(len(rows)), 0, True
                if width in indexes.value:
                    row, node, first = indexes.value[width].visits(_matrix(rows["v"]), least)
                yield rows.iloc[row].assign(width=width, list=node, first=first)[["width", "list", "first", "asked", "v"]]

    return run


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner products of the rows, summed up in the order of the components."""
    total = np.zeros(len(x))
    for i in range(x.shape[1]):
        total += x[:, i] * y[:, i]
    return total


def _compared(k: int):
    """The best vectors of a part of a list for each query that reads it, from the query's `least` score on."""

    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"asked": [], "vec_id": [], "score": []})
        x, y, out = _matrix(queries["v"]), _matrix(vectors["v"]), []
        asked, floor, count = queries["asked"].to_numpy(), queries["least"].to_numpy(), vectors["ids"].map(len).to_numpy()
        ids, first = np.concatenate(vectors["ids"].to_list()), np.cumsum(count) - count
        slack = 1e-9 * np.sqrt((y**2).sum(axis=1).max())
        for at in range(0, len(x), BLOCK):
            part = x[at : at + BLOCK]
            rough = part @ y.T
            least = np.maximum(np.partition(rough, max(0, len(y) - k), axis=1)[:, max(0, len(y) - k)], floor[at : at + BLOCK])
            i, j = np.nonzero(rough >= (least - slack * np.sqrt((part**2).sum(axis=1)))[:, None])
            score = products(part[i], y[j])
            pair = np.repeat(np.arange(len(i)), count[j])
            own = np.arange(len(pair)) - np.repeat(np.cumsum(count[j]) - count[j], count[j])
            row, vec, score = i[pair], ids[first[j[pair]] + own], score[pair]
            order = np.lexsort((vec, -score, row))
            row, vec, score = row[order], vec[order], score[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < k
            kept &= score >= floor[at + row]
            out.append(pd.DataFrame({"asked": asked[at + row[kept]], "vec_id": vec[kept], "score": score[kept]}))
        return pd.concat(out)

    return run


def _in_parts(rows: DataFrame, own: str, other: str, by: str, parts: DataFrame) -> DataFrame:
    """Deals the rows of a long list to parts; each goes to all parts of the other side."""
    rows = rows.join(parts, ["width", "list"])
    return rows.withColumns(
        {own: F.pmod(F.xxhash64(by), own).cast("int"), other: F.explode(F.sequence(F.lit(0), F.col(other).cast("int") - 1))}
    )


def nearest_found(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96) -> DataFrame:
    """About the `k` vectors with the greatest inner product for each query, itself left out.

    Both take `vec_id` and a numeric array `embedding`.  Returns `query_id`, `rank` from 1,
    `vec_id` and `score`, the inner product in double precision; ties go to the smaller id.
    `recall` is the share of the true results to be found; the sample, being thinner than
    the whole, makes the search rather read too much.  Only vectors of a query's width are
    compared with it.  Vectors that are null or zero or hold null or non-finite components, and
    rows without id take no part; rows that repeat id and vector count once."""
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    vectors, queries = (x.where(sound).select(F.col("vec_id").cast("long"), F.col("embedding").alias("v")).distinct() for x in (vectors, queries))

    # Of equal vectors, only the smallest ids can be among the results: one more than k, as one may be the query.
    place = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    first = vectors.withColumn("place", place).where(F.col("place") <= k + 1)
    different = stored(first.groupBy("v").agg(F.collect_list("vec_id").alias("ids")))
    asked = stored(queries.groupBy("v").agg(F.min("vec_id").alias("asked")))

    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    indexes = {}
    sizes = different.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("n"), F.sqrt(F.max(square)).alias("longest"))
    for size in sizes.orderBy(F.desc("n")).limit(16).collect():  # vectors of rarer widths are all compared
        share = min(1.0, SAMPLE / size["n"])
        drawn = different.where((F.size("v") == size["width"]) & (F.pmod(F.xxhash64("v"), F.lit(1 << 30)) < share * (1 << 30)))
        sample = drawn.select("v").toPandas()
        lists = min(-(-size["n"] // LIST), len(sample) // SAMPLE_PER_LIST)
        if lists > 1:
            indexes[size["width"]] = fit(_matrix(sample["v"]), lists, size["longest"], -(-k * len(sample) // size["n"]), recall)
    kind = different.schema["v"].dataType.simpleString()
    fitted = spark.sparkContext.broadcast(indexes)
    postings = stored(different.mapInPandas(_posted(fitted), f"width int, list int, ids array<long>, v {kind}"))
    for index in indexes.values():
        index.sizes = np.zeros(len(index.graph.centroids), np.int64)
    for row in postings.groupBy("width", "list").count().collect():  # as many as there are centroids
        if row["width"] in indexes:
            indexes[row["width"]].sizes[row["list"]] = row["count"]
    filled = spark.sparkContext.broadcast(indexes)
    kind = asked.schema["v"].dataType.simpleString()
    visits = stored(asked.mapInPandas(_visiting(filled, k + 1), f"width int, list int, first boolean, asked long, v {kind}"))
    parts = lambda rows, name: rows.groupBy("width", "list").agg(F.ceil(F.count("*") / PART).alias(name))
    parts = stored(parts(postings, "part").join(parts(visits, "group"), ["width", "list"]))
    key = ["width", "list", "part", "group"]
    held = _in_parts(postings, "part", "group", "v", parts).groupBy(key)
    search = lambda visits: (
        _in_parts(visits, "group", "part", "asked", parts).groupBy(key).cogroup(held).applyInPandas(_compared(k + 1), "asked long, vec_id long, score double")
    )
    nearest = stored(search(visits.where("first").withColumn("least", F.lit(float("-inf")))))
    least = nearest.groupBy("asked").agg(F.when(F.count("*") > k, F.min("score")).otherwise(float("-inf")).alias("least"))
    others = visits.where("not first").join(least, "asked", "left").fillna(float("-inf"), "least")
    found = nearest.union(search(others))

    # A vector of several lists can be found more than once; its results tie and share a place.
    order = F.dense_rank().over(Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id"))
    best = found.withColumn("place", order).where(F.col("place") <= k + 1)
    best = best.groupBy("asked").agg(F.sort_array(F.collect_set(F.struct("place", "vec_id", "score"))).alias("best"))
    best = asked.join(best, "asked").select("v", "best")
    without_own = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    results = queries.withColumnRenamed("vec_id", "query_id").join(best, "v").select("query_id", F.posexplode(without_own).alias("at", "found"))
    return results.select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", "found.score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the twenty nearest vectors of every twentieth one."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_found(rows, rows.where("vec_id % 20 = 0"))
