"""Near-duplicate vectors by cosine, with a forest of random-projection trees.

A tree splits the vectors again and again by a random direction at the median;
vectors close to a split go to both sides, so that close neighbours rarely part.
Only vectors of one leaf are compared, exactly; many trees make a miss unlikely.
The upper levels are drawn from a bounded sample and dealt out by Spark, one
group for each tree, label and branch; the levels below are split in the task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.components import connected_components
from adtrail.scratch import cut

LEAF = 256  # vectors compared with each other at most, unless no split parts them


def directions(tree: int, node: int, size: int) -> np.ndarray:
    """The unit vector by which a node of a tree splits."""
    d = np.random.default_rng([tree, node]).normal(size=size)
    return d / np.linalg.norm(d)


def upper_levels(sample: np.ndarray, trees: int, depth: int) -> list[list[float]]:
    """The split value of each node of each tree, in heap order: the sample's median there."""
    out = []
    for tree in range(trees):
        at, values = np.ones(len(sample), np.int64), []
        for node in range(1, 1 << depth):
            here = np.flatnonzero(at == node)
            along = sample[here] @ directions(tree, node, sample.shape[1]) if len(here) else np.zeros(1)
            values.append(float(np.median(along)))
            at[here] = 2 * node + (along > values[-1])[: len(here)]
        out.append(values)
    return out


def _branches(splits: list[list[float]], depth: int, spill: float):
    """A row per tree and branch that a vector belongs to."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            unit = np.stack(batch["unit"])
            for tree, values in enumerate(splits):
                row, node = np.arange(len(unit)), np.ones(len(unit), np.int64)
                for _ in range(depth):
                    along = np.empty(len(row))
                    for n in np.unique(node):
                        here = node == n
                        along[here] = unit[row[here]] @ directions(tree, int(n), unit.shape[1]) - values[n - 1]
                    left, right = along <= spill, along > -spill
                    row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
                yield batch.iloc[row].assign(tree=tree, branch=node)

    return run


def _links(cosine: float, spill: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, unit = rows["vec_id"].to_numpy(), np.stack(rows["unit"])
        rng, todo, found = np.random.default_rng([int(rows["tree"].iloc[0]), int(rows["branch"].iloc[0])]), [np.arange(len(ids))], []
        while todo:
            part = todo.pop()
            if len(part) > LEAF:
                d = rng.normal(size=unit.shape[1])
                along = unit[part] @ (d / np.linalg.norm(d))
                along -= np.median(along)
                left, right = part[along <= spill], part[along > -spill]
                if max(len(left), len(right)) < 0.9 * len(part):
                    todo += [left, right]
                    continue
            for at in range(0, len(part), LEAF):
                i, j = np.nonzero(unit[part[at : at + LEAF]] @ unit[part].T >= cosine)
                a, b = ids[part[at + i]], ids[part[j]]
                found.append(np.stack([a[a < b], b[a < b]]))
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        return pd.DataFrame({"a": a, "b": b})

    return run


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.98, trees: int = 6, spill: float = 0.035, sample_rows: int = 20_000, branch_rows: int = 20_000
) -> DataFrame:
    """Links between vectors of one label whose cosine is at least `cosine`.

    Takes `vec_id`, `embedding` and `label`; returns for each row `vec_id`,
    `n_links` (other vectors linked directly), `component_id` (the smallest id it
    is connected to) and `kept` (whether that is its own).  Null labels, null or
    zero vectors and vectors with a null, infinite or undefined component link
    with nothing.  Equal vectors are compared once and counted in full.  Vectors
    of different lengths are never linked.  `sample_rows` bounds the sample from
    which the upper splits are drawn; every vector is dealt to the trees."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").cast("array<double>").alias("v")).where("vec_id is not null")
    sound = F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    scaled = rows.withColumn("top", F.array_max(F.transform("v", lambda x: F.abs(x))))
    usable = scaled.where(sound & F.col("label").isNotNull() & (F.col("top") > 0))
    classes = cut(usable.groupBy("label", "v", "top").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    even = F.transform("v", lambda x: x / F.col("top"))
    norm = F.sqrt(F.aggregate(even, F.lit(0.0), lambda s, x: s + x * x))
    units = classes.select(F.col("first").alias("vec_id"), F.col("label").cast("string").alias("label"), F.transform(even, lambda x: x / norm).alias("unit"), F.size("v").alias("size"))
    links = None
    for size, count in [(r["size"], r["count"]) for r in units.groupBy("size").count().collect()]:
        same = units.where(F.col("size") == size).drop("size")
        depth = min(int(np.ceil(np.log2(max(1, count / branch_rows)))), int(np.log2(sample_rows / 8)))
        drawn = same.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("unit").toPandas()["unit"] if depth else []
        splits = upper_levels(np.stack(drawn), trees, depth) if depth else [[]] * trees
        dealt = same.mapInPandas(_branches(splits, depth, spill), "vec_id long, label string, unit array<double>, tree int, branch long")
        new = dealt.groupBy("tree", "branch", "label").applyInPandas(_links(cosine, spill), "a long, b long")
        links = new if links is None else links.union(new)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = cut(links.distinct())
    weight = classes.select(F.col("first").alias("b"), "copies")
    linked = links.union(links.select("b", "a")).join(weight, "b").groupBy(F.col("a").alias("first")).agg(F.sum("copies").alias("others"))
    found = connected_components(links).withColumnRenamed("id", "first")
    result = classes.join(linked, "first", "left").join(found, "first", "left").select(
        "label", "v", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id")
    )
    return rows.join(result, ["label", "v"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def vector_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links and near-duplicate class."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
