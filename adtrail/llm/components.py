"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.scratch import cut


ONE_TASK = 500_000


def _forest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The components that the links of one partition make up: each node with its smallest one."""
    root: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := root.setdefault(node, node)) != node:
            root[node] = root[up]
            node = up
        return node

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = top(a), top(b)
            root[max(a, b)] = min(a, b)
    if root:
        yield pd.DataFrame({"id": list(root), "to": [top(x) for x in root]})


def connected_components(links: DataFrame) -> DataFrame:
    """For every id in `links` (a, b): `id` and the smallest id it is connected to.

    Each round first replaces the links of a partition by stars, then every node
    joins the neighbour (or itself) with the smallest hash, and the links are
    redrawn between the joined nodes.  The hash order changes from round to round,
    so that chains shrink by a constant factor too.  `ONE_TASK` links or fewer are
    finished by one task."""
    links = cut(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct())
    hooks: list[DataFrame] = []
    while left := links.count():
        if left <= ONE_TASK:
            hooks.append(cut(links.coalesce(1).mapInPandas(_forest, "id long, to long")))
            break
        stars = links.mapInPandas(_forest, "id long, to long")
        order = lambda node: F.struct(F.xxhash64(F.lit(len(hooks)), node).alias("h"), node.alias("to"))
        links = cut(stars.where("id <> to").select(F.col("to").alias("a"), F.col("id").alias("b")).distinct())
        both = links.union(links.select("b", "a"))
        best = both.groupBy(F.col("a").alias("id")).agg(F.min(order(F.col("b"))).alias("n"))
        hook = cut(best.select("id", F.least("n", order(F.col("id")))["to"].alias("to")))
        hooks.append(hook)
        ends = links
        for end in ("a", "b"):
            ends = ends.join(hook.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("to", end)
        links = cut(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct())
    if not hooks:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    roots = hooks[-1]
    for hook in reversed(hooks[:-1]):
        later = roots.select(F.col("id").alias("to"), F.col("to").alias("root"))
        roots = hook.join(later, "to", "left").select("id", F.coalesce("root", "to").alias("to"))
    roots = cut(roots)
    smallest = roots.groupBy("to").agg(F.min("id").alias("component_id"))
    return roots.join(smallest, "to").select("id", "component_id")
