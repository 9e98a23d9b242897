"""Approximate vector search: recall against all products, exact scores and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from adtrail.llm import posting_search
from adtrail.llm.posting_search import CentroidGraph, balanced_centroids, nearest_found

SCHEMA = "vec_id long, embedding array<float>, score int"


def compared(got: list, x: np.ndarray, asked: list[int], k: int) -> float:
    """Checks order and scores; the share of the true results that were found."""
    hits = total = 0
    for q in asked:
        score = np.cumsum(x[q] * x, axis=1)[:, -1]
        others = [i for i in range(len(x)) if i != q]
        best = sorted(others, key=lambda i: (-score[i], i))[:k]
        rows = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(best) + 1))
        assert all(r["score"] == score[r["vec_id"]] for r in rows)
        assert [r["vec_id"] for r in rows] == sorted((r["vec_id"] for r in rows), key=lambda i: (-score[i], i))
        hits, total = hits + len({r["vec_id"] for r in rows} & set(best)), total + len(best)
    return hits / total


@pytest.mark.parametrize("lengths", [False, True])
def test_recall_on_scattered_vectors(spark, monkeypatch, lengths):
    monkeypatch.setattr(posting_search, "LIST", 64)
    monkeypatch.setattr(posting_search, "SAMPLE", 1500)
    monkeypatch.setattr(posting_search, "PART", 50)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 24)) + 2 * rng.normal(size=(12, 24))[rng.integers(0, 12, 3000)]
    x /= np.sqrt((x**2).sum(axis=1, keepdims=True))
    x = (x * rng.uniform(0.5, 2, (3000, 1)) if lengths else x).astype(np.float32).astype(float)
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA).repartition(5)
    got = nearest_found(rows, rows.where("vec_id % 60 = 0"), 20).collect()
    assert compared(got, x, list(range(0, 3000, 60)), 20) >= 0.9


def test_copies_ties_and_unusable_vectors(spark):
    x = np.array([[1, 0], [1, 0], [0, 1], [2, 2], [1, 0], [-1, 0]] + [[0.5, 0.5]] * 40, float)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(100, None, 0), (101, [0.0, 0.0], 0), (102, [1.0, None], 0), (103, [float("nan"), 1.0], 0), (104, [float("inf"), 1.0], 0)]
    odd += [(None, [1.0, 1.0], 0), (105, [], 0), rows[3]]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    assert compared(nearest_found(table, table, 7).collect(), x, list(range(len(x))), 7) == 1
    assert {r["query_id"] for r in nearest_found(table, table, 7).collect()} == set(range(len(x)))
    wide = spark.createDataFrame([(7, [1.0, 2.0, 3.0], 0), (8, [1.0, 1.0, 1.0], 0)], SCHEMA)
    assert [tuple(r) for r in nearest_found(table.union(wide), wide.where("vec_id = 7")).collect()] == [(7, 1, 8, 6.0)]
    assert nearest_found(table.where("false"), table).count() == 0


def test_the_graph_finds_the_nearest_centroids():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(5000, 16))
    centroids = balanced_centroids(x, 300)
    assert len(centroids) == 300
    far = posting_search.distances(x[:400], centroids)
    found = CentroidGraph(centroids).near(x[:400], 1.05)
    wanted = far <= far.min(axis=1, keepdims=True) * 1.05
    assert (np.isfinite(found) & wanted).sum() >= 0.98 * wanted.sum()
