"""Near-duplicate classes of texts and vectors, against comparisons of all pairs."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pandas as pd
import pytest

from adtrail.llm import jaccard_join
from adtrail.llm.components import connected_components
from adtrail.llm.embedding_dedup import near_duplicate_vectors
from adtrail.llm.jaccard_join import near_duplicates
from adtrail.llm.packets import unpack


def classes(ids, links) -> dict:
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {i: top(i) for i in ids}


@pytest.mark.parametrize("one_task", [0, 500_000])
def test_components_of_chains_stars_and_loops(spark, monkeypatch, one_task):
    monkeypatch.setattr("adtrail.llm.components.ONE_TASK", one_task)
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(200, 200), (300, 301), (301, 300)]
    links += [(rng.randint(400, 480), rng.randint(400, 480)) for _ in range(60)]
    got = {r["id"]: r["component_id"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    joined = [x for x in links if x[0] != x[1]]
    assert got == classes({i for x in joined for i in x}, joined)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_texts_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)  # invented texts of all lengths with copies edited at the ends and inside
    word = lambda: "".join(rng.choice("abcÄdE") for _ in range(4))
    texts = [None, "", "  ", "one", "ONE", "one two", "É a", "é a"]
    for n in [3, 5, 6, 8, 9, 12, 14, 20, 30, 60, 150, 400]:
        for _ in range(4):
            base = [word() for _ in range(n)]
            texts.append(" ".join(base))
            for _ in range(7):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, n // 40))):
                    copy[rng.randrange(n)] = word()
                texts.append(" ".join(copy[: n - rng.randint(0, n // 6)] + [word()] * rng.randint(0, 1)))
    rng.shuffle(texts)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    sets = {i: shingles(t) for i, t, _ in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = classes(sets, links)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(3)).collect()
    assert len(links) > 200
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}


def test_copies_around_the_threshold_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("adtrail.llm.jaccard_join.BLOCK_SHINGLES", 1500)
    rng = random.Random(11)  # invented copies of one text with so many edits that only some pairs are similar enough
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    base, texts = [word() for _ in range(120)], []
    for _ in range(90):
        copy = list(base)
        for _ in range(rng.randint(1, 5)):
            copy[rng.randrange(120)] = word()
        texts.append(" ".join(copy))
    sets = [shingles(x) for x in texts]
    links = [(i, j) for i, j in itertools.combinations(range(90), 2) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == classes(range(90), links)


def test_empty_table_of_texts(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vectors_match_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    rows, vectors = [], {}
    for c in range(300):
        centre = rng.normal(size=32)
        for _ in range(rng.integers(1, 6)):
            v = centre + rng.normal(size=32) * rng.choice([0.0, 0.05, 0.1, 0.14, 0.2])
            vectors[len(vectors)] = (int(c % 3), v.astype(np.float32))
    rows = [(i, [float(x) for x in v], lab) for i, (lab, v) in vectors.items()]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] * 32, [None] + [1.0] * 31, [1.0, 2.0]]
    rows += [(10_000 + i, v, 1) for i, v in enumerate(odd)] + [(20_000, rows[0][1], None)]
    links = []
    for a, b in itertools.combinations(vectors, 2):
        x, y = vectors[a][1].astype(float), vectors[b][1].astype(float)
        if vectors[a][0] == vectors[b][0] and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
            links.append((a, b))
    want = classes(vectors, links)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r for r in near_duplicate_vectors(frame, branch_rows=100, sample_rows=500).collect()}
    assert len(got) == len(rows)
    found = sum(r["n_links"] for r in got.values()) / 2
    assert 0.97 * len(links) <= found <= len(links) and len(links) > 100
    assert sum(got[i]["component_id"] == want[i] for i in vectors) >= 0.98 * len(vectors)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in got if i >= 10_000)
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_signatures_are_passed_on_before_they_fill_a_task(monkeypatch):
    """A task holds a bounded number of signatures, and none is lost between two parts."""
    words = [f"w{i}" for i in range(2_000)]
    texts = [" ".join(random.Random(i).sample(words, 300)).encode() for i in range(60)]
    batch = pd.DataFrame({"doc_id": range(60), "body": texts})
    monkeypatch.setattr(jaccard_join, "CHUNK_BYTES", 10_000)
    found = []
    for limit in (1 << 40, 1_000):
        monkeypatch.setattr(jaccard_join, "PACKED_SIGNATURES", limit)
        packets = [(unpack(x["value"], np.uint64), unpack(x["doc"], np.int64)) for x in jaccard_join._signature_packets(5, 80, 4)([batch])]
        found.append((max(len(v) for v, _ in packets), sorted((int(v), int(d)) for vs, ds in packets for v, d in zip(vs, ds))))
    assert found[0][1] == found[1][1]
    assert found[1][0] < 3_000 < found[0][0]
