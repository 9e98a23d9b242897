"""Periodic runs against a plain search for every period."""

from __future__ import annotations

import random

import numpy as np

from adtrail.llm.periodic_runs import collapse_runs
from adtrail.llm.recompression import Grammar


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, x in enumerate(same):
            if not x:
                if i > start and i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_common_extensions_match_a_plain_comparison():
    rng = np.random.default_rng(5)
    for n, kinds in ((3, 1), (200, 1), (700, 2), (900, 4), (2000, 30)):
        text = rng.integers(0, kinds, n)
        text[n // 2 :] = np.resize(text[: max(1, n // 50)], n - n // 2)
        symbols = np.concatenate([[0], text + 1, [kinds + 1]])
        symbols = np.unique(symbols, return_inverse=True)[1]
        i, j = rng.integers(0, len(symbols), (2, 500))
        i, j = i[i != j], j[i != j]
        for read, grammar in ((symbols, Grammar(symbols)), (symbols[::-1], Grammar(symbols).mirrored())):
            for a, b, length in zip(i, j, grammar.common(i, j)):
                assert (read[a : a + length] == read[b : b + length]).all()
                assert read[a + length] != read[b + length]


def test_runs_match_a_plain_search(spark):
    # Made-up texts: random words over small vocabularies, with and without repeated stretches.
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "é é " * 9, "a b " * 3000 + "c " * 4000, "\0 " * 8]
    for _ in range(150):
        words = [rng.choice("abcdef"[: rng.randint(1, 6)]) for _ in range(rng.randint(1, 60))]
        part = [rng.choice("abcd") for _ in range(rng.randint(1, 7))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words + part * rng.randint(1, 9) + words[::-1]))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "b b b b b b b", "x"), (3, "a", "x")]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(4)).collect()
    assert len(found) == len(rows)
    wanted = {}
    for doc, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        gone = {i for a, n, q in runs for i in range(a + q, a + n)}
        wanted[doc] = (len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone))
    for r in found:
        assert (r["n_words"], [tuple(x) for x in r["runs"]], bytes(r["collapsed"]).decode()) == wanted[r["doc_id"]]
    assert sum(len(x[1]) for x in wanted.values()) > 100


def test_an_empty_table_has_no_runs(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
