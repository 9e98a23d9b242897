"""Ranked lexical search against a plain reading of its formula."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from adtrail.llm import lexical_search
from adtrail.llm.lexical_search import best_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m.group().lower(), x) for x in re.findall(TERM, text or "")]


def plain(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(doc, Counter(terms(text))) for doc, text, *_ in docs if doc is not None]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(x > 0 for x in sizes), sum(sizes)
    holders = Counter(t for _, c in counts for t in c)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in asked.items():
        found = []
        for (doc, count), size in zip(counts, sizes):
            m = 100 - 50 + 50 * size * n // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 20 * m))
                for t in wanted
                if t in count
            )
            if score > 0:
                found.append((-score, doc))
        out += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(found)[:k])]
    return sorted(out, key=repr)


@pytest.fixture(params=["one pass", "several passes"])
def passes(request, monkeypatch):
    if request.param == "several passes":
        monkeypatch.setattr(lexical_search, "ITEM_BYTES", 3000)
    monkeypatch.setattr(lexical_search, "TASK_DOCUMENTS", 100)
    monkeypatch.setattr(lexical_search, "LOOKED_AT", 5)


def test_ranks_match_the_formula(spark, passes):
    # Made-up texts over a vocabulary in which few words are frequent.
    rng = random.Random(8)
    words = [("Wörd", "word", "É", "x9", "It")[i % 5] + str(i) for i in range(300)]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(words[int(300 * rng.random() ** 4)] for _ in range(n))
    docs = [(i * 7 % 1009, text(rng.randint(0, 80)), i) for i in range(600)]
    docs += [(2000 + i, docs[5][1], i) for i in range(90)]
    docs += [(3000, None, 0), (3001, "", 0), (3002, "!? .", 0), (None, text(50), 0), (3003, text(30_000), 0), (3004, "a\0b", 0)]
    items = [(i, text(rng.randint(1, 30))) for i in range(20)]
    items += [(50, None), (51, "?"), (52, "nowhere"), (53, " ".join(words)), (3, "also this"), (None, words[9]), (54, "B A a")]
    got = best_documents(
        spark.createDataFrame(docs, "doc_id long, text string, score int").repartition(7), spark.createDataFrame(items, "item_id long, text string"), 10
    )
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain(docs, items, 10)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert best_documents(docs.where("false"), items).count() == 0
    assert best_documents(docs, items.where("false")).count() == 0
