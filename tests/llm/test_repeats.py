"""Removal of repeated passages, against a plain comparison of all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adtrail.llm import passages
from adtrail.llm.substring_dedup import automaton_matcher, remove_repeated_words
from adtrail.llm.suffix_dedup import remove_repeated_bytes


def covered(docs: list[tuple[int, list]], window: int) -> dict[int, list[bool]]:
    """Per document, whether each symbol lies in a window that a smaller id holds too."""
    first: dict[tuple, int] = {}
    for doc, symbols in docs:
        for i in range(len(symbols) - window + 1):
            key = tuple(symbols[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    out = {}
    for doc, symbols in docs:
        gone = [False] * len(symbols)
        for i in range(len(symbols) - window + 1):
            if first[tuple(symbols[i : i + window])] < doc:
                gone[i : i + window] = [True] * window
        out[doc] = gone
    return out


def made_up(seed: int) -> list[tuple]:
    """Invented texts: random words, shared passages at odd places, copies, periodic and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    shared = [" ".join(word() for _ in range(rng.randint(8, 40))) for _ in range(6)]
    texts: list[str | None] = [None, "", " \t\n", "ab" * 80, "x" * 49, "x" * 50, "x" * 51, "x" * 300, "a b " * 40, "short"]
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30))) for _ in range(3)]
        cut = rng.choice(shared)[rng.randint(0, 20) :]
        texts.append(rng.choice(["", " ", "\n"]).join([parts[0], cut, parts[1], rng.choice(shared), parts[2]]))
    texts += ["ab" * 120 + " tail", "head " + "ab" * 90, "a b " * 70 + "c", "a b c " * 60]
    texts += [texts[15]] * 12 + [texts[20] + " end"] * 5
    rng.shuffle(texts)
    return [(i * 3, t, "x", None) for i, t in enumerate(texts)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, spans string").repartition(5)


@pytest.fixture(params=[passages.CROWDED, 3])
def crowded(request, monkeypatch):
    """As it is, and so low that most shared passages are taken apart."""
    monkeypatch.setattr(passages, "CROWDED", request.param)


def test_bytes_match_a_plain_comparison(spark, crowded):
    rows = made_up(1)
    docs = [(r[0], list((r[1] or "").encode())) for r in rows]
    gone = covered(docs, 50)
    got = {r["doc_id"]: r for r in remove_repeated_bytes(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert sum(r["n_removed"] for r in got.values()) > 1000
    for doc, symbols in docs:
        r, mask = got[doc], gone[doc]
        assert bytes(r["kept"]) == bytes(b for b, x in zip(symbols, mask) if not x)
        assert (r["n_bytes"], r["n_removed"]) == (len(symbols), sum(mask))
        assert r["n_spans"] == sum(x and not (i and mask[i - 1]) for i, x in enumerate(mask))


def test_words_match_a_plain_comparison(spark, crowded):
    rows = made_up(2)
    docs = [(r[0], re.findall(rb"[^\x20\x09-\x0D]+", (r[1] or "").encode())) for r in rows]
    gone = covered(docs, 13)
    got = {r["doc_id"]: r for r in remove_repeated_words(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert sum(r["n_removed"] for r in got.values()) > 200
    for doc, words in docs:
        r, mask = got[doc], gone[doc]
        assert bytes(r["kept"]) == b" ".join(w for w, x in zip(words, mask) if not x)
        assert (r["n_words"], r["n_removed"]) == (len(words), sum(mask))


def test_empty_tables_and_repeated_rows(spark):
    assert remove_repeated_bytes(frame(spark, [])).count() == 0
    assert remove_repeated_words(frame(spark, [])).count() == 0
    text = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    rows = [(1, text, None, None), (2, text, None, None), (2, text, None, None), (None, text, None, None)]
    assert sorted(r["n_removed"] for r in remove_repeated_words(frame(spark, rows)).collect()) == [0, 14, 14]
    assert sorted(r["n_removed"] for r in remove_repeated_bytes(frame(spark, rows)).collect()) == [0, len(text), len(text)]


def test_passages_around_a_common_phrase_do_not_meet_in_one_group(spark, monkeypatch):
    # Made-up texts: one phrase of ten words, with other words around it in each.
    monkeypatch.setattr(passages, "CROWDED", 50)
    phrase = "this phrase of ten words stands in all the texts"
    rows = [(i, " ".join([*(f"a{i}x{k}" for k in range(12)), phrase, *(f"b{i}x{k}" for k in range(12))])) for i in range(400)]
    match = automaton_matcher(13)

    def small_groups_only(texts: list[bytes], owner: np.ndarray):
        assert len(texts) <= 100
        return match(texts, owner)

    texts = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", F.col("text").cast("binary").alias("body"))
    found = passages.repeated_spans(texts, passages.Unit(words=True, window=13, gram=4), small_groups_only)
    assert found.where("spans is not null").count() == 0


def test_rows_without_an_id_of_their_own_are_kept(spark):
    rows = [(1, "first text"), (1, "second text"), (None, "third text"), (None, "fourth text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in corpus_pipeline.without_repeats(spark, docs, "").collect()} == set(rows)
