"""Vector search, sharding and packing on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from adtrail.llm.packing import pack_documents, places
from adtrail.llm.sharding import balanced_shards, difference
from adtrail.llm.vector_search import nearest

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_nearest_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr("adtrail.llm.vector_search.CANDIDATES", 150)
    monkeypatch.setattr("adtrail.llm.vector_search.QUERIES", 7)
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-9, 9, 40) // (1 + 4 * (np.arange(40) > 15)) for i in range(700)}
    vectors |= {i: vectors[5] for i in range(700, 720)}  # ties
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(900, None), (901, [None] * 40), (902, [1, 2]), (None, [1] * 40)]
    frame = spark.createDataFrame(rows, "vec_id long, v array<long>")
    got = defaultdict(list)
    for r in nearest(frame, frame.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    for q in range(0, 720, 20):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:10]
        assert got[q] == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert set(got) == set(range(0, 720, 20))
    assert nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_queries_are_not_broadcast_with_their_repeats(spark, monkeypatch):
    """There is a copy of all queries for each block of vectors, too much for one machine."""
    monkeypatch.setattr("adtrail.llm.vector_search.CANDIDATES", 20)
    frame = spark.createDataFrame([(i, [i % 7, i % 11, 1]) for i in range(200)], "vec_id long, v array<long>")
    found = nearest(frame, frame.where("vec_id % 20 = 0"))
    assert len(found.collect()) == 100
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_differencing_keeps_every_part_whole():
    rng = random.Random(1)
    parts = [(rng.randint(1, 10_000), 0, 0, 0) for _ in range(2_000)]
    sums, to = difference(parts)
    real = np.bincount(to[:, 0], [p[0] for p in parts], 4)
    assert real.tolist() == sums and max(sums) - min(sums) <= 3
    assert all(sorted(row) == [0, 1, 2, 3] for row in to.tolist())


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(4)
    texts = ["é" * rng.randint(0, 300) + str(i % 400) for i in range(1_000)] + [None] * 30 + [""] * 5 + ["same text"] * 100
    rows = [(i, t, i) for i, t in enumerate(texts)]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, shard long").repartition(6)).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(texts)))
    size, slot, shard = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        text = texts[r["doc_id"]]
        assert r["size"] == len((text or "").encode()) + 1
        assert r["text_crc32"] == (None if text is None else zlib.crc32(text.encode()))
        size[r["shard"]] += r["size"]
        slot[r["shard"]].append(r["slot"])
        shard[text].add(r["shard"])
    assert len(size) == 8 and max(size.values()) - min(size.values()) < 0.01 * sum(size.values())
    assert all(sorted(x) == list(range(len(x))) for x in slot.values())
    assert all(len(x) == 1 for x in shard.values())
    assert balanced_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_places_equal_best_fit_one_by_one():
    rng = random.Random(8)
    for _ in range(30):
        lengths = sorted((rng.randint(1, 40) for _ in range(rng.randint(1, 120))), reverse=True)
        gaps: list[int] = []
        for x in lengths:
            fits = [g for g in gaps if g >= x]
            gaps.remove(min(fits)) if fits else None
            gaps.append((min(fits) if fits else 40) - x)
        counts = {x: lengths.count(x) for x in set(lengths)}
        used = defaultdict(list)
        for length, first, last, sequence, each, offset in places(counts, 40):
            for n in range(last - first + 1):
                used[sequence + n // each].append((offset + n % each * length, length))
            counts[length] -= last - first + 1
        assert not any(counts.values())
        for pieces in used.values():
            ends = np.cumsum([0] + [x for _, x in sorted(pieces)])
            assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 40
        assert len(used) == len(gaps)


def test_packed_pieces_hold_the_tokens_of_every_text(spark):
    rng = random.Random(6)
    marks = ["", ".", ",", "...", "'s", "!", "’", "\n", "\t", " ", "́", "<|endoftext|>", "7"]
    word = lambda: rng.choice(["Haus", "ÉTÉ", "don't", "it's", "x", "İx", "ΣΑΣ", "abc", "naïve"]) + rng.choice(marks)
    texts = [None, "", " ", "a.b,c", *(rng.choice([" ", "  ", "\n"]).join(word() for _ in range(rng.randint(1, 90))) for _ in range(80)), "word " * 700]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(4), TOKENIZER, capacity=100).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want = [(n, s, len(ids[s : s + 100]), zlib.crc32(ids[s : s + 100].tobytes())) for n, s in enumerate(range(0, len(ids), 100))]
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in pieces[i]) == want, text
    for x in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(x)])
        assert [o for o, _ in sorted(x)] == ends[:-1].tolist() and ends[-1] <= 100
    assert len(sequences) <= 1.05 * sum(r["length"] for r in got) / 100 + 1
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
