"""Language, toxicity and SentencePiece operators: held-out accuracy, parity and odd texts."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from adtrail.llm import language_id, toxicity
from adtrail.llm.sentencepiece_tokens import encode_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", "  \n", "12345 !!", "a", "ab" * 3000, "\U0001f600 \x00 é"]


def with_odd_rows(spark, docs):
    odd = spark.createDataFrame([(10**9 + i, t, None, None, None) for i, t in enumerate(ODD)], docs.schema)
    return docs.union(odd)


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.col("doc_id") % 3 == 0
    models = language_id.train(docs.where(~held_out))
    rows = with_odd_rows(spark, docs.where(held_out)).withColumn("score", F.lit("x"))
    got = {r["doc_id"]: r for r in language_id.identify(rows, models).collect()}
    truth = {r["doc_id"]: r["lang"] for r in docs.where(held_out & F.col("lang").isNotNull()).collect()}
    assert np.mean([got[i]["lang_pred"] == x for i, x in truth.items()]) > 0.97
    assert np.mean([got[i]["accepted"] for i in truth]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert [got[10**9 + i]["lang_pred"] == "und" for i in range(7)] == [True] * 4 + [False] * 3
    assert not got[10**9 + 5]["accepted"]
    assert {r["lang_pred"] for r in language_id.identify(rows, language_id.train(docs.limit(0))).collect()} == {"und"}


def test_probabilities_sum_to_one(spark):
    text = "the cat sat on the mat and the dog sat on the cat"
    models = language_id.train(spark.createDataFrame([(text, "en"), (text[::-1], "xx")], "text string, lang string"))
    after = (ord("t") << 32 | ord("h") << 16 | ord("e")) << 16
    grams = models.levels[0].select((F.col("gram") + after).alias("gram"))
    total = np.exp([r["logs"] for r in models.log_probabilities(grams).collect()]).sum(axis=0)
    assert (total <= 1.001).all() and total[0] > 0.9


def test_models_hold_every_run_of_a_large_alphabet(spark):
    # Made-up text: random characters, hardly any run of which occurs twice.
    rng = np.random.default_rng(1)
    text = "".join(map(chr, rng.integers(0x4E00, 0x9FA5, 250_000)))
    models = language_id.train(spark.createDataFrame([(text, "zh")], "text string, lang string"))
    key = np.unique(language_id.grams([text])[1])
    assert len(key) > 240_000
    assert models.levels[-1].count() == len(key)
    for order in (3, 2, 1):
        key, n = np.unique(key & np.uint64((1 << 16 * order) - 1), return_counts=True)
        assert {r["gram"]: r["n"] for r in models.levels[order - 1].collect()} == {k: [m] for k, m in zip(key.tolist(), n.tolist())}


def test_long_texts_of_a_batch_are_not_held_at_once(monkeypatch):
    # Made-up text: 20 million characters in two languages.
    monkeypatch.setattr(language_id, "CHUNK_CHARS", 50_000)
    texts, langs = ["abc de " * 1400 + str(i) for i in range(2000)], ["en", "xx"] * 1000
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": langs})
    want = {x: len(language_id.grams(texts[:1])[1]) * 1000 for x in ("en", "xx")}
    del texts
    tracemalloc.start()
    got = dict.fromkeys(want, 0)
    for rows in language_id._counted([batch]):
        got[rows.column("lang")[0].as_py()] += sum(rows.column("n").to_pylist())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got == want
    assert peak < 5_000_000


def test_copies_of_one_text_do_not_set_the_limit(spark):
    # Made-up texts: three hundred of random words, and one repetitive text with many copies.
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=60)), "en") for i in range(300)] + [(i, "la " * 60, "en") for i in range(300, 1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for found in (language_id.identify(docs, language_id.train(docs)), language_id.learn_and_identify(docs)):
        assert found.where("accepted").count() == len(rows)


def test_toxicity_of_held_out_documents(spark, sf001):
    big = os.path.join(os.path.dirname(sf001), "sf0.1")
    docs, labels = (spark.read.parquet(f"{big}/{x}.parquet") for x in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    got = {r["doc_id"]: r for r in toxicity.rate(with_odd_rows(spark, docs.where(held_out)), model).collect()}
    truth = {r["doc_id"]: r["toxic"] for r in labels.where(held_out).collect()}
    hit = [got[i]["predicted"] for i, t in truth.items() if t == 1]
    false = [got[i]["predicted"] for i, t in truth.items() if t == 0]
    # Some three hundred toxic examples, in four languages, are few for the ratios of rarer words.
    assert np.mean(hit) > 0.82 and np.mean(false) < 0.02
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert toxicity.rate(docs.limit(3), toxicity.train(docs, labels.limit(0))).count() == 3


def test_fit_needs_little_more_than_its_sets():
    # Made-up sets: 2000 random slots each, and one that only toxic texts have.
    rng = np.random.default_rng(3)
    toxic = np.arange(1000) % 2
    sets = [np.unique(np.append(rng.integers(10, 1 << toxicity.SLOT_BITS, 2000), [7] * x)).astype(np.int32) for x in toxic]
    size = sum(x.nbytes for x in sets)
    tracemalloc.start()
    model = toxicity.fit(sets, toxic)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.weights[7] > 0 and np.count_nonzero(model.weights) < 100
    assert peak < 7 * 8 * (1 << toxicity.SLOT_BITS) + size  # a few tables of all slots


def test_slots_are_those_of_each_text():
    texts = ["", "ab", "\0\0\0", "Ab\0cd\0", "é\0" * 9, "x" * 50, "\U0001f600 toxic"]
    of, slot = toxicity.slots(texts)
    alone = [toxicity.slots([x])[1] for x in texts]
    assert [slot[of == i].tolist() for i in range(len(texts))] == [x.tolist() for x in alone]
    for text, found in zip(texts, alone):
        body = f" {text.lower()} "
        assert len(found) == len({body[i : i + n] for n in toxicity.LENGTHS for i in range(len(body) - n + 1)})


def test_conflicting_labels_and_zero_characters(spark):
    # Made-up texts: one word marks the toxic ones, and every text holds zero characters.
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(60)]
    rows = [(i, "\0".join(rng.choices(words, k=20) + ["nasty"] * (i % 3 == 0)), "x") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    labels = [(i, int(i % 3 == 0)) for i in range(600)] + [(i, 0) for i in range(0, 600, 6)] + [(1, None), (None, 1), (9999, 1)]
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert {r["doc_id"]: r["predicted"] for r in toxicity.rate(docs, model).collect()} == {i: int(i % 3 == 0) for i in range(600)}


def test_pieces_equal_those_of_the_original_library(spark, sf001):
    rng = random.Random(1)
    docs = [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(300).collect()]
    parts = [" ", "  ", "\n", "\t", "▁", "é", "日本", "\U0001f600", "the", "<s>", "<0x41>", "Zz", "...", "    "]
    texts = [x for x in ODD + docs] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    original = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for r in encode_documents(rows, MODEL).collect():
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == original.encode(text), repr(text[:80])
        assert r["decoded"] == text.replace("▁", " "), repr(text[:80])
    assert encode_documents(rows.limit(0), MODEL).count() == 0


def test_toxicity_holds_few_of_the_texts_of_a_batch():
    # Made-up texts: 20 million characters in one batch.
    texts = ["abc de " * 1400 + str(i) for i in range(2000)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "toxic": [0, 1] * 1000, "place": list(range(2000))})
    want = [x.tolist() for x in (toxicity.slots(texts[:1])[1], toxicity.slots(texts[-1:])[1])]
    del texts
    tracemalloc.start()
    got = [(rows.column("place")[i].as_py(), rows.column("slots")[i].as_py()) for rows in toxicity._sets([batch]) for i in range(rows.num_rows)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [i for i, _ in got] == list(range(2000))
    assert [np.frombuffer(x, np.int32).tolist() for x in (got[0][1], got[-1][1])] == want
    assert peak < 20_000_000
