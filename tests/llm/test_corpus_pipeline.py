"""The stages from raw documents to packed sequences, on made-up rows with odd ids and columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, predicted int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up texts in one language; `nasty` marks the toxic ones, one text is foreign."""
    rng = random.Random(4)
    words = ["".join(rng.choice(("ba", "de", "ki", "lo", "mu")) for _ in range(3)) for _ in range(90)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    rows = [(i, text(40) + " nasty nasty" * (i % 4 == 0), "en") for i in range(400)]
    rows += [(1, text(30), "en"), (None, text(30), None), (None, text(30), None), (None, text(20) + " nasty nasty", None)]
    rows += [(2, rows[3][1], "en"), (1001, "".join(chr(rng.randrange(0x400, 0x450)) for _ in range(300)), None), (1002, None, "en"), (1003, "12 !", "en")]
    docs = spark.createDataFrame([(i, t, lang, "x", len(t or ""), "k", 7) for i, t, lang in rows], SCHEMA)
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(3, 400)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_out_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, stages = docs.count(), dict(corpus_pipeline.STAGES)
    known = stages["language"](spark, docs, folder)
    assert known.columns == docs.columns and before - known.count() == 3
    assert {r["doc_id"] for r in docs.exceptAll(known).collect()} == {1001, 1002, 1003}
    calm = stages["toxicity"](spark, known, folder)
    assert calm.columns == docs.columns
    assert sorted(map(repr, calm.collect())) == sorted(repr(r) for r in known.collect() if "nasty" not in r["text"])
    single = stages["near_duplicates"](spark, calm, folder)
    assert single.columns == docs.columns and calm.count() - single.count() == 1
    left = stages["repeated_passages"](spark, single, folder)
    assert left.columns == docs.columns and left.count() == single.count()
    assert all(r["n_chars"] == len(r["text"]) for r in left.collect())


def test_a_corpus_without_languages_passes(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("doc_id", "text", "cast(null as string) lang")
    assert corpus_pipeline.known_language(spark, docs, folder).count() == docs.count()


def test_the_whole_pipeline_packs_every_kept_document(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert len(pieces) >= 300 and all(r["length"] <= 2048 for r in pieces)
