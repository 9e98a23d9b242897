"""The documents that match given items best by their words, ranked as BM25 does.

Texts are read once and leave behind, for the terms of the items alone, which document
holds which term how often.  Every such posting has one score, whatever the item.  In a
block of documents, an item's documents are grouped by the mask of the terms they hold.
A mask's score is at most the sum of its terms' best scores in the block, so masks are
looked at from the highest bound on, until none can reach the documents already found."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.llm.hashing import PrefixHash, mix
from adtrail.llm.packets import in_chunks, pack, unpack
from adtrail.llm.passages import CHUNK_BYTES
from adtrail.scratch import stored

#: Terms are made of digits, ASCII letters and all characters beyond ASCII.
IN_TERM = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
LOWER = np.where((np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
ITEM_BYTES = 16_000_000  # of items that are searched together
TASK_DOCUMENTS = 25_000  # documents that a task ranks at least
LOOKED_AT = 256  # documents that are scored between two looks at the bounds
POSTINGS = "bucket int, doc binary, length binary, size binary, term binary, often binary, documents long, terms long"


def text_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every term."""
    joined = LOWER[np.frombuffer(b" ".join(texts), np.uint8)]
    inside = np.concatenate([[False], IN_TERM[joined], [False]])
    turn = np.flatnonzero(inside[1:] != inside[:-1])
    start, stop = turn[::2], turn[1::2]
    text = np.searchsorted(np.cumsum([len(x) + 1 for x in texts]), start, "right")
    return text, mix(PrefixHash(joined).of(start, stop))


def _postings(vocabulary: np.ndarray):
    """Of each batch of documents, one row with the terms that are in `vocabulary`."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, parts, lengths = batch["body"].tolist(), [], []
            for rows in in_chunks(np.array([len(x) for x in texts]), CHUNK_BYTES):
                text, value = text_terms(texts[rows])
                lengths.append(np.bincount(text, minlength=rows.stop - rows.start))
                place = np.minimum(np.searchsorted(vocabulary, value), len(vocabulary) - 1)
                known = vocabulary[place] == value
                parts.append(np.unique((text[known] + rows.start) * len(vocabulary) + place[known], return_counts=True))
            if not parts:
                continue
            length = np.concatenate(lengths)
            key, often = (np.concatenate(x) for x in zip(*parts))
            text, term = np.divmod(key, len(vocabulary))
            held = {
                "doc": batch["doc_id"].to_numpy(np.int64),
                "length": length,
                "size": np.bincount(text, minlength=len(length)).astype(np.int32),
            }
            row = pack(np.zeros(len(length), np.int32), held)
            for name, values in (("term", term), ("often", often)):
                row[name] = pack(np.zeros(len(key), np.int32), {name: values.astype(np.int32)})[name] if len(key) else b""
            yield row.assign(documents=np.count_nonzero(length), terms=length.sum())

    return run


def _holders(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many documents of the task hold each term."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        for cell in batch["term"]:
            count = np.bincount(_values(cell, np.int32))
            total = np.pad(total, (0, max(0, len(count) - len(total))))
            total[: len(count)] += count
    held = np.flatnonzero(total)
    yield pd.DataFrame({"term": held, "holders": total[held]})


def _values(cell: bytes, dtype: type) -> np.ndarray:
    return unpack([cell], dtype) if cell else np.empty(0, dtype)


@dataclass
class Ranking:
    """Terms and weights of the items, and what a score needs of the corpus."""

    items: list[np.ndarray]  # the terms of each item
    weight: np.ndarray  # of each term
    documents: int
    terms: int
    k: int

    def block(self, row) -> Block:
        """The postings of a row with their scores."""
        length, size = _values(row.length, np.int64), _values(row.size, np.int32)
        term, often = _values(row.term, np.int32), _values(row.often, np.int32).astype(np.int64)
        norm = 50 + (50 * length * self.documents) // max(1, self.terms)
        owner = np.repeat(np.arange(len(size)), size)
        score = self.weight[term] * ((1_000_000_000 * often) // (1000 * often + 20 * norm[owner]))
        return Block(_values(row.doc, np.int64), np.append(0, np.cumsum(size)), owner, term, score, len(self.weight))


class Block:
    """Some documents with the score of each of their terms."""

    def __init__(self, doc: np.ndarray, first: np.ndarray, owner: np.ndarray, term: np.ndarray, score: np.ndarray, n_terms: int):
        self.doc, self.first, self.term, self.score = doc, first, term, score
        order = np.argsort(term, kind="stable")
        self.holders, self.edges = owner[order], np.searchsorted(term[order], np.arange(n_terms + 1))
        self.best = np.zeros(n_terms, np.int64)
        np.maximum.at(self.best, term, score)
        self.asked = np.zeros(n_terms, bool)

    def masks(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents that hold any of `terms`, grouped by which ones they hold: by falling
        bound, the documents, the bound of each group and where each group ends."""
        terms = terms[self.best[terms] > 0]
        mask = np.zeros((max(1, -(-len(terms) // 64)), len(self.doc)), np.uint64)
        for i, term in enumerate(terms):
            mask[i // 64, self.holders[self.edges[term] : self.edges[term + 1]]] |= np.uint64(1 << (i % 64))
        held = np.flatnonzero(mask.any(axis=0))
        order = np.lexsort(mask[:, held])
        held = held[order]
        same = mask[:, held]
        new = np.flatnonzero(np.concatenate([[True], (same[:, 1:] != same[:, :-1]).any(axis=0)])[: len(held)])
        bound = np.zeros(len(new), np.int64)
        for i, term in enumerate(terms):
            bound += self.best[term] * (same[i // 64, new] >> np.uint64(i % 64) & np.uint64(1)).astype(np.int64)
        size, fall = np.diff(np.append(new, len(held))), np.argsort(-bound, kind="stable")
        stop = np.cumsum(size[fall])
        place = np.repeat(new[fall] - stop + size[fall], size[fall]) + np.arange(len(held))
        return held[place], bound[fall], stop

    def scores(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """The score of each of `docs` for `terms`."""
        size = self.first[docs + 1] - self.first[docs]
        ends = np.cumsum(size)
        at = np.repeat(self.first[docs] - ends + size, size) + np.arange(size.sum())
        self.asked[terms] = True
        part = np.append(0, np.cumsum(self.score[at] * self.asked[self.term[at]]))
        self.asked[terms] = False
        return part[ends] - part[ends - size]


def _best(ranking):
    """The best documents of a task for each item."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r: Ranking = ranking.value
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(r.items)
        for batch in batches:
            for row in batch.itertuples():
                block = r.block(row)
                for item, terms in enumerate(r.items):
                    docs, bound, stop = block.masks(terms)
                    score, doc = found[item]
                    at = group = 0
                    while at < len(docs) and (len(score) < r.k or bound[group] >= score[-1]):
                        group = min(np.searchsorted(stop, at + LOOKED_AT), len(stop) - 1) + 1
                        some = docs[at : stop[group - 1]]
                        score, doc = np.append(score, block.scores(some, terms)), np.append(doc, block.doc[some])
                        order = np.lexsort((doc, -score))[: r.k]
                        score, doc, at = score[order], doc[order], stop[group - 1]
                    found[item] = score, doc
        for item, (score, doc) in enumerate(found):
            yield pd.DataFrame({"item": item, "doc_id": doc, "score": score})

    return run


def _item_terms(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        text, value = text_terms(batch["body"].tolist())
        cells = np.split(value.view(np.int64), np.searchsorted(text, np.arange(1, len(batch))))
        yield pd.DataFrame({"item_id": batch["item_id"], "terms": [np.unique(x) for x in cells]})


def _search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """`best_documents` for items that are few enough to be sent to every task."""
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    asked = items.mapInPandas(_item_terms, f"item_id {kind}, terms array<long>").collect()
    terms: dict[object, set[int]] = {}
    for row in asked:
        terms.setdefault(row["item_id"], set()).update(row["terms"])
    names = list(terms)
    vocabulary = np.unique(np.array(sorted(set().union(*terms.values())), np.int64).view(np.uint64))
    numbers = [np.searchsorted(vocabulary, np.array(sorted(terms[x]), np.int64).view(np.uint64)) for x in names]
    table = spark.createDataFrame(list(enumerate(names)), f"item int, item_id {kind}")
    if not len(vocabulary):
        return table.where("false").select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    postings = stored(docs.mapInPandas(_postings(vocabulary), POSTINGS))
    corpus = postings.agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).first()
    documents = corpus["documents"] or 0
    postings = postings.coalesce(max(1, documents // TASK_DOCUMENTS))
    held = postings.select("term").mapInPandas(_holders, "term int, holders long").groupBy("term").agg(F.sum("holders").alias("holders"))
    weight = np.zeros(len(vocabulary), np.int64)
    for row in held.collect():
        weight[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["holders"] + 1)))
    ranking = spark.sparkContext.broadcast(Ranking(numbers, weight, documents, corpus["terms"] or 0, k))
    found = postings.mapInPandas(_best(ranking), "item int, doc_id long, score long").where("score > 0")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(table), "item").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The `k` documents of `docs` (doc_id, text) that score highest for each of `items`
    (item_id, text).

    Terms are runs of letters, digits and characters beyond ASCII; only A to Z lose their
    case.  With N documents that have a term, L terms in all, n terms in the document and f
    documents that hold a term, the term weighs floor(1000 ln((2N + 2) / (2f + 1))); an item's
    terms, once each, add weight * (10^9 tf div (1000 tf + 20 m)), m = 50 + 50 n N div L.

    Returns `item_id`, `rank` from 1, `doc_id` and `score`, equal scores by ascending
    `doc_id`.  Documents that score nothing are left out, so that an item without terms has
    no row.  Null texts have no terms; rows without `doc_id` take no part; items that share an
    id, also null, count as one item.  Other columns are ignored.  Items beyond `ITEM_BYTES`
    are searched in several passes over the documents."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    items = items.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    passes = 1 + size // ITEM_BYTES
    dealt = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    out = [_search(texts, items.where(dealt == i) if passes > 1 else items, k) for i in range(passes)]
    for other in out[1:]:
        out[0] = out[0].unionByName(other)
    return out[0]


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in which the words of each benchmark item stand, best matches first."""
    return best_documents(*(spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "benchmark")))
