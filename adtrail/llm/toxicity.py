"""Toxicity by a linear classifier over character n-grams.

A text is the set of its n-grams, hashed to slots.  Each slot has a naive Bayes
log-count ratio: how much more often toxic texts have it than others.  Logistic
regression is fitted to the sets scaled by these ratios, with all slots that surely tell
the two kinds apart."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.llm.hashing import PrefixHash, mix
from adtrail.llm.packets import text_chunks

SLOT_BITS = 20
LENGTHS = (3, 5, 7)  # characters of an n-gram
SAMPLE_TEXTS = 4_000  # labelled texts that a model is fitted to at most, half of them toxic if there are as many
SAMPLE_SLOTS = 16_000_000  # slots of these texts together, beyond which no further text is drawn
CERTAIN = 5.0  # standard errors by which a slot must tell toxic texts from others
TOXIC_WEIGHT = 0.3  # of the toxic texts in the fit, against all others
STEPS = 300
CHUNK_BYTES = 100_000  # text whose n-grams are made at once, in some 120 times its memory


def slots(texts: list[str], weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text index and slot of the distinct n-grams of each text; with `weights`, only
    slots whose weight is not zero.  Case does not count, and a text's ends are blanks."""
    bodies = [f" {x.lower()} ".encode("utf-32-le", "surrogatepass") for x in texts]
    joined = np.frombuffer(b"".join(bodies), np.uint32)
    of, hashes, found = np.repeat(np.arange(len(texts)), [len(x) // 4 for x in bodies]), PrefixHash(joined), []
    for n in LENGTHS:
        if len(joined) < n:
            continue
        slot = (mix(hashes.grams(n) + np.uint64(n)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        keep = of[: len(slot)] == of[n - 1 :]
        if weights is not None:
            keep &= weights[slot] != 0
        found.append(of[: len(slot)][keep] << SLOT_BITS | slot[keep])
    both = np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)
    return both >> SLOT_BITS, both & ((1 << SLOT_BITS) - 1)


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


@dataclass
class ToxicityModel:
    """Each slot's weight (ratio times coefficient) and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        of, slot = slots(texts, self.weights)
        return _chance(np.bincount(of, self.weights[slot], len(texts)) + self.bias)


def fit(sets: list[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    """Logistic regression on the slots of labelled texts, scaled by their ratios.

    Only slots count whose share among toxic texts differs from that among the others by
    `CERTAIN` standard errors, so that there are the more of them the more texts there are."""
    bad, good = toxic.sum(), (1 - toxic).sum()
    held, held_bad = np.zeros(1 << SLOT_BITS, np.int64), np.zeros(1 << SLOT_BITS, np.int64)
    for x, mark in zip(sets, toxic):  # one by one, as most slots are left out before the sets are joined
        held[x] += 1
        held_bad[x] += mark
    share = (held + 1) / (len(sets) + 2)
    difference = held_bad / bad - (held - held_bad) / good
    telling = np.abs(difference) >= CERTAIN * np.sqrt(share * (1 - share) * (1 / bad + 1 / good))
    ratio = np.log((held_bad + 1) / (bad + 2)) - np.log((held - held_bad + 1) / (good + 2))
    ratio, number = ratio[telling], np.cumsum(telling) - 1
    told = [number[x[telling[x]]] for x in sets]
    of, slot = np.repeat(np.arange(len(sets)), [len(x) for x in told]), np.concatenate(told)

    weigh = np.where(toxic == 1, TOXIC_WEIGHT / bad, (1 - TOXIC_WEIGHT) / good)
    coefficient, bias, moment, bias_moment = np.ones(len(ratio)), 0.0, np.full(len(ratio), 1e-8), 1e-8
    for _ in range(STEPS):
        error = weigh * (_chance(np.bincount(of, (ratio * coefficient)[slot], len(sets)) + bias) - toxic)
        slope = np.bincount(slot, ratio[slot] * error[of], len(ratio)) + coefficient / max(1, len(ratio))
        moment, bias_moment = moment + slope**2, bias_moment + error.sum() ** 2
        coefficient -= 0.1 * slope / np.sqrt(moment)
        bias -= 0.3 * error.sum() / np.sqrt(bias_moment)
    weights = np.zeros(1 << SLOT_BITS, np.float32)
    weights[telling] = ratio * coefficient
    return ToxicityModel(weights, bias)


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_chunks(batches, "text", CHUNK_BYTES):
        of, slot = slots(texts)
        edges = np.searchsorted(of, np.arange(len(texts) + 1))
        cells = [slot[a:b].astype(np.int32).tobytes() for a, b in zip(edges[:-1], edges[1:])]
        yield pa.RecordBatch.from_pydict({"toxic": rows.column("toxic"), "place": rows.column("place"), "slots": pa.array(cells, pa.binary())})


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from `docs` (doc_id, text) and `labels` (doc_id, toxic 0 or 1).

    It is fitted to a sample of the labelled texts, bounded by `SAMPLE_TEXTS` and
    `SAMPLE_SLOTS` and drawn by a hash of the id.  Null texts and labels do not count, and a
    text with several labels is toxic if one of them says so.  Without both labels every
    score is that of the more frequent one."""
    marks = labels.select("doc_id", F.col("toxic").cast("int")).where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = docs.where("text is not null").select("doc_id").distinct().join(marks, "doc_id")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    good, bad = sizes.get(0, 0), sizes.get(1, 0)
    if not good or not bad:
        return ToxicityModel(np.zeros(1 << SLOT_BITS, np.float32), 1.0 if bad > good else -1.0)
    draw = F.xxhash64("doc_id")
    drawn = [known.where(F.col("toxic") == x).orderBy(draw, "doc_id").limit(SAMPLE_TEXTS // 2) for x in (0, 1)]
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(draw, "doc_id"))
    chosen = drawn[0].union(drawn[1]).withColumn("place", place)
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "place")
    sets, toxic, total = [], [], 0
    for row in texts.mapInArrow(_sets, "toxic int, place int, slots binary").orderBy("place", "toxic").toLocalIterator():
        sets.append(np.frombuffer(row["slots"], np.int32))
        toxic.append(row["toxic"])
        total += len(sets[-1])
        if total > SAMPLE_SLOTS and 0 < sum(toxic) < len(toxic):
            break
    return fit(sets, np.array(toxic))


def rate(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`doc_id`, `score` (0 to 1) and `predicted` (1 from 0.5 on) for each row of
    `docs`.  A null text counts as empty; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text", CHUNK_BYTES):
            score = shared.value.score(texts)
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "score": score, "predicted": (score >= 0.5).astype(np.int32)})

    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return rate(docs, train(docs, labels.where(~held_out))).select("doc_id", held_out.alias("held_out"), "score", "predicted")
