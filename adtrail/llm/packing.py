"""Tokenized documents packed into sequences of bounded length, best fit first.

Pieces are placed in rounds, the longest first.  In a round all pieces of one
length meet all gaps: the gaps are in order of size, the pieces take the
smallest gaps that hold them, and since pieces of one length are
interchangeable, the n-th piece gets the n-th place; then the gaps are updated.
Lengths are at most `capacity`, so the rounds run on counts by length and runs
of equal gaps, which do not grow with the corpus; Spark numbers the pieces of
each length and joins them with the places."""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.numbering import numbered
from adtrail.llm.packets import text_chunks
from adtrail.llm.word_ids import WordIds, spans
from adtrail.scratch import stored

CHUNK_BYTES = 400_000  # text that is encoded at once


@cache
def _encoder(definition: str) -> WordIds:
    return WordIds(definition)


def _pieces(definition, capacity: int, end: int):
    """Each document's ids, closed by `end` and cut into pieces of at most `capacity`."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for rows, texts in text_chunks(batches, "body", CHUNK_BYTES):
            ids, size = encoder.encode(texts)
            ids = np.insert(ids, np.cumsum(size), end)
            n = -(-(size + 1) // capacity)
            doc, piece = np.repeat(np.arange(len(n)), n), spans(np.zeros_like(n), n)
            start, before = piece * capacity, np.cumsum(size + 1) - size - 1
            length = np.minimum(size[doc] + 1 - start, capacity)
            own = (before[doc] + start).tolist()
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": rows.column("doc_id").take(pa.array(doc)),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": length,
                    "ids_crc32": [zlib.crc32(ids[a : a + k]) for a, k in zip(own, length.tolist())],
                }
            )

    return run


def places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, given how many there are.

    Returns (length, first, last, sequence, each, offset): of this length, pieces
    `first` to `last` go to the sequences from `sequence` on, `each` to a
    sequence, from `offset` on."""
    gaps: list[tuple[int, int, int]] = []  # runs of sequences with equal gaps, in order: gap, first sequence, number
    opened, out = 0, []
    for length in sorted(counts, reverse=True):
        left, placed = counts[length], 0
        at = bisect.bisect_left(gaps, (length, -1, 0))
        while left:
            if at < len(gaps):
                gap, first, number = gaps.pop(at)
            else:
                gap, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            each = min(gap // length, left)
            full = min(number, left // each)
            out.append((length, placed, placed + full * each - 1, first, each, capacity - gap))
            placed, left = placed + full * each, left - full * each
            rest = [(gap - each * length, first, full), (gap, first + full, number - full)]
            for run in rest:
                if run[0] and run[2]:
                    bisect.insort(gaps, run)
            at = bisect.bisect_left(gaps, (length, -1, 0))
    return out


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """All documents as pieces of at most `capacity` tokens, in as few sequences as best fit finds.

    A document's ids come from the tokenizer, whose tokens must not span white
    space, and end with the id `end`; a longer document is cut into full pieces
    and a rest.  Returns for each piece `doc_id`, `piece`, `start` (ids before it),
    `length`, `ids_crc32`, `sequence_id` and `offset` in the sequence, where
    pieces leave no gaps.  A null text counts as empty and has the end id alone;
    repeated rows are packed once each; other columns are ignored."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("body"))
    # Stored before they are numbered: two Python steps in one stage would double the workers that hold a tokenizer.
    pieces = stored(texts.mapInArrow(_pieces(definition, capacity, end), "doc_id long, piece int, start long, length long, ids_crc32 long"))
    ranked = numbered(pieces, "length", "rank")
    counts = {r["length"]: r["n"] for r in ranked.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(places(counts, capacity), "length long, first long, last long, sequence long, each long, offset long")
    # One row for each length, of which there are at most `capacity`: small enough to send to all tasks.
    runs = plan.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "last", "sequence", "each", "offset"))).alias("runs"))
    placed = ranked.join(F.broadcast(runs), "length").withColumn("to", F.filter("runs", lambda x: (x["first"] <= F.col("rank")) & (F.col("rank") <= x["last"]))[0])
    nth = F.col("rank") - F.col("to.first")
    return placed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("to.sequence") + F.floor(nth / F.col("to.each"))).alias("sequence_id"),
        (F.col("to.offset") + nth % F.col("to.each") * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
