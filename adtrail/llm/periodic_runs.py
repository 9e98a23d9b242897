"""Runs of words that repeat with a period, such as stuck generators leave behind.

A run of period q that lasts four periods has the same words q apart over at least
three of them, so some multiple of 3q lies in that stretch.  For each q only these
grid points are tried, n log n of them for n words.  Where the words agree, a
run-length grammar of the texts tells how far they go on agreeing to both sides."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.hashing import PrefixHash, mix
from adtrail.llm.packets import in_chunks
from adtrail.llm.passages import word_edges
from adtrail.llm.recompression import Grammar

CHUNK_BYTES = 4_000_000  # of texts that share a grammar
SHORTEST, PERIODS = 6, 4  # words and periods that a run lasts at least
RUNS = "array<struct<start: long, length: long, period: long>>"


def word_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, start, end and smallest period of each run, by text, start and then period.

    `words` holds a value for each word and `text` the ascending number of its text;
    runs end with their text."""
    count = np.bincount(text) if len(text) else np.zeros(1, np.int64)
    if count.max() < SHORTEST:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    # A symbol found nowhere else stands around each text.
    first = np.cumsum(count + 1) - count
    at = np.arange(len(words)) + text + 1
    symbols = np.zeros(len(words) + len(count) + 1, np.int64)
    symbols[at] = np.unique(words, return_inverse=True)[1]
    edge = np.append(first - 1, len(symbols) - 1)
    symbols[edge] = symbols.max() + 1 + np.arange(len(edge))
    symbols = np.unique(symbols, return_inverse=True)[1]
    owner = np.zeros(len(symbols), np.int64)
    owner[at] = text

    grid, period = [], []
    for q in range(1, count.max() // PERIODS + 1):
        step = (PERIODS - 1) * q
        same = np.flatnonzero(symbols[: len(symbols) - q : step] == symbols[q::step]) * step
        same = same[(owner[same] == owner[same + q]) & (count[owner[same]] >= PERIODS * q)]
        if len(same):
            grid.append(same)
            period.append(np.full(len(same), q))
    if not grid:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    grid, period = np.concatenate(grid), np.concatenate(period)
    grammar, last = Grammar(symbols), len(symbols) - 1
    stop = grid + period + grammar.common(grid, grid + period)
    start = grid + 1 - grammar.mirrored().common(last - grid, last - grid - period)
    long = stop - start >= np.maximum(SHORTEST, PERIODS * period)
    start, stop, period = start[long], stop[long], period[long]
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    # A stretch has each multiple of its smallest period too.
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    start, stop, period = start[new], stop[new], period[new]
    order = np.lexsort((period, start))
    of = owner[start[order]]
    return of, start[order] - first[of], stop[order] - first[of], period[order]


def _collapsed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["body"].tolist()
        for rows in in_chunks(np.array([len(x) for x in texts]), CHUNK_BYTES):
            chunk = texts[rows]
            joined = np.frombuffer(b" ".join(chunk), np.uint8)
            begin, end = word_edges(joined)
            ends = np.cumsum([len(x) + 1 for x in chunk])
            text = np.searchsorted(ends, begin, "right")
            count = np.bincount(text, minlength=len(chunk))
            first = np.cumsum(count) - count
            of, start, stop, period = word_runs(mix(PrefixHash(joined).of(begin, end)), text)
            gone = np.zeros(len(begin) + 1, np.int64)
            np.add.at(gone, first[of] + start + period, 1)
            np.add.at(gone, first[of] + stop, -1)
            gone = np.cumsum(gone) > 0
            edges, runs, kept = np.searchsorted(of, np.arange(len(chunk) + 1)), [], []
            for i, body in enumerate(chunk):
                words, part = body.split(), slice(edges[i], edges[i + 1])
                if part.start < part.stop:
                    words = [w for w, x in zip(words, gone[first[i] :].tolist()) if not x]
                kept.append(b" ".join(words))
                spans = zip(start[part].tolist(), (stop - start)[part].tolist(), period[part].tolist())
                runs.append([{"start": a, "length": n, "period": q} for a, n, q in spans])
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[rows], "n_words": count, "runs": runs, "collapsed": kept})


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The periodic runs of each text, and the text with each run cut to its first period.

    Words are what stands between ASCII white space.  A run is a stretch of words
    that are the same `period` words apart, with no smaller such period, at least six
    words and four periods long, and longer on neither side.  Returns for each row
    `doc_id`, `n_words`, `runs` (`start` in words from 0, `length`, `period`; by start,
    then period) and `collapsed`, the kept words joined by single spaces, as
    bytes.  A null text counts as empty; ids may be null or repeated; other columns
    are ignored."""
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("body"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(_collapsed, f"doc_id {kind}, n_words long, runs {RUNS}, collapsed binary")


def run_digests(docs: DataFrame) -> DataFrame:
    """`collapse_runs` in one short row per text: the number of runs, the longest one
    (ties: the smallest start, then period) and digests of all runs and of what is left."""
    found = collapse_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    line = lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))
    length = -F.col("longest.shorter")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
