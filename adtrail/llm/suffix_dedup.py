"""Removal of long byte strings that an earlier document already holds.

Candidate passages come from `passages`.  Inside a bucket their suffixes are put
in order by a merge sort that compares two suffixes with prefix hashes: a binary
search finds the length of their common extension, and the byte after it
decides.  Neighbours with a common extension of the full window are compared
byte by byte, so that a hash collision removes nothing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.hashing import PrefixHash
from adtrail.llm.passages import Unit, merged, repeated_spans

LEAD = 16  # bytes by which suffixes are grouped before the merge sort
VERIFIED_AT_ONCE = 1 << 14


class SuffixSorter:
    """Orders suffixes of `text` by their first `window` bytes, ties by `owner`."""

    def __init__(self, text: np.ndarray, window: int, owner: np.ndarray):
        self.text, self.window, self.owner, self.hash = text, window, owner, PrefixHash(text)
        self.whole = self.hash.grams(window)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes `a` and `b`, up to the window."""
        length = np.full(len(a), self.window)
        differ = np.flatnonzero(self.whole[a] != self.whole[b])
        a, b = a[differ], b[differ]
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.window - 1)
        for _ in range(self.window.bit_length()):
            mid = (low + high + 1) // 2
            same = self.hash.of(a, a + mid) == self.hash.of(b, b + mid)
            low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
        length[differ] = low
        return length

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix `a` comes before suffix `b`."""
        n = self.common(a, b)
        whole = n == self.window
        x, y = self.text[a + np.where(whole, 0, n)], self.text[b + np.where(whole, 0, n)]
        tie = (self.owner[a] < self.owner[b]) | ((self.owner[a] == self.owner[b]) & (a < b))
        return np.where(whole, tie, x < y)

    def sort(self, suffix: np.ndarray, block: np.ndarray) -> np.ndarray:
        """`suffix` in order within each block; `block` holds ascending numbers.

        All merges of a round run together: each suffix finds its place in the
        neighbouring run by binary search."""
        first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        size = np.diff(np.append(first, len(block)))
        base, room = np.repeat(first, size), np.repeat(size, size)
        rank, width = np.arange(len(suffix)) - base, 1
        while width < size.max(initial=0):
            open_ = np.flatnonzero(room > width)
            own, at, end = rank[open_] // width, base[open_], room[open_]
            low = np.minimum((own ^ 1) * width, end)
            left, high = low.copy(), np.minimum(low + width, end)
            mine = suffix[open_]
            while len(todo := np.flatnonzero(low < high)):
                mid = (low[todo] + high[todo]) // 2
                smaller = self.before(suffix[at[todo] + mid], mine[todo])
                low[todo], high[todo] = np.where(smaller, mid + 1, low[todo]), np.where(smaller, high[todo], mid)
            place = at + own // 2 * 2 * width + rank[open_] % width + (low - left)
            suffix = suffix.copy()
            suffix[place] = mine
            width *= 2
        return suffix

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the first `window` bytes are the same: by hash, then byte by byte."""
        same = self.whole[a] == self.whole[b]
        step, likely = np.arange(self.window), np.flatnonzero(same)
        for i in range(0, len(likely), VERIFIED_AT_ONCE):
            part = likely[i : i + VERIFIED_AT_ONCE]
            same[part] = (self.text[a[part, None] + step] == self.text[b[part, None] + step]).all(axis=1)
        return same

    def first_equal(self, suffix: np.ndarray, passage: np.ndarray) -> np.ndarray:
        """For each suffix, the first one of its passage with the same window."""
        order = np.lexsort((self.whole[suffix], passage))
        ranked, within, whole = suffix[order], passage[order], self.whole[suffix[order]]
        new = np.concatenate([[True], (within[1:] != within[:-1]) | (whole[1:] != whole[:-1])])
        first = ranked[new][np.cumsum(new) - 1]
        out = np.empty_like(suffix)
        out[order] = np.where(self.equal(first, ranked), first, ranked)
        return out


def suffix_matcher(window: int):
    """Finds, for each passage, the windows that a smaller document holds."""

    def match(passages: list[bytes], owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size = np.array([len(x) for x in passages])
        text, of = np.frombuffer(b"".join(passages), np.uint8), np.repeat(np.arange(len(size)), size)
        origin = np.cumsum(size) - size
        every = np.flatnonzero(np.arange(len(text)) - origin[of] <= size[of] - window)
        sorter, first = SuffixSorter(text, window, owner[of]), every
        # The windows of a passage share an anchor; where they are many, the text has a short
        # period and few different windows.  Each of these is sorted once, for all its repeats.
        periodic = np.flatnonzero(size[of[every]] >= 2 * window)
        if len(periodic):
            first = every.copy()
            first[periodic] = sorter.first_equal(every[periodic], of[every[periodic]])
        suffix = every[first == every]
        lead = np.zeros((2, len(suffix)), np.uint64)
        for i in range(min(LEAD, window)):
            lead[i // 8] = (lead[i // 8] << np.uint64(8)) | text[suffix + i]
        order = np.lexsort((lead[1], lead[0]))
        new = np.concatenate([[True], (lead[:, order[1:]] != lead[:, order[:-1]]).any(axis=0)])
        block = np.cumsum(new) - 1
        several = np.flatnonzero(np.bincount(block)[block] > 1)
        if not len(several):
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        ranked = sorter.sort(suffix[order][several], block[several])
        run = np.concatenate([[True], ~sorter.equal(ranked[:-1], ranked[1:])])
        smallest = owner[of[ranked]][run][np.cumsum(run) - 1]
        hit = np.sort(ranked[smallest < owner[of[ranked]]])
        if len(periodic):
            hit = every[np.isin(first, hit)]
        edge = np.concatenate([[True], (hit[1:] != hit[:-1] + 1) | (of[hit[1:]] != of[hit[:-1]])])[: len(hit)]
        low, high = hit[edge], hit[np.append(edge[1:], True)[: len(hit)]]
        return of[low], low - origin[of[low]], high - origin[of[low]]

    return match


def _cut(characters: bool):
    return lambda batches: _pieces_left(batches, characters)


def _pieces_left(batches: Iterable[pa.RecordBatch], characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column("spans")
        edges, start, stop = spans.offsets.to_numpy(), spans.values.field("start").to_numpy(), spans.values.field("stop").to_numpy()
        kept, total, removed, runs = [], [], [], []
        for i, body in enumerate(batch.column("body")):
            text, part = body.as_py(), slice(edges[i], edges[i + 1])
            low, high = merged(start[part], np.minimum(stop[part], len(text)))
            pieces = [text[a:b] for a, b in zip([0, *high.tolist()], [*low.tolist(), len(text)])]
            kept.append("".join([x.decode(errors="ignore") for x in pieces]) if characters else b"".join(pieces))
            total.append(len(text))
            removed.append(len(text) - sum(map(len, pieces)))
            runs.append(len(low))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.string() if characters else pa.binary()), *(pa.array(x, pa.int64()) for x in (total, removed, runs))],
            ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
        )


def remove_repeated_bytes(
    docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text", characters: bool = False
) -> DataFrame:
    """Each document without the bytes that a `window`-byte string covers which
    also starts in a document with a smaller id.

    Returns `doc_id`, the remaining bytes as `kept`, and the numbers of bytes,
    removed bytes and removed stretches.  With `characters`, `kept` is text, without
    the characters that lost some of their bytes.  Strings never cross documents and are
    judged on the input, not on what is left.  A null text counts as empty and
    is returned so; other columns are ignored.  Ids name texts: rows that repeat
    an id and its text get the same result, rows with a null id are left out."""
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("body"),
    ).where(F.col("doc_id").isNotNull())
    found = repeated_spans(texts, Unit(words=False, window=window, gram=max(1, window * 2 // 5)), suffix_matcher(window))
    kind = "string" if characters else "binary"
    return found.mapInArrow(_cut(characters), f"doc_id long, kept {kind}, n_bytes long, n_removed long, n_spans long")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document after repeated 50-byte strings are removed, as a digest."""
    left = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
