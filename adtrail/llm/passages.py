"""Passages that occur in several documents, found without comparing documents.

A window is `window` consecutive symbols (bytes or words) of one document.  The
smallest gram hash inside a window is its anchor; neighbouring windows mostly
share one, so a document yields an anchor for every few symbols, and equal
windows have equal anchors wherever they stand.  The work runs in four steps:

1. Anchors are dealt out by hash; those seen in one document only are dropped.
2. The passages around the others are cut from the texts and dealt out again.
3. A matcher, given all passages of a bucket, decides which windows also occur
   in a document with a smaller id.
4. The covered stretches return to their documents.

A passage that a third of all documents hold would overload one task, so each
task settles repeats among its own documents first and passes on only the first
holder; a key then meets at most one holder from each task.

Different passages around one common phrase share its anchor too, and their number
grows with the corpus.  Where an anchor is crowded, its passages are taken apart:
each window is dealt out by a hash of its own, so that equal windows still meet."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.hashing import PrefixHash, mix, sliding_min
from adtrail.llm.packets import in_chunks, pack, unpack, unpack_bytes
from adtrail.scratch import stored

CHUNK_BYTES = 900_000
PACKED_BYTES = 8_000_000  # text whose anchors a task collects before it passes them on
BLOCK_WINDOWS = 1 << 19
ROUTES = 1 << 31  # anchors are told apart by so many routes when they are counted
CROWDED = 10_000  # runs of windows with one anchor, beyond which its windows are dealt out singly
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: Given the distinct passages of a bucket and the smallest document of each: the passage,
#: first window and last window of every stretch whose windows a smaller document holds.
Matcher = Callable[[list[bytes], np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def word_edges(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in an array of bytes."""
    inside = np.concatenate([[False], ~WHITE[text], [False]])
    turn = np.flatnonzero(inside[1:] != inside[:-1])
    return turn[::2], turn[1::2]


@dataclass(frozen=True)
class Unit:
    """What a window counts: bytes, or words between white space."""

    words: bool
    window: int
    gram: int

    def symbols(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """A number for each symbol, and the index of its text."""
        sizes = np.array([len(x) for x in texts])
        if not self.words:
            return np.frombuffer(b"".join(texts), np.uint8), np.repeat(np.arange(len(texts)), sizes)
        joined = np.frombuffer(b" ".join(texts), np.uint8)
        start, stop = word_edges(joined)
        return mix(PrefixHash(joined).of(start, stop)), np.searchsorted(np.cumsum(sizes + 1), start, "right")

    def cut(self, text: bytes, start: np.ndarray, count: np.ndarray) -> list[bytes]:
        """The passages of `count` windows from window `start` on."""
        stop = start + count + self.window - 1
        if self.words:
            first, last = word_edges(np.frombuffer(text, np.uint8))
            start, stop = first[start], last[stop - 1]
        return [text[a:b] for a, b in zip(start.tolist(), stop.tolist())]

    def digests(self, passage: bytes) -> list[bytes]:
        """A digest of each window of a passage; white space between words does not count."""
        symbols = passage.split() if self.words else passage
        windows = (symbols[i : i + self.window] for i in range(len(symbols) - self.window + 1))
        return [blake2b(b" ".join(x) if self.words else x, digest_size=16).digest() for x in windows]


def anchors(unit: Unit, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text index, anchor hash, first window and number of windows of each run
    of neighbouring windows with one anchor."""
    symbols, text = unit.symbols(texts)
    origin = np.searchsorted(text, np.arange(len(texts)))
    found = []
    for at in range(0, len(symbols) - unit.window + 1, BLOCK_WINDOWS):
        part = slice(at, at + BLOCK_WINDOWS + unit.window - 1)
        low = sliding_min(PrefixHash(symbols[part]).grams(unit.gram), unit.window - unit.gram + 1)
        here = text[part]
        whole = np.flatnonzero(here[: len(low)] == here[unit.window - 1 :])
        if len(whole):
            value = low[whole]
            new = np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (whole[1:] != whole[:-1] + 1)]))
            count = np.diff(np.append(new, len(whole)))
            found.append((here[whole[new]], value[new], at + whole[new], count))
    if not found:
        return tuple(np.empty(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    owner, value, start, count = (np.concatenate(x) for x in zip(*found))
    return owner, value, start - origin[owner], count


PACKET = "bucket int, route binary, value binary, doc binary, start binary, count binary, repeated binary, settled boolean"
PASSAGES = "bucket int, doc binary, start binary, count binary, size binary, text binary, settled boolean, single boolean"
SPANS = "doc_id long, start long, stop long"


def _first_holders(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each record: whether a smaller document has its key too, and whether
    any other document has."""
    order = np.lexsort((doc, key))
    k, d = key[order], doc[order]
    new = np.concatenate([[True], k[1:] != k[:-1]])
    group = np.cumsum(new) - 1
    behind = d != d[new][group]
    later, shared = np.empty(len(key), bool), np.empty(len(key), bool)
    later[order], shared[order] = behind, (np.bincount(group, behind) > 0)[group]
    return later, shared


def _anchor_packets(unit: Unit, buckets: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(batch.column("doc_id").to_numpy(), kind="stable")
            sizes = pc.binary_length(batch.column("body")).to_numpy()[order]
            for part in in_chunks(sizes, PACKED_BYTES):
                for rows in packets(batch, order[part], sizes[part]):
                    yield pa.RecordBatch.from_pandas(rows, preserve_index=False)

    def packets(batch: pa.RecordBatch, order: np.ndarray, sizes: np.ndarray) -> Iterator[pd.DataFrame]:
        ids, parts = batch.column("doc_id").to_numpy()[order], []
        for rows in in_chunks(sizes, CHUNK_BYTES):  # only the texts of a chunk become Python objects at once
            owner, value, start, count = anchors(unit, batch.column("body").take(pa.array(order[rows])).to_pylist())
            parts.append((ids[rows][owner], value, start, count))
        doc, value, start, count = (np.concatenate(x) for x in zip(*parts))
        del parts
        if not len(doc):
            return
        later, shared = _first_holders(value, doc)
        route = (value % np.uint64(ROUTES)).astype(np.int32)
        for settled, rows in ((False, np.flatnonzero(~later)), (True, np.flatnonzero(later))):
            if len(rows):
                # The upper 48 bits tell anchors of one bucket apart; a chance match is found out when passages are compared.
                digest = np.zeros(len(rows), np.uint64) if settled else value[rows]
                yield pack(
                    ((doc if settled else route)[rows] % buckets).astype(np.int32),
                    {
                        "route": route[rows],
                        "value": digest.view(np.uint8).reshape(-1, 8)[:, 2:],
                        "doc": doc[rows],
                        "start": start[rows].astype(np.int32),
                        "count": count[rows].astype(np.int32),
                        "repeated": shared[rows],
                    },
                ).assign(settled=settled)

    return run


def _repeated_anchors(rows: pd.DataFrame) -> pd.DataFrame:
    """The anchors of a bucket that several documents have."""
    out = []
    for settled, part in rows.groupby("settled"):
        doc, repeated = unpack(part["doc"], np.int64), unpack(part["repeated"], bool)
        if not settled:
            value = np.zeros((len(doc), 8), np.uint8)
            value[:, :6] = unpack(part["value"], np.uint8).reshape(-1, 6)
            value = value.view(np.uint64).ravel()
            order = np.argsort(value, kind="stable")
            new = np.flatnonzero(np.concatenate([[True], value[order][1:] != value[order][:-1]]))
            several = np.minimum.reduceat(doc[order], new) != np.maximum.reduceat(doc[order], new)
            several |= np.logical_or.reduceat(repeated[order], new)
            repeated = np.empty(len(doc), bool)
            repeated[order] = np.repeat(several, np.diff(np.append(new, len(doc))))
        columns = {k: unpack(part[k], np.int32)[repeated] for k in ("route", "start", "count")}
        out.append(pd.DataFrame({"doc_id": doc[repeated], **columns}))
    return pd.concat(out)


def _single_windows(unit: Unit, texts: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Digest, document and number of each window of the passages `texts`."""
    known: dict[bytes, list[bytes]] = {}
    each = [known[x] if x in known else known.setdefault(x, unit.digests(x)) for x in texts]
    times = np.array([len(x) for x in each], np.int64)
    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return [x for part in each for x in part], np.repeat(doc, times), (np.repeat(start, times) + step).astype(np.int32)


def _passage_packets(unit: Unit, buckets: int, crowded: Broadcast[np.ndarray]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = batch.column("doc_id").to_numpy(), batch.column("runs")
            edges, fields = runs.offsets.to_numpy(), runs.values
            route, start, count = (fields.field(k).to_numpy() for k in ("route", "start", "count"))
            texts: list[bytes] = []
            for i, body in enumerate(batch.column("body")):
                part = slice(edges[i], edges[i + 1])
                texts += unit.cut(body.as_py(), start[part].astype(np.int64), count[part])
            doc = np.repeat(ids, np.diff(edges))
            route, start, count = (x[edges[0] : edges[-1]] for x in (route, start, count))
            split = np.isin(route, crowded.value)
            yield from emit([texts[i] for i in np.flatnonzero(~split)], doc[~split], start[~split], count[~split], route[~split])
            if split.any():
                # Equal passages go by their first holder before they are taken apart.
                open_, later = first_holders(texts := [texts[i] for i in np.flatnonzero(split)], doc := doc[split])
                start, count = start[split], count[split]
                yield from settled_rows(doc[later], start[later], count[later])
                digests, doc, start = _single_windows(unit, [texts[i] for i in open_], doc[open_], start[open_])
                yield from emit(digests, doc, start, np.ones(len(doc), np.int32), np.fromiter(map(crc32, digests), np.int64, len(digests)), True)

    def first_holders(texts: list[bytes], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first: dict[bytes, int] = {}
        for text, owner in zip(texts, doc.tolist()):
            if first.setdefault(text, owner) > owner:
                first[text] = owner
        later = np.fromiter((first[x] for x in texts), np.int64, len(texts)) != doc
        return np.flatnonzero(~later), np.flatnonzero(later)

    def settled_rows(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> Iterator[pa.RecordBatch]:
        # They meet nothing any more, so that all can go to one bucket.
        yield from packets(np.repeat(doc[:1], len(doc)), doc, start, count, [b""] * len(doc), True, False)

    def emit(texts: list[bytes], doc: np.ndarray, start: np.ndarray, count: np.ndarray, route: np.ndarray, single: bool = False) -> Iterator[pa.RecordBatch]:
        open_, later = first_holders(texts, doc)
        yield from packets(route[open_], doc[open_], start[open_], count[open_], [texts[i] for i in open_], False, single)
        yield from settled_rows(doc[later], start[later], count[later])

    def packets(route: np.ndarray, doc: np.ndarray, start: np.ndarray, count: np.ndarray, texts: list[bytes], settled: bool, single: bool) -> Iterator[pa.RecordBatch]:
        if len(doc):
            size = np.array([len(x) for x in texts], np.int32)
            packed = pack((route % buckets).astype(np.int32), {"doc": doc, "start": start, "count": count, "size": size, "text": texts})
            yield pa.RecordBatch.from_pandas(packed.assign(settled=settled, single=single), preserve_index=False)

    return run


def _covered(unit: Unit, matcher: Matcher):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (settled, single), part in rows.groupby(["settled", "single"]):
            doc = unpack(part["doc"], np.int64)
            start, count = (unpack(part[k], np.int32).astype(np.int64) for k in ("start", "count"))
            if settled:
                out.append((doc, start, start + count))
                continue
            joined, stop = unpack_bytes(part["text"]), np.cumsum(unpack(part["size"], np.int32))
            number: dict[bytes, int] = {}
            at = np.fromiter(
                (number.setdefault(joined[a:b], len(number)) for a, b in zip([0, *stop[:-1].tolist()], stop.tolist())),
                np.int64,
                len(stop),
            )
            owner = np.full(len(number), np.iinfo(np.int64).max)
            np.minimum.at(owner, at, doc)
            later = doc != owner[at]
            out.append((doc[later], start[later], (start + count)[later]))
            if single:
                continue
            # Of equal passages only the first holder is open: the matcher looks for its windows in the others.
            passage, low, high = matcher(list(number), owner)
            mine = np.flatnonzero(~later)
            mine = mine[np.argsort(at[mine], kind="stable")]
            left, right = np.searchsorted(at[mine], passage), np.searchsorted(at[mine], passage, "right")
            times = right - left
            holder = mine[np.repeat(left, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
            out.append((doc[holder], start[holder] + np.repeat(low, times), start[holder] + np.repeat(high, times) + 1))
        doc, start, stop = (np.concatenate(x) for x in zip(*out))
        return pd.DataFrame({"doc_id": doc, "start": start, "stop": stop + unit.window - 1})

    return run


def repeated_spans(texts: DataFrame, unit: Unit, matcher: Matcher) -> DataFrame:
    """`texts` (doc_id, body) with a column `spans`: the stretches `start:stop`, in
    symbols, whose windows also start in a document with a smaller id.  Stretches
    may overlap and are in no order; null where there is none."""
    buckets = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = stored(
        texts.mapInArrow(_anchor_packets(unit, buckets), PACKET)
        .groupBy("bucket")
        .applyInPandas(_repeated_anchors, "doc_id long, route int, start int, count int")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("route", "start", "count")).alias("runs"))
    )
    met = runs.select(F.explode("runs.route").alias("route")).groupBy("route").count().where(F.col("count") > CROWDED)
    crowded = texts.sparkSession.sparkContext.broadcast(np.array([r["route"] for r in met.collect()], np.int32))
    spans = (
        texts.join(runs.hint("shuffle_hash"), "doc_id")
        .mapInArrow(_passage_packets(unit, buckets, crowded), PASSAGES)
        .groupBy("bucket")
        .applyInPandas(_covered(unit, matcher), SPANS)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    return texts.join(spans.hint("shuffle_hash"), "doc_id", "left")


def merged(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching stretches joined, in order."""
    order = np.argsort(start, kind="stable")
    start, stop = start[order], np.maximum.accumulate(stop[order])
    new = np.flatnonzero(np.concatenate([[True], start[1:] > stop[:-1]])) if len(start) else np.empty(0, np.int64)
    return start[new], stop[np.append(new[1:], len(start)) - 1] if len(start) else stop
