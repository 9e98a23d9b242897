"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Sets are compared only if they share a PartEnum signature.  Sets are put into
bands of nearly equal size; for each band it is known in how many shingles two
similar sets can differ at most.  The domain of shingles is partitioned into
parts, about a quarter more than there can be differences, so that some parts are
the same in both sets.  The signatures of a set are the hashes of its parts; a set
also signs for the next smaller band, where its smaller partners are.  As several
parts agree, each set can do without its most widely shared signatures, such as
those of a passage that many documents quote.

Equal sets form one class with one representative, which alone is compared."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.llm.components import connected_components
from adtrail.llm.hashing import PrefixHash, mix
from adtrail.llm.packets import in_chunks, in_frames, pack, text_chunks, unpack
from adtrail.llm.passages import CHUNK_BYTES, PACKED_BYTES, Unit, _first_holders
from adtrail.scratch import cut, stored

LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
LEADER_ROUNDS = 2  # rounds that compare with one member per group before all remaining pairs are
PACKED_SIGNATURES = 1 << 18  # signatures that a task collects before it passes them on
BLOCK_SHINGLES = 1 << 18  # shingles of the sets that are compared with others at once


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every distinct shingle, sorted by both."""
    lower = [LOWER[np.frombuffer(x, np.uint8)].tobytes() for x in texts]
    symbols, text = Unit(words=True, window=words, gram=words).symbols(lower)
    hashes = PrefixHash(symbols)
    count = np.bincount(text, minlength=len(texts))
    short = np.flatnonzero((count > 0) & (count < words))
    first = np.cumsum(count) - count
    of, value = short, mix(hashes.of(first[short], first[short] + count[short]))
    if len(symbols) >= words:
        inside = np.flatnonzero(text[: len(text) - words + 1] == text[words - 1 :])
        of, value = np.concatenate([of, text[inside]]), np.concatenate([value, hashes.grams(words)[inside]])
    order = np.lexsort((value, of))
    of, value = of[order], value[order]
    new = np.concatenate([[True], (of[1:] != of[:-1]) | (value[1:] != value[:-1])])[: len(of)]
    return of[new], value[new]


def bands(largest: int, percent: int) -> np.ndarray:
    """Upper ends of the size bands: no set is similar to one two bands away."""
    ends = [0]
    while ends[-1] < largest:
        ends.append((ends[-1] + 1) * 100 // percent)
    return np.array(ends[1:])


def signatures(of: np.ndarray, value: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index and signature of every set given by `shingle_sets`, and how many
    signatures the set can do without in that band: twice the number, plus 1 for the smaller band."""
    out_of, out, out_spare = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.int32)]
    if not len(of):
        return out_of[0], out[0], out_spare[0]
    size = np.bincount(of)
    ends = bands(size.max(), percent)
    own = np.searchsorted(ends, size)
    spread = mix(value + np.uint64(7))
    short = np.zeros(len(size), bool)
    for step in (0, 1):
        band = own - step
        differ = np.where(band >= 0, ends[band] * (100 - percent) // percent, 0)
        parts = differ + 2 + differ // 4
        rows = np.flatnonzero((differ > 0)[of])
        if not len(rows):
            continue
        part = (spread[rows] % parts[of[rows]].astype(np.uint64)).astype(np.int64)
        place = (of[rows].astype(np.int64) << 32) | part
        order = np.argsort(place, kind="stable")
        place = place[order]
        new = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        total = np.add.reduceat(mix(value[rows][order] + np.uint64(11)), new)
        owner = place[new] >> 32
        tag = (band[owner].astype(np.uint64) << np.uint64(32)) | (place[new] & 0xFFFFFFFF).astype(np.uint64)
        out_of.append(owner)
        out.append(mix(total ^ mix(tag + np.uint64(1))))
        spare = np.bincount(owner, minlength=len(size)) - differ - 1
        out_spare.append((2 * np.maximum(spare, 0) + step)[owner].astype(np.int32))
        short |= (differ > 0) & (spare < 0)
    # Two sets may agree only in parts that are empty in both; similar sets also share one of their smallest shingles.
    first = np.searchsorted(of, np.arange(len(size)))
    rank = np.arange(len(of)) - first[of]
    prefix = short[of] & (rank < (size - (size * percent + 99) // 100 + 1)[of])
    return (
        np.concatenate([*out_of, of[prefix]]),
        np.concatenate([*out, mix(value[prefix] + np.uint64(13))]),
        np.concatenate([*out_spare, np.zeros(prefix.sum(), np.int32)]),
    )


def _described(words: int):
    """Size and digest of each document's set."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "body", CHUNK_BYTES):
            of, value = shingle_sets(texts, words)
            size, digest = np.bincount(of, minlength=len(texts)), np.zeros((2, len(texts)), np.uint64)
            for i in range(2):
                np.add.at(digest[i], of, mix(value + np.uint64(17 + i)))
            low, high = digest.view(np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "n_shingles": size, "low": low, "high": high})

    return run


def _signature_packets(words: int, percent: int, buckets: int):
    def packets(doc: np.ndarray, value: np.ndarray, spare: np.ndarray) -> Iterator[pd.DataFrame]:
        later, shared = _first_holders(value, doc)
        route = (value % np.uint64(buckets)).astype(np.int32)
        for settled, rows in ((False, np.flatnonzero(~later)), (True, np.flatnonzero(later))):
            if len(rows):
                bucket = (doc[rows] % buckets).astype(np.int32) if settled else route[rows]
                yield pack(bucket, {"value": value[rows], "doc": doc[rows], "spare": spare[rows], "shared": shared[rows]}).assign(settled=settled)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids, parts, held = batch["body"].tolist(), batch["doc_id"].to_numpy(), [], 0
            for rows in in_chunks(np.array([len(x) for x in texts]), CHUNK_BYTES):
                of, value, spare = signatures(*shingle_sets(texts[rows], words), percent)
                parts.append((ids[rows][of], value, spare))
                held += len(value)
                if held >= PACKED_SIGNATURES or rows.stop == len(texts):
                    yield from packets(*(np.concatenate(x) for x in zip(*parts)))
                    parts, held = [], 0

    return run


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    """The signatures of a bucket that several documents have, one row for each of these."""
    value, doc, shared = unpack(rows["value"], np.uint64), unpack(rows["doc"], np.int64), unpack(rows["shared"], bool)
    _, again = _first_holders(value, doc)
    keep = shared | again
    known = np.isin(value, value[keep])
    return pd.DataFrame({"signature": value[known].view(np.int64), "doc_id": doc[known], "spare": unpack(rows["spare"], np.int32)[known]})


def _rarest(shared: DataFrame) -> DataFrame:
    """`shared` without the most widely shared signatures that each set can do without."""
    holders = shared.groupBy("signature").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("doc_id", F.col("spare") % 2).orderBy(F.desc("n"), "signature"))
    kept = cut(shared.join(holders, "signature").withColumn("place", place).where("place > spare div 2").select("signature", "doc_id"))
    several = kept.groupBy("signature").agg(F.count("*").alias("n")).where("n > 1")
    return cut(kept.join(several.select("signature"), "signature"))


def _sets(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "body", CHUNK_BYTES):
            of, value = shingle_sets(texts, words)
            edges = np.searchsorted(of, np.arange(len(texts) + 1))
            cells = [value[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "shingles": pa.array(cells, pa.binary())})

    return run


def _similar(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                alike.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(alike, pa.bool_())], ["a", "b", "alike"])

    return run


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of `pairs` (a, b) whose sets are similar enough."""
    x = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    judged = pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_similar(percent), "a long, b long, alike boolean")
    return cut(judged.where("alike").select("a", "b"))


def _with_classes(shared: DataFrame, links: DataFrame | None) -> DataFrame:
    """`shared` with the `class` that the links found so far put each document in."""
    if links is None:
        return shared.withColumn("class", F.col("doc_id"))
    found = connected_components(links).withColumnRenamed("id", "doc_id").withColumnRenamed("component_id", "class")
    return shared.join(found, "doc_id", "left").select("signature", "doc_id", F.coalesce("class", "doc_id").alias("class"))


def _joined_classes(rows: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that join the classes of two blocks (or of one with itself), as few as
    do so.  Each set of the first block looks up its shingles in an index of the
    second, which counts what it has in common with every set there at once."""
    ids, classes, own = rows["doc_id"].to_numpy(), rows["class"].to_numpy(copy=True), rows["own"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
    size = np.array([len(x) for x in sets])
    first, second = np.flatnonzero(own == rows["low"].iloc[0]), np.flatnonzero(own == rows["high"].iloc[0])
    if not len(first) or not len(second):
        return []
    values = np.concatenate([sets[i] for i in second])
    order = np.argsort(values, kind="stable")
    values, holder = values[order], np.repeat(second, size[second])[order]
    links = []
    for i in first:
        start = np.searchsorted(values, sets[i], "left")
        n = np.searchsorted(values, sets[i], "right") - start
        common = np.bincount(holder[np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(ids))
        for j in np.flatnonzero((common > 0) & (100 * common >= percent * (size + size[i] - common))):
            if classes[i] != classes[j]:
                links.append((int(ids[i]), int(ids[j])))
                classes[classes == classes[j]] = classes[i]
    return links


def _compared(percent: int):
    """Links between the blocks of each pair; the rows of a pair follow each other."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            low, high = rows["low"].to_numpy(), rows["high"].to_numpy()
            edges = np.flatnonzero((low[1:] != low[:-1]) | (high[1:] != high[:-1])) + 1
            links = [x for a, b in zip([0, *edges[:-1]], edges) for x in _joined_classes(rows.iloc[a:b], percent)]
            rest = rows.iloc[edges[-1] if len(edges) else 0 :]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")
        if rest is not None and len(rest):
            yield pd.DataFrame(_joined_classes(rest, percent), columns=["a", "b"], dtype="int64")

    return run


def _links_between_classes(open_: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all classes with similar members among sharers of a signature.

    Thousands of sets can share signatures and lie just below the threshold, so
    that all their pairs must be looked at.  Documents are put into blocks by the
    signature that most others share with them; a set travels once to each block
    it shares a signature with, not once to each partner."""
    groups = open_.groupBy("signature").agg(F.count("*").alias("n"), F.min("class").alias("x"), F.max("class").alias("y")).where("x <> y")
    mixed = cut(open_.join(groups.select("signature", "n"), "signature"))
    homes = mixed.groupBy("doc_id", "class").agg(F.max(F.struct("n", "signature"))["signature"].alias("home"))
    homes = cut(homes.join(sets.select("doc_id", (F.length("shingles") / 8).alias("size")), "doc_id"))
    pieces = homes.groupBy("home").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("pieces"))
    block = F.xxhash64("home", F.pmod(F.xxhash64("doc_id"), F.col("pieces")))
    blocks = cut(homes.join(pieces, "home").select("doc_id", "class", block.alias("own")))
    placed = mixed.select("signature", "doc_id").join(blocks, "doc_id")
    meeting = placed.select("signature", F.col("own").alias("other")).distinct()
    visits = placed.join(meeting, "signature").select(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "doc_id", "class").distinct()
    rows = visits.join(sets, "doc_id").repartition("low", "high").sortWithinPartitions("low", "high")
    return cut(rows.mapInPandas(_compared(percent), "a long, b long"))


def near_duplicates(
    docs: DataFrame, percent: int = 80, words: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The class of near-duplicates of each document: `doc_id`, `n_shingles` (size of
    its set) and `component_id`, the smallest id it is linked to, directly or not.

    Texts are lower-cased (A-Z) and split at ASCII white space; a set holds the
    distinct runs of `words` words, or the whole text if it has fewer.  Documents
    link when their sets have at least `percent` % in common.  Null and blank texts
    have empty sets and link with nothing.  Other columns are ignored; rows with
    a null id are left out, and rows that repeat an id and its text come back once
    for each."""
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("body"),
    ).where(F.col("doc_id").isNotNull())
    described = cut(texts.mapInArrow(_described(words), "doc_id long, n_shingles long, low long, high long"))
    classes = described.where("n_shingles > 0").groupBy("low", "high", "n_shingles").agg(F.min("doc_id").alias("first"))
    members = cut(described.join(classes, ["low", "high", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")))
    copies = stored(members.where("doc_id <> first").select("doc_id"))
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = cut(
        texts.join(copies, "doc_id", "left_anti")
        .mapInArrow(
            in_frames(_signature_packets(words, percent, buckets), "body", PACKED_BYTES),
            "bucket int, value binary, doc binary, spare binary, shared binary, settled boolean",
        )
        .groupBy("bucket")
        .applyInPandas(_shared, "signature long, doc_id long, spare int")
    )
    shared = _rarest(shared)
    sets = cut(texts.join(stored(shared.select("doc_id").distinct()), "doc_id", "left_semi").mapInArrow(_sets(words), "doc_id long, shingles binary"))

    links = None
    for turn in range(LEADER_ROUNDS):
        # One member of each group is compared with those of other classes; each of these takes the one it shares most signatures with.
        open_ = _with_classes(shared, links)
        leader = open_.groupBy("signature").agg(F.min(F.struct(F.xxhash64(F.lit(turn), "class").alias("h"), F.xxhash64(F.lit(turn), "doc_id").alias("g"), "class", "doc_id")).alias("l"))
        pairs = open_.join(leader, "signature").where("class <> l.class").select(F.col("l.doc_id").alias("a"), F.col("doc_id").alias("b"))
        pairs = pairs.groupBy("a", "b").count().groupBy("b").agg(F.max(F.struct("count", "a"))["a"].alias("a"))
        new = _alike(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), sets, percent)
        links = new if links is None else links.union(new)
    links = links.union(_links_between_classes(_with_classes(shared, links), sets, percent))
    found = connected_components(links).withColumnRenamed("id", "first")
    return members.join(found, "first", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "first").alias("component_id"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate class over all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
