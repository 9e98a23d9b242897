"""Language identification with character models of interpolated Kneser-Ney.

Each language has a model of order four over letters and word gaps.  Runs of
characters are 64-bit keys; the entries of all languages stand side by side, so
that one search serves them all.  A text gets the language with the lowest
cross-entropy per character.

The models are tables, as the number of different runs grows with the corpus.
Texts are dealt into parts of bounded size, and each part is joined with the log
probabilities of just those runs that occur in it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.packets import in_chunks
from adtrail.scratch import stored

ORDER, BITS = 4, 16
DISCOUNT = 0.75
START, GAP = 1, 32  # symbols before a text and between words; letters are greater
CHUNK_CHARS = 1_000_000
PART_CHARS = 16_000_000  # texts that share one table of log probabilities
UNKNOWN = "und"
SHORT_ROOM = 4.0  # added to the limit of cross-entropy, divided by the root of the text's length


@cache
def _letters() -> np.ndarray:
    """The symbol of every code point: itself if a letter, folded to 16 bits, else a gap."""
    codes = np.arange(0x110000)
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    symbols = np.where(letter, np.maximum(codes % 0xFFFF, GAP + 1), GAP).astype(np.uint16)
    symbols[START] = START
    return symbols


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text index and key of each run of `ORDER` symbols that ends in the text;
    neighbouring gaps count as one."""
    joined = [chr(START) * (ORDER - 1) + x.lower() + " " for x in texts]
    codes = _letters()[np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), np.uint32)]
    of = np.repeat(np.arange(len(texts), dtype=np.int32), [len(x) for x in joined])
    kept = np.concatenate([[True], (codes[1:] != GAP) | (codes[:-1] != GAP)])
    codes, of = codes[kept], of[kept]
    if len(codes) < ORDER:
        return np.empty(0, np.int32), np.empty(0, np.uint64)
    key = np.zeros(len(codes) - ORDER + 1, np.uint64)
    for i in range(ORDER):
        key <<= np.uint64(BITS)
        key |= codes[i : len(codes) - ORDER + 1 + i]
    whole = of[: len(key)] == of[ORDER - 1 :]
    return of[ORDER - 1 :][whole], key[whole]


def _texts_by(column: str, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, list[str]]]:
    """Each value of `column` in a batch with its texts, a chunk at a time: a batch may
    hold thousands of long texts, and only those of a chunk become strings at once."""
    for batch in batches:
        values, text = batch.column(column).dictionary_encode(), batch.column("text")
        value, sizes = values.indices.to_numpy(), pc.utf8_length(text).to_numpy()
        for i, name in enumerate(values.dictionary.to_pylist()):
            rows = np.flatnonzero(value == i)
            for part in in_chunks(sizes[rows], CHUNK_CHARS):
                yield name, text.take(pa.array(rows[part])).to_pylist()
        del batch, text  # before the next one is read


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, texts in _texts_by("lang", batches):
        key, count = np.unique(grams(texts)[1], return_counts=True)
        yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(key)), "gram": key.view(np.int64), "n": count})


@dataclass
class LanguageModels:
    """For each order from one on, a table of all runs: `gram` and, per language, its count `n`."""

    langs: list[str]
    levels: list[DataFrame]
    symbols: int = 0
    limit: float = np.inf

    @staticmethod
    def fit(counts: DataFrame) -> LanguageModels:
        """Models from the counts (lang, gram, n) of the highest order; the lower
        orders count in how many different runs a gram continues."""
        counts = stored(counts)
        langs = [r[0] for r in counts.select("lang").distinct().orderBy("lang").collect()]
        if not langs:
            return LanguageModels([], [])
        own = [F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)).cast("double") for x in langs]
        levels = [stored(counts.groupBy("gram").agg(F.array(*own).alias("n")))]
        for order in range(ORDER - 1, 0, -1):
            levels.insert(0, stored(levels[0].groupBy(_suffix(order).alias("gram")).agg(_kinds(langs).alias("n"))))
        return LanguageModels(langs, levels, levels[0].count())

    def log_probabilities(self, grams: DataFrame) -> DataFrame:
        """`gram` and `logs`: the log probability of the last symbol of each different
        `gram` (of the highest order) after the others, per language."""
        each = range(len(self.langs))
        for order, level in enumerate(self.levels, 1):
            contexts = level.groupBy(_context().alias("context")).agg(F.array(*[F.sum(F.col("n")[i]) for i in each]).alias("total"), _kinds(self.langs).alias("kinds"))
            rows = grams.select(_suffix(order).alias("gram")).distinct().join(level, "gram", "left")
            rows = rows.withColumn("context", _context()).join(contexts if order > 1 else F.broadcast(contexts), "context", "left")
            if order > 1:
                rows = rows.withColumn("shorter", _suffix(order - 1)).join(lower, "shorter")
            probs = []
            for i in each:
                n, total, kinds = F.coalesce(F.col("n")[i], F.lit(0.0)), F.col("total")[i], F.col("kinds")[i]
                rest = F.col("lower")[i] if order > 1 else F.lit(1 / (self.symbols + 1))
                probs.append(F.when(total > 0, (F.greatest(n - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * rest) / total).otherwise(rest))
            lower = rows.select(F.col("gram").alias("shorter"), F.array(*probs).alias("lower"))
        logs = F.array(*[F.log(F.col("lower")[i]).cast("float") for i in each])
        return lower.select(F.col("shorter").alias("gram"), logs.alias("logs"))


def _suffix(order: int) -> Column:
    """The last `order` symbols of `gram`."""
    return F.col("gram") if order == ORDER else F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1))


def _context() -> Column:
    """All symbols of `gram` but the last."""
    return F.shiftrightunsigned("gram", BITS)


def _kinds(langs: list[str]) -> Column:
    """Per language, the number of different runs."""
    return F.array(*[F.sum((F.col("n")[i] > 0).cast("double")) for i in range(len(langs))])


def entropies(texts: list[str], keys: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per symbol of each text and language, and the number of symbols.
    `keys` holds all runs of the texts in order, `logs` their log probabilities."""
    total, length = np.zeros((len(texts), logs.shape[1])), np.zeros(len(texts), np.int64)
    for part in in_chunks(np.array([len(x) for x in texts]), CHUNK_CHARS):
        of, key = grams(texts[part])
        letters = np.bincount(of, (key & np.uint64(0xFFFF)) > GAP, part.stop - part.start) > 0
        new = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
        if len(of):
            found = logs[np.searchsorted(keys, key.view(np.int64))]
            total[part.start + of[new]] = np.add.reduceat(found, new, dtype=np.float64)
        length[part] = np.where(letters, np.bincount(of, minlength=part.stop - part.start), 0)
    return -total / np.maximum(length, 1)[:, None], length


def _grams_of_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in _texts_by("part", batches):
        key = np.unique(grams(texts)[1]).view(np.int64)
        yield pa.RecordBatch.from_pydict({"part": np.full(len(key), part, np.int32), "gram": key})


def _rated(langs: list[str]):
    names = np.array(langs, object)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, keys, logs = None, [], []
        for batch in batches:
            number, is_text = batch.column("part").to_numpy(), batch.column("gram").is_null().to_numpy(zero_copy_only=False)
            turn = np.flatnonzero((number[1:] != number[:-1]) | (is_text[1:] != is_text[:-1])) + 1
            for start, stop in zip([0, *turn.tolist()], [*turn.tolist(), len(number)]):
                rows = batch.slice(start, stop - start)
                if stop > start and number[start] != now:
                    now, keys, logs = number[start], [], []
                if stop > start and not is_text[start]:
                    keys.append(rows.column("gram").to_numpy())
                    logs.append(rows.column("logs").flatten().to_numpy().reshape(-1, len(names)))
                elif stop > start:
                    keys, logs = [np.concatenate(keys)], [np.concatenate(logs)]
                    for part in in_chunks(pc.utf8_length(rows.column("text")).to_numpy(), CHUNK_CHARS):
                        yield rate(rows.slice(part.start, part.stop - part.start), keys[0], logs[0])

    def rate(rows: pa.RecordBatch, keys: np.ndarray, logs: np.ndarray) -> pa.RecordBatch:
        entropy, length = entropies(rows.column("text").to_pylist(), keys, logs)
        best, some = entropy.argmin(axis=1), length > 0
        least = entropy[np.arange(len(best)), best]
        share = 1 / np.exp((least[:, None] - entropy) * np.minimum(length, 50)[:, None]).sum(axis=1)
        own = [e[langs.index(x)] if x in langs else None for e, x in zip(entropy, rows.column("lang").to_pylist())]
        columns = {
            "doc_id": rows.column("doc_id"),
            "lang_pred": pa.array(np.where(some, names[best], UNKNOWN), pa.string()),
            "score": pa.array(np.where(some, share, 0.0)),
            "least": pa.array(least),
            "own": pa.array(own, pa.float64()),
            "length": pa.array(length),
            "text_hash": rows.column("text_hash"),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def _ratings(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """For each row of `texts` (doc_id, text, lang): the most likely language and its
    score, the cross-entropy in it (`least`) and in `lang` (`own`), the number of
    symbols and a hash of the text."""
    chars = texts.select(F.sum(F.char_length("text"))).first()[0] or 0
    parts = chars // PART_CHARS + 1
    texts = texts.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")).withColumn("text_hash", F.xxhash64("text"))
    asked = stored(texts.select("part", "text").mapInArrow(_grams_of_parts, "part int, gram long").distinct())
    tables = asked.join(models.log_probabilities(asked), "gram")
    # The runs of a part come before its texts, in order.
    dealt = tables.unionByName(texts, allowMissingColumns=True).repartitionById(parts, "part").sortWithinPartitions("part", F.col("gram").asc_nulls_last())
    kind = texts.schema["doc_id"].dataType.simpleString()
    return dealt.mapInArrow(_rated(models.langs), f"doc_id {kind}, lang_pred string, score double, least double, own double, length long, text_hash long")


def _fit(known: DataFrame) -> LanguageModels:
    return LanguageModels.fit(known.mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _limit(ratings: DataFrame) -> float:
    """Half above the median cross-entropy of the labelled texts.  Copies count as
    one text, so that a text with many of them does not decide for the others."""
    each = ratings.where("own is not null and length >= 100").groupBy("text_hash").agg(F.min("own").alias("own"))
    usual = each.select(F.percentile_approx("own", 0.5)).first()[0]
    return np.inf if usual is None else 1.5 * usual


def train(docs: DataFrame) -> LanguageModels:
    """Models of the languages in `docs` (text, lang); rows with a null do not count.

    All texts also calibrate the rejection: a text is foreign if its cross-entropy
    is more than half above the median of theirs, copies counted once."""
    known = docs.select("text", "lang").where("text is not null and lang is not null")
    models = _fit(known)
    if models.langs:
        models.limit = _limit(_ratings(known.dropDuplicates().withColumn("doc_id", F.lit(0)), models))
    return models


def identify(docs: DataFrame, models: LanguageModels, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`doc_id`, `lang_pred`, `score` and `accepted` for each row of `docs`, which is
    read several times and has to stay the same.

    The score, from 0 to 1, is the predicted language's share of the likelihood,
    as if of at most 50 symbols.  A text is rejected if it has no letters (then
    `lang_pred` is `und` and the score 0) or if its cross-entropy is far beyond that
    of known texts; short texts are given more room.  Other columns are ignored."""
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.lit(None).cast("string").alias("lang"))
    if not models.langs:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    return _accepted(_ratings(texts, models), models.limit)


def _accepted(ratings: DataFrame, limit: float) -> DataFrame:
    near = F.col("least") <= limit + SHORT_ROOM / F.sqrt(F.greatest("length", F.lit(1)))
    return ratings.select("doc_id", "lang_pred", "score", ((F.col("length") > 0) & near).alias("accepted"))


def learn_and_identify(docs: DataFrame, known: Column | None = None) -> DataFrame:
    """As `identify`, with models of those rows of `docs` (doc_id, text, lang) for which
    `known` holds, or of all.  The texts are rated once, for the limit and the result."""
    lang = F.col("lang") if known is None else F.when(known, F.col("lang"))
    labelled = docs.select("doc_id", "text", lang.alias("lang"))
    models = _fit(labelled.select("text", "lang").where("text is not null and lang is not null"))
    if not models.langs:
        return identify(docs, models)
    ratings = stored(_ratings(labelled.withColumn("text", F.coalesce("text", F.lit(""))), models))
    return _accepted(ratings, _limit(ratings))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = learn_and_identify(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
