"""Removal of long word sequences that an earlier document already holds.

The documents are their own reference.  Candidate passages come from `passages`,
which deals them into reference shards; a suffix automaton is built over the
passages of a shard, and those passages are streamed through it.  The matching
statistic at a word is the length of the longest reference string that ends
there; where it reaches the window, the automaton tells the smallest document
that holds the window."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.passages import Unit, merged, repeated_spans


class SuffixAutomaton:
    """All word sequences of the added passages, each with its smallest owner."""

    def __init__(self) -> None:
        self.length, self.link, self.owner = [0], [-1], [None]
        self.step: list[dict[bytes, int]] = [{}]

    def _state(self, length: int, link: int, step: dict[bytes, int], owner: int | None) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        self.owner.append(owner)
        return len(self.length) - 1

    def _target(self, state: int, word: bytes) -> int:
        """The state for `word` after `state`, split off if it also stands for longer strings."""
        length, link, step = self.length, self.link, self.step
        old = step[state][word]
        if length[old] == length[state] + 1:
            return old
        new = self._state(length[state] + 1, link[old], dict(step[old]), None)
        link[old] = new
        while state >= 0 and step[state].get(word) == old:
            step[state][word] = new
            state = link[state]
        return new

    def add(self, words: list[bytes], owner: int) -> None:
        last, length, link, step, owners = 0, self.length, self.link, self.step, self.owner
        for word in words:
            if word in step[last]:
                last = self._target(last, word)
            else:
                state, new = last, self._state(length[last] + 1, 0, {}, None)
                while state >= 0 and word not in step[state]:
                    step[state][word] = new
                    state = link[state]
                if state >= 0:
                    link[new] = self._target(state, word)
                last = new
            if owners[last] is None or owner < owners[last]:
                owners[last] = owner

    def close(self) -> None:
        """Hands each owner on to the shorter strings that end in the same places."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            to, own = self.link[state], self.owner[state]
            if to > 0 and (self.owner[to] is None or own < self.owner[to]):
                self.owner[to] = own

    def owners(self, words: list[bytes], window: int) -> Iterator[int | None]:
        """For each word: the smallest owner of the `window` words that end there;
        None while the matching statistic is below the window."""
        state, matched, length, link, step = 0, 0, self.length, self.link, self.step
        for word in words:
            while state and word not in step[state]:
                state = link[state]
                matched = length[state]
            state = step[state].get(word, 0)
            matched = matched + 1 if state else 0
            while state and length[link[state]] >= window:
                state = link[state]
                matched = length[state]
            yield self.owner[state] if matched >= window else None


def automaton_matcher(window: int):
    """Finds, for each passage, the windows that a smaller document holds."""

    def match(passages: list[bytes], owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        automaton, owners, found = SuffixAutomaton(), owner.tolist(), []
        for text, mine in zip(passages, owners):
            automaton.add(text.split(), mine)
        automaton.close()
        for i, (text, mine) in enumerate(zip(passages, owners)):
            for end, first in enumerate(automaton.owners(text.split(), window)):
                if first is not None and first < mine:
                    at = end - window + 1
                    if found and found[-1][0] == i and found[-1][2] == at - 1:
                        found[-1][2] = at
                    else:
                        found.append([i, at, at])
        return tuple(np.array(found, np.int64).reshape(-1, 3).T)

    return match


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column("spans")
        edges, start, stop = spans.offsets.to_numpy(), spans.values.field("start").to_numpy(), spans.values.field("stop").to_numpy()
        kept, total, removed = [], [], []
        for i, body in enumerate(batch.column("body")):
            words, part = body.as_py().split(), slice(edges[i], edges[i + 1])
            low, high = merged(start[part], np.minimum(stop[part], len(words)))
            left = [w for a, b in zip([0, *high.tolist()], [*low.tolist(), len(words)]) for w in words[a:b]]
            kept.append(b" ".join(left))
            total.append(len(words))
            removed.append(len(words) - len(left))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            ["doc_id", "kept", "n_words", "n_removed"],
        )


def remove_repeated_words(docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document without the words that a window of `window` words covers which
    also starts in a document with a smaller id.

    Words stand between ASCII white space and are compared as they are.  Returns
    `doc_id`, the remaining words joined by one space as `kept` (UTF-8 bytes), and
    the numbers of words and removed words.  Windows never cross documents and
    are judged on the input.  A null text has no words; other columns are
    ignored.  Ids name texts: rows that repeat an id and its text get the same
    result, rows with a null id are left out."""
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("body"),
    ).where(F.col("doc_id").isNotNull())
    found = repeated_spans(texts, Unit(words=True, window=window, gram=max(1, window // 3)), automaton_matcher(window))
    return found.mapInArrow(_cut, "doc_id long, kept binary, n_words long, n_removed long")


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document after repeated 13-word windows are removed, as a digest."""
    left = remove_repeated_words(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
