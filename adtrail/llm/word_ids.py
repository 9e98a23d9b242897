"""Token ids of many texts at once, for tokenizers whose tokens end at white space.

Words are told apart by a 64-bit hash and their ids gathered by index, so that
only a word that is new to the worker costs a call of the tokenizer.  A known word
takes some 30 bytes, whatever its length."""

from __future__ import annotations

import numpy as np

from adtrail.llm.hashing import PrefixHash, mix

REMEMBERED = 2_000_000  # words whose ids a worker keeps
GROUP = 1_000  # words that are encoded as one text

_CODES = np.arange(256)
SPACE = np.isin(_CODES, [0x20, 0x0A])
UPPER = (_CODES >= 0x41) & (_CODES <= 0x5A)
LETTER = UPPER | ((_CODES >= 0x61) & (_CODES <= 0x7A))
MARK = (_CODES > 0x20) & (_CODES < 0x7F) & ~LETTER & ~((_CODES >= 0x30) & (_CODES <= 0x39)) & (_CODES != 0x27)  # no apostrophe


def spans(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, … (`size` of them) of each span, one span after the other."""
    before = np.cumsum(size) - size
    return np.repeat(first - before, size) + np.arange(size.sum())


class WordIds:
    """Encodes texts with one tokenizer and remembers its words."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        # Fewer words are distinct where the tokenizer ignores case and sets marks apart.
        self.plain = len({tuple(x.ids) for x in self._batch(["Word,&& Word.", "word ,&& word ."])}) == 1
        self._forget()

    def _batch(self, texts: list[str]):
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _forget(self) -> None:
        self.hashes, self.first, self.size, self.ids = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, "<u4")

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in some order, the order, and the number of ids of each word in it.

        Words of letters end with a token that closes a word, so that many can be
        encoded as one text and told apart again."""
        letters = [i for i, x in enumerate(words) if x.isalpha()]
        groups = [letters[at : at + GROUP] for at in range(0, len(letters), GROUP)]
        ids, order, size = [np.empty(0, "<u4")], [], [np.empty(0, np.int64)]
        for group in groups:
            found = np.array(self._batch([" ".join([words[i] for i in group])])[0].ids, "<u4")
            ends = np.flatnonzero(self.last[found]) + 1
            if len(ends) == len(group):
                ids.append(found)
                order += group
                size.append(np.diff(ends, prepend=0))
        rest = sorted(set(range(len(words))).difference(order))
        found = [x.ids for x in self._batch([words[i] for i in rest])]
        ids += [np.array(x, "<u4") for x in found]
        return np.concatenate(ids), np.array(order + rest, np.int64), np.concatenate([*size, np.array([len(x) for x in found], np.int64)])

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, order, size = self._encoded(words)
        first = len(self.ids) + np.cumsum(size) - size
        sort = np.argsort(order)  # `hashes` are in order themselves
        place = np.searchsorted(self.hashes, hashes)
        self.hashes, self.ids = np.insert(self.hashes, place, hashes), np.concatenate([self.ids, ids])
        self.first, self.size = np.insert(self.first, place, first[sort]), np.insert(self.size, place, size[sort])

    def _missing(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that are not known."""
        if not len(self.hashes):
            return np.arange(len(hashes))
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.flatnonzero(self.hashes[place] != hashes)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of UTF-8 texts, one text after the other, and the number of ids of each."""
        joined = b" ".join([*texts, b""])
        data = np.frombuffer(joined, np.uint8)
        follows = np.append(data[1:], np.uint8(0x20))
        inside, begins = ~SPACE[data], np.ones(len(data), bool)
        begins[1:] = ~inside[:-1]
        if self.plain and b"<|" not in joined:  # which opens special tokens, where case and marks count
            begins[1:] |= MARK[data[1:]] & LETTER[data[:-1]]
            data = data + np.uint8(32) * (UPPER[data] & (follows < 128))  # a combining accent may follow from 128 on
            joined = data.tobytes()
        start = np.flatnonzero(inside & begins)
        stop = np.flatnonzero(inside & np.append(begins[1:] | ~inside[1:], True)) + 1
        hashes, sample, word = np.unique(mix(PrefixHash(data).of(start, stop) + (stop - start).astype(np.uint64)), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        new = self._missing(hashes)
        if len(new):
            cuts = zip(start[sample[new]].tolist(), stop[sample[new]].tolist())
            self._learn(hashes[new], [joined[a:b].decode("utf-8", "replace") for a, b in cuts])
        known = np.searchsorted(self.hashes, hashes)
        size = self.size[known][word]
        ids = self.ids[spans(self.first[known][word], size)]
        ends = np.cumsum([len(x) + 1 for x in texts])
        until = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(start, ends)]
        return ids, np.diff(until, prepend=0)
