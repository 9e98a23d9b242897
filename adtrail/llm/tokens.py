"""Token ids of texts, with each distinct word encoded once."""

from __future__ import annotations

from collections.abc import Callable

REMEMBERED = 250_000  # words whose ids a worker keeps


def whole(word: str) -> tuple[str, ...]:
    return (word,)


class WordEncoder:
    """Encodes texts word by word, for tokenizers whose tokens never reach over
    the places at which a text is split.

    `encode` gives the ids of each word as little-endian unsigned 32-bit numbers;
    `parts` may split a word further where the tokenizer does so too."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], parts: Callable[[str], tuple[str, ...]] = whole):
        self.encode_words, self.parts, self.known = encode, parts, {}

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of texts, given as lists of words."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = {word: self.parts(word) for word in set().union(*texts).difference(self.known)}
        parts = list({part for parts in new.values() for part in parts}.difference(self.known))
        self.known.update(zip(parts, self.encode_words(parts)))
        for word, parts in new.items():
            self.known[word] = b"".join([self.known[x] for x in parts])
        return [b"".join([self.known[w] for w in words]) for words in texts]
