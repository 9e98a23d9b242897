"""A run-length grammar of a sequence, by recompression.

Two steps alternate.  Block compression replaces each maximal repetition of one
symbol by a new symbol; pair compression divides the symbols into left and right
ones and replaces each left one followed by a right one.  Equal substrings are
parsed alike but for their edges, so their common extension is found by climbing
the levels while the symbols agree and descending to where they differ."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from adtrail.llm.hashing import mix

TOP = 64  # symbols at which compression ends


@dataclass
class Level:
    """The symbols of a level and how the next one groups them into phrases."""

    symbols: np.ndarray
    phrase: np.ndarray  # of each symbol, numbered from the left
    first: np.ndarray  # symbol of each phrase, and the number of symbols at the end
    blocks: bool  # phrases repeat one symbol; else they are pairs and single symbols

    def mirrored(self) -> Level:
        n = len(self.symbols)
        return Level(self.symbols[::-1], len(self.first) - 2 - self.phrase[::-1], n - self.first[::-1], self.blocks)


def _grouped(symbols: np.ndarray, new: np.ndarray, name: np.ndarray, blocks: bool) -> tuple[Level, np.ndarray]:
    """The level whose phrases begin where `new` says, and the next level's symbols."""
    first = np.append(np.flatnonzero(new), len(symbols))
    return Level(symbols, np.cumsum(new) - 1, first, blocks), np.unique(name, return_inverse=True)[1]


def _blocks(symbols: np.ndarray) -> tuple[Level, np.ndarray] | None:
    new = np.concatenate([[True], symbols[1:] != symbols[:-1]])
    if new.all():
        return None
    start = np.flatnonzero(new)
    return _grouped(symbols, new, symbols[start] * (len(symbols) + 1) + np.diff(np.append(start, len(symbols))), True)


def _pairs(symbols: np.ndarray, turn: int) -> tuple[Level, np.ndarray]:
    """With no two neighbours alike, some division pairs up a good part of them."""
    while True:
        right = (mix(symbols.astype(np.uint64) + np.uint64(turn << 40)) & np.uint64(1)).astype(bool)
        up, down = ~right[:-1] & right[1:], right[:-1] & ~right[1:]
        second = np.concatenate([[False], up if up.sum() >= down.sum() else down])
        if second.any():
            break
        turn += 1
    start = np.flatnonzero(~second)
    paired = np.append(second, False)[start + 1]
    other = np.where(paired, np.append(symbols, 0)[start + 1] + 1, 0)
    return _grouped(symbols, ~second, symbols[start] * (len(symbols) + 2) + other, False)


class Grammar:
    """Levels over `symbols`: whole numbers below their count, of which the first
    and the last occur nowhere else."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        while len(symbols) > TOP:
            if blocks := _blocks(symbols):
                self.levels.append(blocks[0])
                symbols = blocks[1]
            if len(symbols) > TOP:
                level, symbols = _pairs(symbols, len(self.levels))
                self.levels.append(level)
        self.top = symbols

    def mirrored(self) -> Grammar:
        """The grammar of the sequence read backwards."""
        other = Grammar.__new__(Grammar)
        other.levels, other.top = [x.mirrored() for x in self.levels], self.top[::-1]
        return other

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols from `i` on equal those from `j` on; no `i` equals its `j`."""
        a, b = i.copy(), j.copy()
        reached, rising = np.full(len(i), len(self.levels)), np.arange(len(i))
        for height, level in enumerate(self.levels):
            x, y = a[rising], b[rising]
            p, q = level.phrase[x], level.phrase[y]
            # Where a phrase has begun before, its rest is compared by itself.  Equal symbols then
            # leave equal rests, unless one block is longer and the extension ends with the other.
            inside = np.flatnonzero((level.first[p] != x) | (level.first[q] != y))
            u, v = x[inside], y[inside]
            rest = level.first[p[inside] + 1] - u, level.first[q[inside] + 1] - v
            step = np.where(level.symbols[u] == level.symbols[v], np.minimum(*rest), 0)
            x[inside], y[inside] = u + step, v + step
            a[rising], b[rising] = x, y
            ends = inside[(step == 0) | (rest[0] != rest[1])]
            reached[rising[ends]] = height
            rising = np.delete(rising, ends)
            a[rising], b[rising] = level.phrase[a[rising]], level.phrase[b[rising]]
        while len(rising := rising[self.top[a[rising]] == self.top[b[rising]]]):
            a[rising] += 1
            b[rising] += 1
        for height in range(len(self.levels) - 1, -1, -1):
            level, falling = self.levels[height], np.flatnonzero(reached > height)
            p, q = a[falling], b[falling]
            x, y = level.first[p], level.first[q]
            shared = np.minimum(level.first[p + 1] - x, level.first[q + 1] - y) if level.blocks else 1
            step = np.where(level.symbols[x] == level.symbols[y], shared, 0)
            a[falling], b[falling] = x + step, y + step
        return a - i
