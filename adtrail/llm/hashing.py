"""Polynomial prefix hashes over numpy arrays.

The hash of `symbols[i:i+n]` is a difference of two prefix sums, scaled back by
the inverse power at `i`, all modulo 2**64; any substring costs two lookups."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
KEPT_POWERS = 1 << 20
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse; only short runs are kept in memory."""
    if n <= KEPT_POWERS and _powers:
        return _powers[0][:n], _powers[1][:n]
    made = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        p = np.full(max(n, KEPT_POWERS), base, np.uint64)
        p[0] = 1
        made.append(np.multiply.accumulate(p))
    if n <= KEPT_POWERS:
        _powers[:] = made
    return made[0][:n], made[1][:n]


class PrefixHash:
    """Prefix hashes of one symbol array."""

    def __init__(self, symbols: np.ndarray):
        up, self.down = powers(len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hashes of the substrings `start:stop`."""
        return (self.sums[stop] - self.sums[start]) * self.down[start]

    def grams(self, n: int) -> np.ndarray:
        """Mixed hashes of all substrings of length `n`, by start."""
        return mix((self.sums[n:] - self.sums[:-n]) * self.down[: len(self.sums) - n])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each window of `width` values."""
    low, span = values, 1
    while span * 2 <= width:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    return np.minimum(low[: len(low) - (width - span)], low[width - span :]) if width > span else low
