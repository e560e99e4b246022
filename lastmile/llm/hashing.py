"""Vectorised hashes of symbol sequences: any stretch of a sequence is hashed in constant time."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a finaliser of multiplications and shifts)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = int(BASE)
    inverse = np.uint64(pow(base, -1, 1 << 64))
    up, down = np.full(n, BASE), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class StretchHash:
    """Hashes of stretches ``[start, end)`` of one sequence of 64-bit symbols.

    Equal stretches have equal hashes wherever they stand, in every process.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        up, self.down = _powers(1 << max(16, n.bit_length()))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * up[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """``of`` for the stretch of this length at every position."""
        sums = self.sums
        count = max(len(sums) - length, 0)
        return mix((sums[length:] - sums[:count]) * self.down[:count] + np.uint64(length))


def byte_symbols(raw: np.ndarray) -> np.ndarray:
    """A fixed 64-bit symbol for each byte value."""
    return mix(np.arange(1, 257, dtype=np.uint64) * BASE)[raw]


def range_minimum(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minimum of ``values[first:last]`` for every pair (none may be empty)."""
    width = last - first
    level = np.frexp(width.astype(np.float64))[1] - 1
    out = np.empty(len(first), values.dtype)
    table, step = values, 1
    for k in range(int(level.max(initial=0)) + 1):
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(table[first[at]], table[last[at] - step])
        table, step = np.minimum(table[:-step], table[step:]), 2 * step
    return out
