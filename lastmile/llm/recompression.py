"""Removal of repeated word passages, routed by names from locally consistent recompression."""

from __future__ import annotations

from itertools import compress

import numpy as np
from pyspark.sql import DataFrame

from lastmile.llm.hashing import BASE, StretchHash, byte_symbols, mix, range_minimum
from lastmile.llm.repeats import Runs, Scheme, digest, remove_repeats

COLUMNS = "n_words long, n_removed long, kept_sha256 string"
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


def remove_repeated_passages(
    documents: DataFrame, words: int = 35, rounds: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """What remains of each document without words covered by a repeated passage of ``words``.

    Words are what stands between ASCII white space. A passage repeats when its words also start
    anywhere else in the corpus, in the same document too; all are judged on the input. Returns
    the id, ``n_words``, ``n_removed`` and ``kept_sha256`` of the kept words, joined by one space.
    A null text has no words, and texts of fewer words are kept whole. Rows that repeat an id
    count as documents of their own. Other columns are ignored.

    In every round of recompression each run of equal names and each chosen pair of neighbours
    gets a name that depends on its content alone, so every task gives equal passages the same
    names inside without asking the others. A window is routed by one of the highest names that
    its own words settle, together with the words around it.
    """
    around = words // 8
    scheme = Scheme(
        name="passages",
        window=words,
        core=2 * around + 1,
        widths=(1,),
        dtype=np.uint64,
        extra=0,
        encode=word_symbols,
        hashed=lambda symbols: symbols,
        cores=lambda values, hashes: named_cores(values, words, around, rounds),
        carried=lambda symbols: StretchHash(symbols).every(words),
        divide=single_windows,
        compare=same_windows,
        finish=_finish,
        columns=COLUMNS,
    )
    return remove_repeats(documents, scheme, id_col, text_col)


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of joined rows start and end; no word crosses into the next row."""
    inside = np.concatenate([[False], ~SPACES[raw], [False]])
    start, end = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = offsets[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]] if len(cut) else cut
    start[cut] = end[cut] = True
    return np.flatnonzero(start), np.flatnonzero(end)


def word_symbols(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit name for each word of joined rows, and where each row's words start."""
    start, end = word_bounds(raw, offsets)
    return StretchHash(byte_symbols(raw)).of(start, end), np.searchsorted(start, offsets)


class Names:
    """One level of recompression: names, where each starts, and the words that settle it."""

    def __init__(self, name: np.ndarray, start: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.name, self.start, self.low, self.high = name, start, low, high

    def joined(self, first: np.ndarray, name: np.ndarray, seen_low: np.ndarray, seen_high: np.ndarray) -> Names:
        """Join the names from each ``first`` up to the next; ``seen_*`` bound what was looked at."""
        return Names(
            name, self.start[first], np.minimum.reduceat(seen_low, first), np.maximum.reduceat(seen_high, first)
        )


def recompress(level: Names) -> Names:
    """Name the runs of equal names, then the chosen pairs of neighbours.

    What a name would look at beyond either end of the words never settles it.
    """
    before, beyond = [-1], [np.iinfo(np.int64).max]
    low = np.concatenate([before, level.low[:-1]])  # a name is told from both neighbours
    high = np.concatenate([level.high[1:], beyond])
    first = np.flatnonzero(np.concatenate([[True], level.name[1:] != level.name[:-1]]))
    size = np.diff(np.append(first, len(level.name))).astype(np.uint64)
    name = np.where(size > 1, mix(level.name[first] + size * BASE), level.name[first])
    runs = level.joined(first, name, low, high)
    opens = (mix(runs.name ^ BASE) & np.uint64(1)).astype(bool)  # may join its right neighbour
    low = np.where(opens, runs.low, np.concatenate([before, runs.low[:-1]]))
    high = np.where(opens, np.concatenate([runs.high[1:], beyond]), runs.high)
    joins = opens[:-1] & ~opens[1:]
    first = np.flatnonzero(np.concatenate([[True], ~joins]))
    name = runs.name[first]
    pair = np.flatnonzero(np.concatenate([joins, [False]])[first])
    left = runs.name[first[pair]]
    name[pair] = mix(left * BASE + runs.name[first[pair] + 1])
    return runs.joined(first, name, low, high)


def named_cores(words: np.ndarray, window: int, around: int, rounds: int) -> np.ndarray:
    """For each window, where the words around its leading name start.

    That is the least of the highest names that are settled inside the window with ``around``
    words on both sides. Single words are always settled, so every window has one.
    """
    at = np.arange(len(words))
    levels = [Names(words, at, at, at + 1)]
    for _ in range(rounds):
        levels.append(recompress(levels[-1]))
    core = np.empty(len(words) - window + 1, np.int64)
    left = np.arange(len(core))
    for level in reversed(levels):
        low = np.minimum(level.low, level.start - around)
        high = np.maximum(level.high, level.start + around + 1)
        first = np.searchsorted(low, left)
        last = np.searchsorted(high, left + window, "right")
        some = first < last
        mask = np.uint64((1 << 22) - 1)
        order = (mix(level.name) & ~mask) | np.arange(len(level.name), dtype=np.uint64)
        least = range_minimum(order, first[some], last[some]) & mask
        core[left[some]] = level.start[least.astype(np.int64)] - around
        left = left[~some]
        if not len(left):
            break
    return core


def single_windows(runs: Runs, window: int, core: int, width: int) -> tuple[np.ndarray, ...]:
    """Every window as a run of its own; the runs carry one name for each window."""
    run = np.repeat(np.arange(len(runs.count)), runs.count)
    first = np.arange(len(run)) - runs.base[run]
    one = np.ones(len(run), np.int64)
    return run, first, one, runs.symbols, runs.symbols, 0 * one


def same_windows(runs: Runs, scheme: Scheme, core: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that occur at two places, by their names."""
    run, first, count, names, *_ = single_windows(runs, scheme.window, core, 1)
    _, kind, copies = np.unique(names, return_inverse=True, return_counts=True)
    again = copies[kind] > 1
    return run[again], first[again], count[again]


def _finish(raw: np.ndarray, gone: np.ndarray) -> dict:
    kept = digest(b" ".join(compress(raw.tobytes().split(), (~gone).tolist())))
    return {"n_words": len(gone), "n_removed": int(gone.sum()), "kept_sha256": kept}
