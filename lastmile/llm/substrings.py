"""Removal of byte strings that occur more than once, judged by a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from lastmile.llm.arrays import ragged
from lastmile.llm.hashing import StretchHash, byte_symbols, mix
from lastmile.llm.repeats import Runs, Scheme, digest, remove_repeats

COLUMNS = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def remove_repeated_strings(
    documents: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """What remains of each document without bytes covered by a repeated string of ``length``.

    A string repeats when it starts anywhere else in the corpus, in the same document too;
    matches never cross documents, and all are judged on the input. Returns the id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed stretches) and ``kept_sha256`` of the remaining
    bytes. A null text counts as empty, and texts shorter than ``length`` are kept whole. Rows
    that repeat an id count as documents of their own. Other columns are ignored.
    """
    places = max(length // 2, 1)  # where a core may stand in a window
    scheme = Scheme(
        name="substrings",
        window=length,
        core=length - places + 1,
        widths=(max(places // 8, 1), 1),
        dtype=np.uint8,
        extra=length - 1,
        encode=lambda raw, offsets: (raw, offsets),
        hashed=byte_symbols,
        cores=lambda values, hashes: least_cores(hashes, length, length - places + 1),
        carried=lambda raw: raw,
        divide=longer_cores,
        compare=expand_intervals,
        finish=_finish,
        columns=COLUMNS,
    )
    return remove_repeats(documents, scheme, id_col, text_col)


def least_cores(hashes: StretchHash, window: int, core: int) -> np.ndarray:
    """For each window, where its first stretch of ``core`` symbols with the least hash starts."""
    values = hashes.every(core)
    n, width = len(values), window - core + 1
    low = np.uint64((1 << 22) - 1)
    values = (values & ~low) | np.arange(n, dtype=np.uint64)
    padded = np.full(-(-n // width) * width, ~np.uint64(0))
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    forth = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(back[: n - width + 1], forth[width - 1 : n]) & low).astype(np.int64)


def cells(runs: Runs, window: int, core: int, width: int) -> tuple[np.ndarray, ...]:
    """Divide runs by where the core stands in the window, ``width`` places at a time.

    All windows of a cell share a longer core, ``window - width + 1`` symbols. Gives the run of
    each cell, its first window and window count, and where its core starts in the symbols.
    """
    places, found = window - core + 1, []
    for low in range(0, places, width):
        high = min(low + width, places) - 1
        first = np.maximum(runs.offset - high, 0)
        last = np.minimum(runs.offset - low, runs.count - 1)
        run = np.flatnonzero(first <= last)
        found.append((run, first[run], (last - first + 1)[run], (runs.base + runs.offset - low)[run]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def longer_cores(runs: Runs, window: int, core: int, width: int) -> tuple[np.ndarray, ...]:
    """Parts of runs whose windows share a core of ``window - width + 1`` bytes, and its hash."""
    run, first, count, start = cells(runs, window, core, width)
    hashes = StretchHash(byte_symbols(runs.symbols))
    begin = runs.base[run] + first
    offset = start - begin
    span = mix(hashes.of(begin, begin + count + window - 1) + offset.astype(np.uint64))
    return run, first, count, hashes.of(start, start + window - width + 1), span, offset


def expand_intervals(runs: Runs, scheme: Scheme, core: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that occur at two places, found on the transform of the runs' symbols.

    Runs are divided so that the windows of a part share all but a few symbols; the shared
    stretch becomes one symbol, which leaves short strings for the transform.
    """
    width = scheme.widths[0]
    run, first, count, start = cells(runs, scheme.window, core, width)
    shared = scheme.window - width + 1
    _, name, copies = np.unique(
        StretchHash(scheme.hashed(runs.symbols)).of(start, start + shared), return_inverse=True, return_counts=True
    )
    use = copies[name] > 1
    run, first, count, start, name = run[use], first[use], count[use], start[use], name[use]
    begin = runs.base[run] + first
    left, right = start - begin, begin + count - 1 + scheme.window - start - shared
    size = left + right + 2  # with the shared symbol and a mark at the end
    end = np.cumsum(size)
    text = np.empty(end[-1] if len(end) else 0, np.int64)
    head = end - size
    text[ragged(head, left)] = runs.symbols[ragged(begin, left)]
    text[head + left] = 256 + name
    text[ragged(head + left + 1, right)] = runs.symbols[ragged(start + shared, right)]
    text[end - 1] = 256 + len(copies) + np.arange(len(end))
    again = repeated_starts(text, width)
    part = np.repeat(np.arange(len(size)), count)
    place = ragged(np.zeros(len(count), np.int64), count)
    hit = again[head[part] + place]
    part, place = part[hit], place[hit]
    return run[part], first[part] + place, np.ones(len(part), np.int64)


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` symbols from each position also start at another position.

    ``text`` holds strings that each end with a symbol of their own. Sorted suffixes begin with
    equal symbols up to their common prefix. Rows of the transform are extended backward by the
    symbol before them, breadth first: where suffixes part after ``k`` symbols, the suffixes one
    symbol longer part after ``k + 1``. So common prefixes come out by increasing value, and the
    expansion stops at ``length``; borders not reached by then lie inside a repeated string.
    """
    n = len(text)
    if not n:
        return np.zeros(0, bool)
    order, rank = _suffix_order(text)
    before = rank[order - 1]  # row of the suffix that is one symbol longer
    by_symbol = np.argsort(before)
    symbol = text[order - 1][by_symbol]
    same = np.flatnonzero(symbol[1:] == symbol[:-1]) + 1
    row, previous, longer = by_symbol[same], by_symbol[same - 1], before[by_symbol[same]]
    border = np.ones(n + 1, bool)  # between a row and the row above it: known to part
    first = text[order]
    border[1:n] = first[1:] != first[:-1]
    for _ in range(length - 1):
        known = np.cumsum(border[:n], dtype=np.int32)
        parts = known[row] > known[previous]
        border[longer[parts]] = True
        row, previous, longer = row[~parts], previous[~parts], longer[~parts]
    again = np.empty(n, bool)
    again[order] = ~border[:n] | ~border[1:]
    return again


def _suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the sorted suffixes and each position's rank, by doubling sorted lengths."""
    n = len(text)
    _, rank = np.unique(text, return_inverse=True)
    rank = rank.astype(np.int64)
    step = 1
    while True:
        longer = np.zeros(n, np.int64)
        longer[: n - step] = rank[step:] + 1 if step < n else 0
        pair = rank * (n + 1) + longer
        order = np.argsort(pair)
        pair = pair[order]
        new = np.concatenate([[0], np.cumsum(pair[1:] != pair[:-1])])
        rank[order] = new
        if new[-1] == n - 1:
            return order, rank
        step *= 2


def _finish(raw: np.ndarray, gone: np.ndarray) -> dict:
    edges = np.diff(gone.astype(np.int8), prepend=0)
    return {
        "n_bytes": len(raw),
        "n_removed": int(gone.sum()),
        "n_spans": int((edges == 1).sum()),
        "kept_sha256": digest(raw[~gone].tobytes()),
    }
