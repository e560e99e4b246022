"""Benchmark passages in documents, by Wu-Manber search over words."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastmile.llm.arrays import carry
from lastmile.session import stage

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
RESULT = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"


class WindowSearch:
    """Finds every occurrence of many word sequences in a text.

    For sequences of one length the search looks at the two words that would end a match. A
    shift table says how far the end must move before these words can stand in any sequence, so
    most of a text is skipped; where the shift is zero, the sequences ending in these words are
    compared directly.
    """

    def __init__(self, windows: Iterable[tuple[tuple[bytes, ...], str | None]]):
        self.tables: dict[int, tuple[dict, dict]] = {}
        for window, item in windows:
            size = len(window)
            shift, ending = self.tables.setdefault(size, ({}, {}))
            for end in range(min(2, size), size + 1):
                block = window[max(end - 2, 0) : end]
                shift[block] = min(shift.get(block, size), size - end)
            ending.setdefault(window[-2:], {}).setdefault(window, set()).add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """Start, end and items of each occurrence."""
        for size, (shift, ending) in self.tables.items():
            block, end, n = min(2, size), size, len(words)
            furthest = size - block + 1
            while end <= n:
                last = tuple(words[end - block : end])
                step = shift.get(last, furthest)
                if step:
                    end += step
                    continue
                window = tuple(words[end - size : end])
                items = ending.get(last, {}).get(window)
                if items is not None:
                    yield end - size, end, items
                end += 1


def item_windows(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    """All windows of ``size`` words; the whole text if it has fewer."""
    words = words_of(text)
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    share: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = 16 << 20,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Which words of each document lie in a window of a benchmark item.

    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z lower-cased. A
    window is ``window`` words in a row of an item, or a shorter item as a whole. Returns per
    document the id, ``n_words``, ``n_hit`` (words inside occurrences), ``n_items`` and
    ``items_sha256`` (the items found, sorted as strings, comma-joined) and ``contaminated``
    (a hit, and at least ``share`` of the words). Null and wordless texts have no words and hit
    nothing; items without an id can hit but are not listed. Other columns are ignored, but
    for those of ``keep``, which come back in the struct ``kept``.

    Tasks get the benchmark in blocks of about ``block_bytes`` of text. What one block finds is
    written before the next is read, so no process ever holds more than one of them.
    """
    carried, kept = carry(keep, text_col)
    docs = documents.select(
        F.col(id_col).alias("_id"),
        *carried,
        F.col(text_col).cast("string").alias("_text"),
        F.lit(None).cast("array<long>").alias("_hits"),
        F.lit(None).cast("array<string>").alias("_items"),
    )
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    given, result = docs.columns[: -2 if text_col in keep else -3], StructType.fromDDL(RESULT)
    for k in range(blocks):
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()]
        search = _searching(rows, window)
        if k < blocks - 1:
            docs = stage(docs.mapInArrow(search, docs.schema), "llm/benchmark-hits")
    judged = docs.mapInArrow(lambda it: _judge(search(it), share, given), StructType([*docs.select(*given).schema.fields, *result.fields]))
    return judged.select(F.col("_id").alias(id_col), *result.names, *kept)


def _searching(items: list[tuple[str | None, str | None]], window: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = WindowSearch((w, item) for item, text in items for w in item_windows(text, window))
        for batch in batches:
            hits, found = batch.column("_hits").to_pylist(), batch.column("_items").to_pylist()
            for row, text in enumerate(batch.column("_text")):
                ranges, names = hits[row] or [], set(found[row] or ())
                for start, end, of in finder.find(words_of(text.as_py())):
                    ranges += [start, end]
                    names |= of - {None}
                hits[row], found[row] = ranges, list(names)
            state = [pa.array(hits, pa.list_(pa.int64())), pa.array(found, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *state], batch.schema.names)

    return search


def _judge(batches: Iterator[pa.RecordBatch], share: float, given: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, hit, items = [], [], batch.column("_items").to_pylist()
        for text, ranges in zip(batch.column("_text"), batch.column("_hits").to_pylist(), strict=True):
            counts.append(len(words_of(text.as_py())))
            reached = total = 0
            pairs = sorted(zip((ranges or [])[::2], (ranges or [])[1::2], strict=True))
            for start, end in pairs:
                total += max(0, end - max(start, reached))
                reached = max(reached, end)
            hit.append(total)
        names = [",".join(sorted(x or [])) for x in items]
        yield pa.RecordBatch.from_arrays(
            [
                *batch.select(given).columns,
                pa.array(counts, pa.int64()),
                pa.array(hit, pa.int64()),
                pa.array([len(x or []) for x in items], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in names]),
                pa.array([h > 0 and h * 1000 >= round(share * 1000) * n for h, n in zip(hit, counts, strict=True)]),
            ],
            [*given, *(c.split()[0] for c in RESULT.split(", "))],
        )
