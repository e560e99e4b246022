"""Main text of web pages: blocks are cut by the markup and labelled by a recurrent network."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.block_labeller import BlockLabeller
from lastmile.llm.page_layouts import MAIN, example_page

# Elements without text for readers, and elements that do not end a block.
UNSEEN = "script|style|title|noscript|template|svg|math|iframe|object|textarea|select|canvas|audio|video"
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_BLOCK = "p"  # an open paragraph ends where the next block starts
# Quotes only count behind an equals sign. A tag that nothing closes takes the rest of the page, as
# in browsers, so that each character is read a fixed number of times.
ATTRIBUTES = r"""(?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+"""
# Only svg and math can close themselves; in other elements, HTML ignores the slash.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/]){ATTRIBUTES}(?<=/)>"
    rf"|<({UNSEEN})(?=[\s/>]){ATTRIBUTES}(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*+)({ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")  # eight digits are beyond all characters already
PATHS, WORDS = 384, 64
INPUTS = PATHS + WORDS + 4


def page_blocks(html: str) -> list[tuple[str, int, float]]:
    """Text, element path and share of link text of each block, in page order.

    A path is a number whose bits are the inputs that its elements set, so deep nesting costs no
    more than flat pages do.
    """
    blocks, stack, buffer = [], [("", 0)], []
    opened: Counter[str] = Counter()
    in_link = linked = at = 0

    def flush() -> None:
        nonlocal linked
        if buffer:
            text = " ".join(unescape(LONG_NUMBER.sub(r"&#\1", "".join(buffer))).split())
            if text:
                tag, path = stack[-1]
                blocks.append((text, path | _places("last " + tag if tag else "none"), min(linked / len(text), 1.0)))
            buffer.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            buffer.append(text)
            linked += len(text) * in_link

    def close(tag: str) -> None:
        while opened[tag]:
            last = stack.pop()[0]
            opened[last] -= 1
            if last == tag:
                return

    for m in MARKUP.finditer(html):
        add(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = int(not m[2])
            continue
        flush()
        if m[2]:
            close(tag)
        elif tag not in VOID:
            if stack[-1][0] == CLOSED_BY_BLOCK:
                close(CLOSED_BY_BLOCK)
            names = " ".join(x or y or z for x, y, z in NAMES.findall(m[4])) if m[4] else ""
            stack.append((tag, stack[-1][1] | _places(tag, names)))
            opened[tag] += 1
    add(html[at:])
    flush()
    return blocks


@lru_cache(maxsize=20_000)
def _places(tag: str, names: str = "") -> int:
    """The inputs, as bits, that a tag and the parts of its names set."""
    places = 0
    for token in (tag, *("." + p.lower() for p in PARTS.findall(names))):
        places |= 1 << zlib.crc32(token.encode()) % PATHS
    return places


def block_inputs(blocks: list[tuple[str, int, float]]) -> np.ndarray:
    """One row for each block: element path, hashed words, size, links and ending."""
    x = np.zeros((len(blocks), INPUTS), np.float32)
    paths = np.frombuffer(b"".join(path.to_bytes(PATHS // 8, "little") for _, path, _ in blocks), np.uint8)
    x[:, :PATHS] = np.unpackbits(paths, bitorder="little").reshape(-1, PATHS)
    for row, (text, _, links) in zip(x, blocks, strict=True):
        words = text.lower().encode().split()
        counts = np.bincount([zlib.crc32(w) % WORDS for w in words], minlength=WORDS)
        row[PATHS : PATHS + WORDS] = counts / np.sqrt((counts * counts).sum())
        row[-4:] = np.log1p(len(words)) / 4, links, text[-1] in ".!?…", 1
    return x


def train_labeller(
    pages: DataFrame, html_col: str = "html", sample: int = 200, longest: int = 20_000, examples: int = 1200, seed: int = 11
) -> BlockLabeller:
    """A labeller trained on ``examples`` pages of common layouts.

    Their words come from ``sample`` whole pages of at most ``longest`` characters, a fixed number
    at any corpus size. Hashes choose them, so the same pages always train the same labeller.
    """
    html = F.col(html_col).cast("string")
    some = pages.select(html.alias("h")).where(F.length("h").between(1, longest))
    rows = some.orderBy(F.xxhash64("h"), "h").limit(sample).collect()
    words = [w for (html,) in rows for text, _, _ in page_blocks(html) for w in text.split()] or ["text"]
    draw = random.Random(seed)
    inputs, labels = [], []
    for _ in range(examples):
        blocks = page_blocks(example_page(draw, words))
        labels.append(np.array([text.startswith(MAIN) for text, _, _ in blocks], float))
        inputs.append(block_inputs([(text.lstrip(MAIN) or "-", path, links) for text, path, links in blocks]))
    return BlockLabeller(INPUTS).fit(inputs, labels)


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The main text of every page: its article without what surrounds it.

    Returns the id, the URL, ``text`` and ``n_chars`` (its characters). Character references are
    decoded, white space inside a block becomes one space, and blocks are joined by one space in
    page order. A null or empty page, and one without main text, gives an empty text. Rows that
    repeat an id are treated like others; other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)  # a few tens of thousands of weights

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                blocks = [page_blocks(html.as_py() or "") for html in part.column("_html")]
                lengths = np.array([len(b) for b in blocks])
                every = [b for page in blocks for b in page]
                main = shared.value.chances(block_inputs(every), lengths) > 0.5 if every else np.zeros(0, bool)
                ends = np.cumsum(lengths)
                texts = [
                    " ".join(text for (text, _, _), m in zip(page, main[end - len(page) : end], strict=True) if m)
                    for page, end in zip(blocks, ends, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), part.column("_url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["_id", "_url", "text", "n_chars"],
                )

    given = pages.select(F.col(id_col).alias("_id"), F.col(url_col).cast("string").alias("_url"), F.col(html_col).cast("string").alias("_html"))
    id_type = pages.schema[id_col].dataType.simpleString()
    found = given.mapInArrow(extract, f"_id {id_type}, _url string, text string, n_chars long")
    return found.withColumnsRenamed({"_id": id_col, "_url": url_col})
