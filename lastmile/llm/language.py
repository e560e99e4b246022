"""Language of documents and of the spans of mixed ones."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastmile.llm.arrays import carry, row_groups, text_buffer
from lastmile.llm.hashing import BASE

BUCKETS = 1 << 16
SCRIPTS = ["Latin", "Greek", "Cyrillic", "Hebrew", "Arabic", "Indic", "Kana", "Han", "Hangul", "other"]
# First UTF-8 byte of each script's letters; continuation bytes and ASCII count as Latin.
FIRST_BYTES = {
    "Greek": range(0xCD, 0xD0),
    "Cyrillic": range(0xD0, 0xD5),
    "Hebrew": range(0xD5, 0xD8),
    "Arabic": range(0xD8, 0xDC),
    "Indic": range(0xE0, 0xE1),
    "Kana": range(0xE3, 0xE4),
    "Han": range(0xE4, 0xEA),
    "Hangul": range(0xEA, 0xEE),
    "other": [*range(0xDC, 0xE0), *range(0xE1, 0xE3), *range(0xEE, 0x100)],
}
SCRIPT_OF = np.zeros(256, np.uint8)
for _name, _bytes in FIRST_BYTES.items():
    SCRIPT_OF[list(_bytes)] = SCRIPTS.index(_name)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTER = np.isin(np.arange(256), [*range(97, 123), *range(128, 256)])


@dataclass(frozen=True)
class LanguageModel:
    """Log chances of hashed letter groups (row) in each language (column), and the scripts it uses."""

    languages: tuple[str, ...]
    scores: np.ndarray
    scripts: np.ndarray


def _letters(raw: np.ndarray) -> np.ndarray:
    """Lower-cased bytes with everything that is in no word as a space."""
    low = LOWER[raw]
    return np.where(LETTER[low], low, np.uint8(32))


def _groups(text: np.ndarray) -> np.ndarray:
    """Bucket of the four bytes that start before each byte."""
    padded = np.concatenate([[32], text, [32, 32]]).astype(np.uint64)
    four = padded[:-3] << np.uint64(24) | padded[1:-2] << np.uint64(16) | padded[2:-1] << np.uint64(8) | padded[3:]
    return ((four * BASE) >> np.uint64(48)).astype(np.int64)


def train_language_model(labelled: DataFrame, per_language: int = 5000) -> LanguageModel:
    """Learn languages from ``text`` and ``lang``, on a sample of about ``per_language`` texts each."""
    labelled = labelled.where("lang is not null and text is not null")
    rates = {r["lang"]: min(1.0, per_language / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(rates))
    share = F.create_map(*[F.lit(x) for pair in rates.items() for x in pair]) if rates else F.lit(None)
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < share[F.col("lang")]).select("lang", "text") if rates else labelled.select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                clean = _letters(np.frombuffer(text.as_py().encode(), np.uint8))
                seen = totals.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                seen[:BUCKETS] += np.bincount(_groups(clean)[clean != 32], minlength=BUCKETS)
                seen[BUCKETS:] += np.bincount(SCRIPT_OF[clean[clean != 32]], minlength=len(SCRIPTS))
        for lang, seen in totals.items():
            at = np.flatnonzero(seen)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "place": at, "n": seen[at]})

    counts = sample.mapInArrow(count, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    for lang, place, n in counts.collect():  # at most BUCKETS values for each language
        table[place, languages.index(lang)] = n
    seen = table[:BUCKETS] + 0.5
    letters = table[BUCKETS:]
    uses = letters >= 0.01 * np.maximum(letters.sum(axis=0), 1)
    return LanguageModel(languages, np.log(seen / seen.sum(axis=0)).astype(np.float32), uses)


def word_scores(raw: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts, its length in bytes, and its score in each language.

    Languages that do not use the word's script are out; if none does, all scores are zero.
    """
    text = _letters(raw)
    inside = np.concatenate([[False], text != 32, [False]])
    start = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    size = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1 - start
    if not len(start):
        return start, size, np.zeros((0, len(model.languages)), np.float32)
    each = model.scores[_groups(text)]
    each[text == 32] = 0
    scores = np.add.reduceat(each, start, axis=0)
    script = np.maximum.reduceat(np.where(text == 32, 0, SCRIPT_OF[text]), start)
    fits = model.scripts[script]
    scores = np.where(fits, scores, scores - 1e4)
    scores[~fits.any(axis=1)] = 0
    return start, size, scores


def best_paths(scores: np.ndarray, ends: np.ndarray, penalty: float) -> np.ndarray:
    """Language of every word: the best path of each text, where a change costs ``penalty``.

    ``ends`` bounds the words of each text. All texts advance together, word by word.
    """
    size = np.diff(ends)
    order = np.argsort(-size, kind="stable")
    first, size = ends[:-1][order], size[order]
    steps = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(steps), "left")  # texts with more than t words
    stays = np.ones(scores.shape, bool)
    sources = np.zeros(len(scores), np.int64)
    best = np.zeros((len(size), scores.shape[1]), np.float64)
    for t in range(steps):
        k = active[t]
        at, now = first[:k] + t, best[:k]
        if t:
            source = now.argmax(axis=1)
            switch = now[np.arange(k), source][:, None] - penalty
            stays[at], sources[at] = now >= switch, source
            now = np.maximum(now, switch)
        best[:k] = now + scores[at]
    label = np.zeros(len(scores), np.int64)
    state = best.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        k = active[t]
        at = first[:k] + t
        label[at] = state[:k]
        state[:k] = np.where(stays[at, state[:k]], state[:k], sources[at])
    return label


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    penalty: float = 12.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Main language of every document and its spans.

    Returns the id, ``lang_pred`` (the language of most letters), ``score`` (its share of them, where
    no share goes to words in a script that no known language uses), ``known`` (the share of all
    known languages together) and ``spans`` (language and number of words of each stretch, in order). A text that is null
    or has no letter is ``und`` with shares of 0 and no spans. Rows that repeat an id are judged like
    others. Other columns are ignored, but for those of ``keep``, which come back in the struct
    ``kept``.
    """
    span = pa.struct([("lang", pa.string()), ("words", pa.int32())])
    shared = documents.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers for each language
    names = np.array([*model.languages, "und"])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            raw, offsets = text_buffer(batch.column("_text"))
            for a, b in row_groups(offsets, 1 << 21):
                part = np.concatenate([raw[offsets[a] : offsets[b]], [32]]).astype(np.uint8)
                bounds = offsets[a : b + 1] - offsets[a]
                start, size, scores = word_scores(part, model)
                start, size, scores, ends = _split_at(start, size, scores, bounds)
                label = best_paths(scores, ends, penalty) if len(model.languages) else np.zeros(0, np.int64)
                langs, shares, known, spans = [], [], [], []
                for row in range(b - a):
                    own = slice(ends[row], ends[row + 1])
                    letters = np.bincount(label[own], size[own] * scores[own].any(axis=1), minlength=len(names))
                    text = part[bounds[row] : bounds[row + 1]]
                    if not size[own].any() or (text[LETTER[LOWER[text]]] > 127).all() and not any(map(str.isalpha, text.tobytes().decode())):
                        langs.append("und"), shares.append(0.0), known.append(0.0), spans.append([])
                        continue
                    langs.append(names[letters.argmax()])
                    shares.append(float(letters.max() / size[own].sum()))
                    known.append(float(letters.sum() / size[own].sum()))
                    new = np.flatnonzero(np.diff(label[own], prepend=-1))
                    runs = np.diff(new, append=ends[row + 1] - ends[row])
                    spans.append([{"lang": names[label[own][i]], "words": n} for i, n in zip(new, runs, strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(langs, pa.string()), pa.array(shares), pa.array(known), pa.array(spans, pa.list_(span))]
                    + [c.slice(a, b - a) for c in batch.select(given).columns],
                    ["lang_pred", "score", "known", "spans", *given],
                )

    carried, kept = carry(keep, text_col)
    docs = documents.select(F.col(text_col).cast("string").alias("_text"), F.col(id_col).alias("_id"), *carried)
    given = docs.columns if text_col in keep else docs.columns[1:]
    result = StructType.fromDDL("lang_pred string, score double, known double, spans array<struct<lang:string,words:int>>")
    found = docs.mapInArrow(predict, StructType([*result.fields, *docs.select(*given).schema.fields]))
    return found.select(F.col("_id").alias(id_col), *result.names, *kept)


def _split_at(start, size, scores, bounds) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut words that run from one text into the next; both parts keep the word's score."""
    end = start + size
    inner = np.unique(bounds[1:-1])
    word = np.searchsorted(start, inner, "left") - 1
    cut = (word >= 0) & (end[np.maximum(word, 0)] > inner) if len(start) else np.zeros(len(inner), bool)
    begin = np.concatenate([start, inner[cut]])
    order = np.argsort(begin, kind="stable")
    whole = np.concatenate([np.arange(len(start)), word[cut]])[order]
    begin = begin[order]
    finish = np.minimum(end[whole], np.append(begin[1:], bounds[-1]))
    return begin, finish - begin, scores[whole], np.searchsorted(begin, bounds)
