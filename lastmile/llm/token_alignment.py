"""Alignment of two tokenizers: which tokens of the same text cover the same bytes."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.llm.arrays import ragged, row_groups, text_buffer
from lastmile.session import stage

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How a byte-level tokenizer divides text before it joins bytes."""

ENDS_A, ENDS_B = 1, 2
"""What a link's step says: it is the first link of its A token, of its B token, or of both."""

MOST_KNOWN = 1_000_000
"""Pairs whose counts every task holds; links of others are counted by a join."""

UNEVEN = re.compile(r"\s ")
WORDS = re.compile(r"\s*\S+(?:[^\S ]\s*\S+)*(?:[^\S ]\s*\Z)?|\s+\Z")
"""Words begin at each space that follows something else than white space, and hold that space."""

ALIGNED = [
    pa.field("row", pa.int64()),
    pa.field("a_ids", pa.list_(pa.int32())),
    pa.field("b_ids", pa.list_(pa.int32())),
    pa.field("steps", pa.binary()),
    pa.field("links", pa.list_(pa.int64())),
]


def byte_level_encoding(definition: str):
    """A byte-level BPE tokenizer (the text of its JSON file) in tiktoken's form, and its tokens' bytes."""
    import tiktoken

    vocabulary = json.loads(definition)["model"]["vocab"]
    plain = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace() and b != 0xAD]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"] for t in json.loads(definition).get("added_tokens", [])}
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), tokens


def piece_encoding(model: bytes):
    """A SentencePiece model and the bytes of its pieces."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [(i, pieces.id_to_piece(i)) for i in range(pieces.get_piece_size())]
    return pieces, [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in names]


class Aligner:
    """Encodes texts with both tokenizers and merges where their tokens end, word by word.

    Neither tokenizer joins bytes across a space that follows no other white space, so a word has
    the same tokens and links in every text. Words are kept, with those of ``most_words`` at most.
    """

    def __init__(self, byte_level: str, piece_model: bytes, most_words: int = 100_000):
        self.encoding, a = byte_level_encoding(byte_level)
        self.pieces, self.b_bytes = piece_encoding(piece_model)
        if any(b" " in token.lstrip(b" ") for token in self.b_bytes):
            raise ValueError("pieces of the SentencePiece model must not continue after a space")
        self.a_length, self.b_length = (np.array([len(t) for t in tokens], np.int64) for tokens in (a, self.b_bytes))
        self.most_words = most_words
        self.forget()

    def forget(self) -> None:
        """Start without any known word."""
        self.words: dict[str, int] = {}
        self.lost = np.zeros(0, bool)
        self.held = [np.zeros(0, t) for t in (np.int32, np.int32, np.uint8)]  # A ids, B ids, steps of all words
        self.ends = [np.zeros(1, np.int64) for _ in self.held]

    def number_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' words in a row, and how many each text has."""
        split = [(t.split(" ") if not UNEVEN.search(f" {t}") else [w[1:] for w in WORDS.findall(f" {t}")]) if t else [] for t in texts]
        known = self.words
        self.learn(list({w for words in split for w in words if w not in known}))
        return np.array([known[w] for words in split for w in words], np.int64), np.array([len(words) for words in split], np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode new words after a space, all in one text, and merge their tokens' ends.

        Words that end in white space, or a text that B changes, are encoded one by one.
        """
        words.sort(key=lambda w: not w or w[-1].isspace() or "▁" in w)
        plain = sum(not (not w or w[-1].isspace() or "▁" in w) for w in words)
        text = "".join([f" {w}" for w in words[:plain]])
        b = self.pieces.encode(text[1:], num_threads=1) if plain else []
        if b"".join([self.b_bytes[i] for i in b]) != text.encode():
            plain, text, b = 0, "", []
        a = [self.encoding.encode_to_numpy(text, disallowed_special=())]
        lost, b = [False] * plain, [np.array(b, np.int64)]
        sizes = [len(w.encode()) + 1 for w in words]
        for at in range(plain, len(words)):
            spaced = f" {words[at]}"
            ids = self.pieces.encode(f"a{spaced}", num_threads=1)[1:]
            lost.append(b"".join([self.b_bytes[i] for i in ids]) != spaced.encode())
            if lost[-1]:
                sizes[at] = 0
            else:
                a.append(self.encoding.encode_to_numpy(spaced, disallowed_special=()))
                b.append(np.array(ids, np.int64))
        a, b = (np.concatenate(ids).astype(np.int64) for ids in (a, b))
        ends = [np.cumsum(length[ids]) for length, ids in ((self.a_length, a), (self.b_length, b))]
        i, j = merge_ends(*ends)
        steps = np.full(len(i), ENDS_A | ENDS_B, np.uint8)
        steps[1:] = (i[1:] != i[:-1]) * ENDS_A + (j[1:] != j[:-1]) * ENDS_B
        word_ends = np.cumsum(sizes)
        tokens = [np.searchsorted(e, word_ends, "right") for e in ends]
        for k, (new, last) in enumerate(((a, tokens[0]), (b, tokens[1]), (steps, np.searchsorted(i, tokens[0])))):
            self.ends[k] = np.concatenate([self.ends[k], last + len(self.held[k])])
            self.held[k] = np.concatenate([self.held[k], new.astype(self.held[k].dtype)])
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words)), strict=True))
        self.lost = np.concatenate([self.lost, np.array(lost, bool)])

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """The numbers of all words, and A ids, B ids and steps of all texts with the ends of each."""
        words, count = self.number_words(texts)
        if self.lost[words].any():
            text = np.repeat(np.arange(len(texts)), count)
            keep = ~np.isin(text, text[self.lost[words]])
            words, count = words[keep], np.bincount(text[keep], minlength=len(texts))
        last, found = np.cumsum(count), []
        for held, ends in zip(self.held, self.ends, strict=True):
            lengths = ends[words + 1] - ends[words]
            sums = np.concatenate([[0], np.cumsum(lengths)])
            found.append((held[ragged(ends[words], lengths)], np.concatenate([[0], sums[last]]).astype(np.int32)))
        return words, found

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Every link of every known word as a pair, and the word's number."""
        steps, ends = self.held[2], self.ends[2]
        return pairs_of(*self.held), np.repeat(np.arange(len(self.words)), np.diff(ends)) if len(steps) else np.zeros(0, np.int64)


def pairs_of(a: np.ndarray, b: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Every link as one number: its A id, then its B id in the low 32 bits."""
    i, j = (np.cumsum((steps & which) > 0) - 1 for which in (ENDS_A, ENDS_B))
    return a.astype(np.int64)[i] << 32 | b[j]


class PairCounts:
    """Adds up how often pairs are linked, from how often words occur."""

    def __init__(self):
        self.words = np.zeros(0, np.int64)
        self.pairs, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, words: np.ndarray) -> None:
        new = np.bincount(words, minlength=len(self.words))
        new[: len(self.words)] += self.words
        self.words = new

    def settle(self, aligner: Aligner) -> None:
        """Turn the words counted so far into pairs, before the aligner forgets them."""
        pairs, word = aligner.links()
        seen = word < len(self.words)
        self.pairs, places = np.unique(np.concatenate([self.pairs, pairs[seen]]), return_inverse=True)
        self.counts = _sums(places, np.concatenate([self.counts, self.words[word[seen]]]), len(self.pairs))
        self.words = self.words[:0]

    def batches(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """Rows without id, row and steps: A ids, B ids and their counts, in parts."""
        for at in range(0, len(self.pairs), 50_000):
            pairs, counts = self.pairs[at : at + 50_000], self.counts[at : at + 50_000]
            columns = {"a_ids": pairs >> 32, "b_ids": pairs & 0xFFFFFFFF, "links": counts}
            yield pa.RecordBatch.from_arrays([pa.array([columns.get(f.name)], f.type) for f in schema], schema=schema)


def merge_ends(a: np.ndarray, b: np.ndarray, piece: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, in order, from the byte offsets at which tokens of A and B end.

    Merging both rows of ends is a path of ``len(a) + len(b)`` steps. A binary search along the
    diagonal finds where the path stands after every ``piece`` steps; from there all pieces of the
    path are walked at once, each by itself, and put together in their order.
    """
    total = len(a) + len(b)
    begin = np.arange(0, total, piece)
    low, high = np.maximum(begin - len(b), 0), np.minimum(begin, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(begin - middle - 1, 0, len(b) - 1)])
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    beyond = np.iinfo(np.int64).max
    a, b = np.concatenate([[0], a, [beyond]]), np.concatenate([b, [beyond]])  # a[i] ends before token i of A
    i, j = low, begin - low
    found = np.empty((2, piece, len(begin)), np.int32)
    linked = np.empty((piece, len(begin)), bool)
    for step in range(piece):
        end_b = b[j]
        found[0, step], found[1, step] = i, j
        np.less(a[i], end_b, out=linked[step])  # else token j of B has just ended with one of A
        next_a = a[i + 1] <= end_b
        i, j = np.minimum(i + next_a, len(a) - 2), np.minimum(j + ~next_a, len(b) - 1)
    linked = linked.T.ravel()
    linked[total:] = False
    return found[0].T.ravel()[linked], found[1].T.ravel()[linked]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, piece_model: bytes) -> Aligner:
    """One in every Python worker."""
    return Aligner(byte_level, piece_model)


def align_documents(
    documents: DataFrame,
    byte_level_file: str | None = None,
    piece_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The tokens of every text by a byte-level tokenizer (A) and a SentencePiece model (B), linked.

    A encodes the text after a space, B adds that space itself. The first frame has the id, ``row``
    (a number of its own for every row), ``a_ids``, ``b_ids`` and ``steps``: one byte for each pair of
    tokens that share bytes, in order of the text, telling whether it is the first of its A token (1),
    of its B token (2) or of both (3), which also begins a new group of tokens that cover the same
    bytes. The second tells for each ``pair`` (A id, then B id in the low 32 bits) how many links
    ``n`` hold it in all documents, and whether it is the ``best``: no A id has more with that B id.

    Null and empty texts, and texts that B doesn't keep byte by byte, have no tokens. Rows that
    repeat an id are texts of their own; other columns are ignored. The files default to
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR and are
    read where the session runs.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        models = documents.sparkSession.sparkContext.broadcast((byte_level, file.read()))
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row, total = _aligner(*models.value), TaskContext.get().partitionId() << 33, PairCounts()
        for batch in batches:
            schema = pa.schema([batch.schema.field(0).with_nullable(True), *ALIGNED])
            for first, last in row_groups(text_buffer(batch.column(1))[1], 1 << 20):
                if len(aligner.words) > aligner.most_words:
                    total.settle(aligner)
                    aligner.forget()
                words, (a, b, steps) = aligner.align([t or "" for t in batch.column(1)[first:last].to_pylist()])
                total.add(words)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)) for ids, ends in (a, b)]
                steps = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(steps[1]), pa.py_buffer(steps[0])])
                rows, none = pa.array(range(row, row + last - first), pa.int64()), pa.nulls(last - first, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], rows, *lists, steps, none], schema=schema)
                row += last - first
        total.settle(aligner)
        if len(total.pairs):
            yield from total.batches(schema)

    kind = docs.schema["id"].dataType.simpleString()
    found = docs.mapInArrow(align, f"id {kind}, row long, a_ids array<int>, b_ids array<int>, steps binary, links array<long>")
    found = stage(found, "llm/aligned")
    aligned = found.where("row is not null").drop("links").withColumnRenamed("id", id_col)
    a, b, n = (F.col(f"p.{c}").cast("long") for c in ("a_ids", "b_ids", "links"))
    pairs = found.where("row is null").select(F.explode(F.arrays_zip("a_ids", "b_ids", "links")).alias("p"))
    pairs = pairs.groupBy(F.shiftleft(a, 32).bitwiseOR(b).alias("pair")).agg(F.sum(n).alias("n"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))  # as many rows as A has ids, at most
    return aligned, stage(pairs.withColumn("best", F.col("n") == F.max("n").over(of_b)), "llm/token-pairs")


class KnownPairs:
    """Counts of pairs, found by a hash; pairs whose places are taken are searched for."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
        none = np.array([-1])  # comes before all pairs
        order = np.argsort(pairs)
        self.pairs, self.counts = np.append(none, pairs[order]), np.append([0], counts[order])
        self.best = np.append([0], best[order].astype(np.int64))
        self.shift = np.uint64(64 - max(len(pairs).bit_length() + 3, 12))
        self.places = np.zeros(1 << int(64 - self.shift), np.int32)
        self.places[self.place(self.pairs)] = np.arange(len(self.pairs))

    def place(self, pairs: np.ndarray) -> np.ndarray:
        return pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """Where each pair lies, 0 if it is not known."""
        at = self.places[self.place(pairs)]
        other = np.flatnonzero(self.pairs[at] != pairs)
        near = np.searchsorted(self.pairs, pairs[other], "right") - 1
        at[other] = np.where(self.pairs[near] == pairs[other], near, 0)
        return at


def score_links(aligned: DataFrame, pairs: DataFrame, most_known: int = MOST_KNOWN) -> DataFrame:
    """For every ``row`` of ``align_documents``, ``n_best`` (links whose pair is the best of its B id)
    and ``count_sum`` (the counts of its links' pairs, summed).

    Each task holds the counts of the ``most_known`` most frequent pairs; if there are more, links
    of the others are joined with theirs.
    """
    all_known = pairs.count() <= most_known
    known = (pairs if all_known else pairs.orderBy(F.desc("n"), "pair").limit(most_known)).toArrow()
    table = aligned.sparkSession.sparkContext.broadcast([known[c].to_numpy() for c in ("pair", "n", "best")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownPairs(*table.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                a, b = (part.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("a_ids", "b_ids"))
                steps, ends = text_buffer(part.column("steps"))
                links = pairs_of(a, b, steps)
                found = known.find(links)
                sums = [pa.array(np.diff(np.concatenate([[0], np.cumsum(v[found])])[ends])) for v in (known.best, known.counts)]
                missed = found == 0
                rare_ends = np.concatenate([[0], np.cumsum(missed)])[ends].astype(np.int32)
                rare = pa.ListArray.from_arrays(pa.array(rare_ends), pa.array(links[missed]))
                yield pa.RecordBatch.from_arrays([part.column("row"), *sums, rare], ["row", "n_best", "count_sum", "rare"])

    links = aligned.select("row", "a_ids", "b_ids", "steps")
    scored = links.mapInArrow(score, "row long, n_best long, count_sum long, rare array<long>")
    if all_known:
        return scored.drop("rare")
    scored = stage(scored, "llm/scored-links")
    rare = scored.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("links"))
    more = rare.join(pairs, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more_sum")
    )
    added = {c: F.col(c) + F.coalesce(more, F.lit(0)) for c, more in (("n_best", "more_best"), ("count_sum", "more_sum"))}
    return scored.drop("rare").join(more, "row", "left").withColumns(added).drop("more_best", "more_sum")


def _sums(place: np.ndarray, values: np.ndarray, places: int) -> np.ndarray:
    """Exact sums of ``values`` by ``place``."""
    sums = np.zeros(places, np.int64)
    np.add.at(sums, place, values)
    return sums
