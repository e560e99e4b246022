"""Packing of tokenised documents into sequences of fixed length, with bounded open windows."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.arrays import small_batches
from lastmile.session import stage

PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
TRAILING = b".,;:!?"


class WordTokenizer:
    """Token ids of texts, by a tokenizer that never joins text across white space.

    Each word is encoded once and then looked up; trailing punctuation is a word of its own
    where it follows a letter. Ids are kept as little-endian 32-bit bytes.
    """

    def __init__(self, definition: str, most_words: int = 800_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.most_words = most_words
        self.stop = np.frombuffer(self._ids(["."])[0], "<u4")[0]
        self.words: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = []
        for at in range(0, len(texts), 1000):  # an encoding takes far more memory than its ids
            encoded = self.tokenizer.encode_batch_fast(texts[at : at + 1000], add_special_tokens=False)
            found += [np.array(e.ids, "<u4").tobytes() for e in encoded]
        return found

    def _normal(self, text: str) -> str:
        """The text as the tokenizer sees it: a lower-cased letter can end in a combining mark."""
        normalizer = self.tokenizer.normalizer
        return normalizer.normalize_str(text) if normalizer else text

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text."""
        split = [t.encode().split() for t in texts]
        used = set().union(*split)
        if len(self.words) > self.most_words:  # most of what comes again is used here too
            self.words = {w: self.words[w] for w in used.intersection(self.words)}
        known = self.words
        self._learn(used.difference(known))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _learn(self, new: set[bytes]) -> None:
        known, parts, cores = self.words, [], set()
        for word in new:
            if word.isalpha():  # ASCII letters only
                core = word.lower()
                if core != word:
                    parts.append((word, core, b""))
                if core not in known:
                    cores.add(core)
                continue
            core = word.rstrip(TRAILING)
            if not core or not core[-1:].isalpha() and core[-1] < 128 or b"<|" in core:
                core = word
            elif core.isascii():
                core = core.lower()
            elif core != word and not self._normal(core.decode())[-1:].isalpha():
                core = word
            parts.append((word, core, word[len(core) :]))
            if core not in known:
                cores.add(core)
        texts = [c.decode() for c in cores]
        plain = [t for t in texts if t.isalpha()]  # letters never give the token of a full stop
        for at in range(0, len(plain), 50):
            some = plain[at : at + 50]
            ids = self._ids([" . ".join(some)])[0]
            cuts = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == self.stop)).tolist()
            for text, start, end in zip(some, [-4, *cuts], [*cuts, len(ids)], strict=True):
                known[text.encode()] = ids[start + 4 : end]
        other = [t for t in texts if not t.isalpha()]
        tails = [t for t in {tail for _, _, tail in parts if tail} if t not in known]
        texts = other + [t.decode() for t in tails]
        known.update(zip([t.encode() for t in texts], self._ids(texts), strict=True))
        for word, core, tail in parts:
            known[word] = known[core] + known[tail] if tail else known[core]


class Packer:
    """Places pieces into at most ``most_open`` open windows of ``size`` tokens, best fit first.

    When no window has room, the fullest is topped up with the head of the piece and emitted.
    """

    def __init__(self, size: int, most_open: int, first_sequence: int, with_ids: bool = False):
        self.size, self.most_open, self.sequence, self.with_ids = size, most_open, first_sequence, with_ids
        self.open: list[tuple[int, list]] = []  # room, pieces
        self.done: list[tuple] = []

    def add(self, doc, start: int, ids: bytes, total: int) -> None:
        """Place the ids of one document from ``start`` on."""
        while ids:
            count = len(ids) // 4
            if count >= self.size:
                take = self.size
                self.emit([(doc, start, ids[: 4 * take], total)])
            else:
                fits = [(room, i) for i, (room, _) in enumerate(self.open) if room >= count]
                if fits:
                    at = min(fits)[1]
                elif len(self.open) < self.most_open:
                    self.open.append((self.size, []))
                    at = len(self.open) - 1
                else:
                    at = min((room, i) for i, (room, _) in enumerate(self.open))[1]
                room, pieces = self.open.pop(at)
                take = min(room, count)
                pieces.append((doc, start, ids[: 4 * take], total))
                if take == room:
                    self.emit(pieces)
                else:
                    self.open.append((room - take, pieces))
            start, ids = start + take, ids[4 * take :]

    def emit(self, pieces: list) -> None:
        """Close a window: number it and place its pieces one after another."""
        offset = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, self.sequence, offset, ids if self.with_ids else None))
            offset += len(ids) // 4
        self.sequence += 1

    def leave(self) -> None:
        """Hand on what is still open, with its ids."""
        for _, pieces in self.open:
            self.done += [(doc, start, len(ids) // 4, None, total, None, None, ids) for doc, start, ids, total in pieces]
        self.open = []

    def finish(self) -> None:
        """Emit what is still open as full windows and sequences whose length is a power of two."""
        pieces = [p for _, held in sorted(self.open, key=lambda w: w[0]) for p in held]
        self.open = []
        left = sum(len(p[2]) for p in pieces) // 4
        while left:
            want = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left, window = left - want, []
            while want:
                doc, start, ids, total = pieces.pop(0)
                take = min(want, len(ids) // 4)
                window.append((doc, start, ids[: 4 * take], total))
                want -= take
                if len(ids) > 4 * take:
                    pieces.insert(0, (doc, start + take, ids[4 * take :], total))
            self.emit(window)

    def taken(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.done, strict=True)) or [()] * len(schema)
        self.done = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


_tokenizers: dict[int, WordTokenizer] = {}  # one for each definition in every Python worker


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    size: int = 2048,
    end_id: int = 1,
    most_open: int = 16,
    merged: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
    most_words: int = 800_000,
) -> DataFrame:
    """Pieces of tokenised documents, placed in sequences of at most ``size`` tokens.

    Every document is encoded, ends with ``end_id`` and is cut where that fills a sequence; a
    null or empty text is that id alone. Returns for each piece the id, ``start`` (the document's
    ids before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in
    the sequence; ``with_ids`` adds the piece's ``ids``, 4 bytes each, little-endian. Rows that repeat an id are packed like others; other columns are ignored.

    Each task keeps ``most_open`` windows open and remembers the ids of about ``most_words`` words;
    fewer take less memory and more time. What is open at its end is merged with that of
    ``merged`` tasks; the last of it goes to sequences whose lengths are powers of two.
    ``tokenizer_file`` (by default ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR) is
    read where the session runs. It must lower-case, split off punctuation and not join text across
    white space, as those with word ends do.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    docs = documents.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    id_field = pa.field("_id", pa.int64()) if documents.schema[id_col].dataType.simpleString() == "bigint" else pa.field("_id", pa.string())
    docs = docs if id_field.type == pa.int64() else docs.withColumn("_id", F.col("_id").cast("string"))
    fields = [id_field, *(pa.field(c.split()[0], pa.int64()) for c in PIECE.split(", ")), pa.field("ids", pa.binary())]
    schema = pa.schema(fields)
    ddl = f"_id {docs.schema['_id'].dataType.simpleString()}, {PIECE}, ids binary"
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = shared.value
        encoder = _tokenizers.get(hash(text)) or _tokenizers.setdefault(hash(text), WordTokenizer(text))
        encoder.most_words = most_words
        task = TaskContext.get().partitionId()
        packer, end = Packer(size, most_open, task << 32, with_ids), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids, texts = (c.to_pylist() for c in batch.slice(at, 256).columns)
                for doc, tokens in zip(ids, encoder.encode([t or "" for t in texts]), strict=True):
                    packer.add(doc, 0, tokens + end, len(tokens) // 4 + 1)
                yield packer.taken(schema)  # ids take more memory than texts, so they leave at once
        packer.leave()
        left = packer.taken(schema)
        yield left.set_column(5, schema.field(5), pa.array([task] * left.num_rows, pa.int64()))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, most_open, 1 << 62 | TaskContext.get().partitionId() << 32, with_ids)
        for batch in batches:
            for row in batch.to_pylist():
                packer.add(row["_id"], row["start"], row["ids"], row["doc_tokens"])
            yield packer.taken(schema)
        packer.finish()
        yield packer.taken(schema)

    with small_batches(documents.sparkSession):
        packed = stage(docs.mapInArrow(pack, ddl), "llm/packed")
    left = packed.where("offset is null").withColumn("_group", F.floor(F.col("sequence_id") / merged))
    tasks = left.agg(F.max("_group")).first()[0]
    left = left.repartition((tasks or 0) + 1, "_group").sortWithinPartitions("_group", "sequence_id", "_id", "start")
    rest = left.drop("_group").mapInArrow(merge, ddl)
    done = packed.where("offset is not null").union(rest).withColumnRenamed("_id", id_col)
    return done if with_ids else done.drop("ids")
