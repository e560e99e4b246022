"""Removal of long passages that occur more than once in a corpus, exactly and at any skew.

A passage repeats when a *window* of fixed length occurs at two places. Comparing every window
with every other is too much data, so the work is routed by *cores*: each window names one
shorter stretch inside it by a rule that looks at the window's content alone. Equal windows
name equal cores, so

1. every run of neighbouring windows with one core becomes a row (core hash, hash of the run);
2. a run whose core occurs nowhere else is settled: nothing in it repeats;
3. runs that are equal as a whole are settled: all their windows repeat;
4. only runs that share a core and differ around it are fetched and compared window by window.

Step 4 gets one representative of each distinct run. Where very many distinct runs share a
core, they are first divided by longer cores, and at last by whole windows, with the same two
rules, so no task ever receives an unbounded group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.arrays import row_groups, text_buffer
from lastmile.llm.hashing import StretchHash, mix
from lastmile.session import stage

RUN = "key long, span long, row long, start long, count int, offset int"
RANGE = "row long, start long, count int"
CROWD = 200
"""Distinct runs of one core that one task compares; more are first divided."""


@dataclass(frozen=True)
class Scheme:
    """What distinguishes one kind of passage from another.

    ``encode`` turns joined UTF-8 bytes and row offsets into symbols and their row offsets;
    ``hashed`` gives each symbol 64 bits; ``cores`` gives, for the window starting at each
    position, where its core starts. To compare windows, ``carried`` of ``extra`` symbols more than
    a run has windows is fetched for each run; ``divide`` divides runs by longer cores, in each of
    the ``widths`` in turn, and ``compare`` finds repeated windows among runs with common cores.
    ``finish`` turns a text and the mask of removed symbols into the output columns.
    """

    name: str
    window: int
    core: int
    widths: tuple[int, ...]
    dtype: type
    extra: int
    encode: Callable
    hashed: Callable
    cores: Callable
    carried: Callable
    divide: Callable
    compare: Callable
    finish: Callable
    columns: str
    chunk: int = 1 << 19


@dataclass
class Runs:
    """Runs of windows as arrays; ``base`` is where each run's symbols start in ``symbols``."""

    symbols: np.ndarray
    base: np.ndarray
    count: np.ndarray
    offset: np.ndarray


def remove_repeats(documents: DataFrame, scheme: Scheme, id_col: str, text_col: str) -> DataFrame:
    """The id and ``scheme.columns`` of every document, repeated passages removed."""
    docs = documents.select(
        F.col(id_col).alias("_id"),
        F.col(text_col).cast("string").alias("_text"),
        F.xxhash64(F.col(id_col), F.col(text_col).cast("string")).alias("row"),
    )
    # Found twice, to count and to judge them: that is cheaper than keeping all runs on disk.
    runs = docs.select("row", "_text").mapInArrow(lambda it: _find_runs(it, scheme), RUN)
    settled = _settle(runs, f"llm/{scheme.name}-shared")
    marks = settled.groupBy("row").agg(
        F.collect_list(F.struct("start", "count", "offset", "key", "open", "crowded")).alias("marks")
    )
    id_type = documents.schema[id_col].dataType.simpleString()
    span = "array<struct<key:bigint,start:bigint,count:int,offset:int,crowded:boolean,symbols:binary>>"
    first = stage(
        docs.join(marks, "row", "left").mapInArrow(
            lambda it: _apply_marks(it, scheme),
            f"_id {id_type}, row long, _text string, sure binary, spans {span}, {scheme.columns}",
        ),
        f"llm/{scheme.name}-marked",
    )
    spans = first.where("_text is not null").select("row", F.explode("spans").alias("s")).select("row", "s.*")
    found = _compare(spans.where("not crowded").drop("crowded"), scheme)
    cells, core = spans.where("crowded").drop("crowded"), scheme.core
    for width in scheme.widths:
        parts = stage(_divide(cells, scheme, core, width), f"llm/{scheme.name}-cells-{width}")
        info = _settle(parts, f"llm/{scheme.name}-shared-{width}")
        found = found.union(info.where("not open").select("row", "start", "count"))
        again = parts.join(
            info.where("open").select("key", "span", "row", "start", "crowded"), ["key", "span", "row", "start"]
        ).drop("span")
        core = scheme.window - width + 1
        if width > 1:
            found = found.union(_compare(again.where("not crowded").drop("crowded"), scheme, core))
            cells = again.where("crowded").drop("crowded")
    late = found.groupBy("row").agg(F.collect_list(F.struct("start", "count")).alias("marks"))
    names = [c.strip().split()[0] for c in scheme.columns.split(",")]
    done = first.where("_text is null").select(F.col("_id").alias(id_col), *names)
    rest = (
        first.where("_text is not null")
        .select("_id", "row", "_text", "sure")
        .join(late, "row", "left")
        .mapInArrow(lambda it: _finish(it, scheme), f"_id {id_type}, {scheme.columns}")
        .withColumnRenamed("_id", id_col)
    )
    return done.union(rest)


def _settle(runs: DataFrame, name: str) -> DataFrame:
    """Runs that repeat as a whole (not ``open``), and one of each kind with rivals (``open``).

    Most cores occur once. Their runs go first, by a count for each core alone, so only the others
    are written, grouped and compared. The counts are written first, which lets the join split the
    runs of a very frequent core.
    """
    cores = runs.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1").select("key")
    cores = stage(cores, f"{name}-cores")
    shared = stage(runs.select("key", "span", "row", "start", "count", "offset").join(cores, "key"), name)
    kinds = shared.groupBy("key", "span").agg(F.count("*").alias("copies"), F.min("row").alias("least"))
    rivals = kinds.groupBy("key").agg(F.count("*").alias("kinds"))
    first = F.col("row") == F.col("least")
    both = shared.join(kinds.join(rivals, "key"), ["key", "span"])
    states = F.when((F.col("copies") > 1) & (F.col("kinds") > 1) & first, F.array(F.lit(False), F.lit(True)))
    states = states.when(F.col("copies") > 1, F.array(F.lit(False))).when(first, F.array(F.lit(True)))
    return both.withColumn("crowded", F.col("kinds") > CROWD).withColumn("open", F.explode(states))


def _compare(spans: DataFrame, scheme: Scheme, core: int | None = None) -> DataFrame:
    """Ranges of windows that also occur in another of the runs with the same core."""
    return (
        spans.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda it: _compare_runs(it, scheme, core or scheme.core), RANGE)
    )


def _divide(spans: DataFrame, scheme: Scheme, core: int, width: int) -> DataFrame:
    return spans.mapInArrow(lambda it: _divide_runs(it, scheme, core, width), f"{RUN}, symbols binary")


def _table(schema: str, **columns) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [c.split() for c in schema.split(", ")]
    arrays = [
        pa.array(columns[n].view(np.int64) if getattr(columns[n], "dtype", None) == np.uint64 else columns[n], types[t])
        for n, t in fields
    ]
    return pa.RecordBatch.from_arrays(arrays, [n for n, _ in fields])


def _find_runs(batches: Iterator[pa.RecordBatch], scheme: Scheme) -> Iterator[pa.RecordBatch]:
    size = scheme.window
    for batch in batches:
        ids = batch.column("row").to_numpy()
        raw, offsets = text_buffer(batch.column("_text"))
        for a, b in row_groups(offsets):
            symbols, ends = scheme.encode(raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            for c in range(0, len(symbols) - size + 1, scheme.chunk):
                piece = symbols[c : c + scheme.chunk + size - 1]
                values = scheme.hashed(piece)
                hashes = StretchHash(values)
                core = scheme.cores(values, hashes)
                n = len(core)
                over = np.zeros(n + 1, np.int32)  # windows that would cross into the next row
                np.add.at(over, np.clip(np.maximum(ends[:-1], ends[1:] - size + 1) - c, 0, n), 1)
                np.add.at(over, np.clip(ends[1:] - c, 0, n), -1)
                valid = np.cumsum(over[:-1]) == 0
                new = np.flatnonzero(np.concatenate([[True], (core[1:] != core[:-1]) | (valid[1:] != valid[:-1])]))
                end = np.append(new[1:], n)
                new, end = new[valid[new]], end[valid[new]]
                if not len(new):
                    continue
                at, offset = core[new], core[new] - new
                row = np.searchsorted(ends, c + new, "right") - 1
                yield _table(
                    RUN,
                    key=hashes.of(at, at + scheme.core),
                    span=mix(hashes.of(new, end - 1 + size) + offset.astype(np.uint64)),
                    row=ids[a + row],
                    start=c + new - ends[row],
                    count=end - new,
                    offset=offset,
                )


def _few(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _marks(batch: pa.RecordBatch, ends: np.ndarray) -> dict[str, np.ndarray]:
    """The marks of all rows as columns; ``at`` is each mark's place among the joined symbols."""
    lists = batch.column("marks")
    flat = lists.flatten()
    found = {f.name: flat.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(flat.type)}
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
    return found | {"doc": row, "at": ends[row] + found["start"]}


def _apply_marks(batches: Iterator[pa.RecordBatch], scheme: Scheme) -> Iterator[pa.RecordBatch]:
    """Remove what surely repeats; keep the text and the open runs of documents that have some."""
    for batch in _few(batches):
        raw, offsets = text_buffer(batch.column("_text"))
        symbols, ends = scheme.encode(raw, offsets)
        marks = _marks(batch, ends)
        sure = ~marks["open"].astype(bool)
        gone = covered(len(symbols), marks["at"][sure], marks["count"][sure], scheme.window)
        carried, spans = scheme.carried(symbols), {}
        names = ("key", "start", "count", "offset", "crowded")
        for i in np.flatnonzero(~sure).tolist():
            at = marks["at"][i]
            data = carried[at : at + marks["count"][i] + scheme.extra].tobytes()
            spans.setdefault(int(marks["doc"][i]), []).append({n: marks[n][i].item() for n in names} | {"symbols": data})
        out, ids, rows = [], batch.column("_id").to_pylist(), batch.column("row").to_pylist()
        for i in range(batch.num_rows):
            own = gone[ends[i] : ends[i + 1]]
            base = {"_id": ids[i], "row": rows[i]}
            if i in spans:
                text = batch.column("_text")[i].as_py()
                base |= {"_text": text, "sure": np.packbits(own).tobytes(), "spans": spans[i]}
            else:
                base |= scheme.finish(raw[offsets[i] : offsets[i + 1]], own)
            out.append(base)
        yield _rows(out, batch.schema.field("_id").type, scheme, True)


def _finish(batches: Iterator[pa.RecordBatch], scheme: Scheme) -> Iterator[pa.RecordBatch]:
    for batch in _few(batches):
        raw, offsets = text_buffer(batch.column("_text"))
        symbols, ends = scheme.encode(raw, offsets)
        marks = _marks(batch, ends)
        gone = covered(len(symbols), marks["at"], marks["count"], scheme.window)
        out = []
        for i, (doc, sure) in enumerate(zip(batch.column("_id").to_pylist(), batch.column("sure").to_pylist(), strict=True)):
            own = gone[ends[i] : ends[i + 1]]
            own |= np.unpackbits(np.frombuffer(sure, np.uint8), count=len(own)).astype(bool)
            out.append({"_id": doc} | scheme.finish(raw[offsets[i] : offsets[i + 1]], own))
        yield _rows(out, batch.schema.field("_id").type, scheme, False)


def _rows(rows: list[dict], id_type: pa.DataType, scheme: Scheme, staged: bool) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [pa.field("_id", id_type)]
    if staged:
        span = {"key": pa.int64(), "start": pa.int64(), "count": pa.int32(), "offset": pa.int32()}
        span = pa.struct(list((span | {"crowded": pa.bool_(), "symbols": pa.binary()}).items()))
        fields += [("row", pa.int64()), ("_text", pa.string()), ("sure", pa.binary()), ("spans", pa.list_(span))]
    fields += [(n, kinds[t]) for n, t in (c.split() for c in scheme.columns.split(", "))]
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(fields))


def covered(n: int, start: np.ndarray, count: np.ndarray, window: int) -> np.ndarray:
    """Which of ``n`` symbols lie in one of ``count`` windows from ``start`` on."""
    edges = np.zeros(n + 1, np.int32)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + count + window - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _read_runs(batch: pa.RecordBatch, scheme: Scheme) -> tuple[dict[str, np.ndarray], Runs]:
    cols = {n: batch.column(n).to_numpy() for n in ("key", "row", "start", "count", "offset")}
    parts = [np.frombuffer(x, scheme.dtype) for x in batch.column("symbols").to_pylist()]
    symbols = np.concatenate(parts) if parts else np.zeros(0, scheme.dtype)
    base = np.cumsum([0, *map(len, parts)])[:-1]
    return cols, Runs(symbols, base, cols["count"].astype(np.int64), cols["offset"].astype(np.int64))


def _divide_runs(batches: Iterator[pa.RecordBatch], scheme: Scheme, core: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in _few(batches, 2000):
        cols, runs = _read_runs(batch, scheme)
        run, first, count, key, span, offset = scheme.divide(runs, scheme.window, core, width)
        begin = runs.base[run] + first
        end = begin + (count + scheme.extra if width > 1 else 0)  # whole windows are told by their key
        yield _table(
            f"{RUN}, symbols binary",
            key=key,
            span=span,
            row=cols["row"][run],
            start=cols["start"][run] + first,
            count=count,
            offset=offset,
            symbols=[runs.symbols[b:e].tobytes() for b, e in zip(begin.tolist(), end.tolist(), strict=True)],
        )


def _compare_runs(batches: Iterator[pa.RecordBatch], scheme: Scheme, core: int) -> Iterator[pa.RecordBatch]:
    """Compare sorted runs block by block; a block holds whole groups of one core."""
    held: list[pa.RecordBatch] = []

    def compared(table: pa.RecordBatch) -> pa.RecordBatch:
        cols, runs = _read_runs(table, scheme)
        run, first, count = scheme.compare(runs, scheme, core)
        return _table(RANGE, row=cols["row"][run], start=cols["start"][run] + first, count=count)

    def joined() -> pa.RecordBatch:
        return pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            held.append(batch.slice(at, 500))
            if sum(b.num_rows for b in held) < 1000:
                continue
            block = joined()
            keys = block.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
            if cut:
                yield compared(block.slice(0, cut))
            held = [block.slice(cut)]
    if sum(b.num_rows for b in held):
        yield compared(joined())
