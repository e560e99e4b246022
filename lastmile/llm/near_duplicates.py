"""Near-duplicate documents: MinHash bands propose pairs, odd sketches and full sets judge them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.arrays import row_groups, text_buffer
from lastmile.llm.hashing import BASE, StretchHash, mix
from lastmile.llm.recompression import word_symbols
from lastmile.operators.graph import connected_components
from lastmile.session import stage

BANDS, ROWS = 32, 5
COARSE = BANDS * ROWS, 512
"""Samples and bits of the odd sketch that every document gets."""
FINE = 2048, 4096
"""The same for documents that share a bucket with documents of other groups."""
FEW_IDS = 4_000_000
"""Most ids (of 8 bytes) that every task gets to pick out their texts; for more, texts are shuffled."""


def near_duplicates(
    documents: DataFrame, similarity: float = 0.75, words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents whose sets of word shingles are alike.

    Words are what stands between ASCII white space, A-Z lower-cased. Documents are linked when
    the Jaccard similarity of their distinct ``words``-word shingles is at least ``similarity``.
    A text of fewer words is one shingle; one without words (or null) has none and no links.
    Returns, for every row, the id, ``n_shingles``, ``component_id`` (least id reachable by
    links) and ``kept`` (whether that is its own). Rows that repeat an id are linked with what
    any of them is linked with. Other columns are ignored.

    Documents with equal sets are represented by one of them. MinHash bands find candidates,
    with a chance of missing a pair at 0.75 of about 2 in 10,000. A group of candidates is not
    expanded into pairs: its members are compared with one of them, then those still apart with
    another. What is then in different components is compared where it shares rare shingles.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stage(
        docs.mapInArrow(
            lambda it: _signatures(it, words),
            "id long, n_shingles long, h1 long, h2 long, bands array<long>, sketch array<long>",
        ),
        "llm/signatures",
    )
    kinds = signed.where("n_shingles > 0").groupBy("h1", "h2").agg(F.min("id").alias("first"))
    kinds = stage(kinds, "llm/kinds")
    of_kind = signed.join(kinds, ["h1", "h2"]).where("id = first")
    keys = of_kind.select("id", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("size")).where("size > 1")
    buckets = stage(keys.join(hubs, "key").drop("size"), "llm/buckets")
    sketches = signed.select("id", "n_shingles", "sketch")
    paired = stage(buckets.select("id").distinct(), "llm/paired")
    paired = F.broadcast(paired) if paired.count() <= FEW_IDS else paired
    sets = stage(
        docs.join(paired, "id", "left_semi").mapInArrow(
            lambda it: _shingle_sets(it, words), "id long, shingles array<long>, sketch array<long>"
        ),
        "llm/shingles",
    )
    vertices = kinds.select(F.col("first").alias("id")).distinct()

    pairs = buckets.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    links = _confirmed(pairs, sketches, sets, similarity)
    labels = stage(connected_components(vertices, _edges(links)), "llm/labels")

    apart = _apart(buckets, labels)
    pairs = apart.where("label <> hub.label").select(F.col("id").alias("a"), F.col("hub.id").alias("b"))
    links = links.unionByName(_confirmed(pairs, sketches, sets, similarity))
    labels = stage(connected_components(vertices, _edges(links)), "llm/labels")

    pairs = _sharing_rare(_apart(buckets, labels).select("id", "label").distinct(), sets, similarity)
    links = links.unionByName(_confirmed(pairs, sketches, sets, similarity))
    labels = connected_components(vertices, _edges(links))
    groups = stage(kinds.join(labels, F.col("first") == F.col("id")).select("h1", "h2", "label"), "llm/groups")
    out = signed.select("id", "n_shingles", "h1", "h2").join(groups, ["h1", "h2"], "left")
    component = F.coalesce("label", "id")
    return out.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _apart(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of buckets that span several components, each with a hub drawn for the bucket."""
    members = buckets.drop("hub").join(labels, "id")
    mixed = members.groupBy("key").agg(
        F.min("label").alias("low"),
        F.max("label").alias("high"),
        F.min(F.struct(F.xxhash64("id", "key").alias("order"), "id", "label")).alias("hub"),
    )
    return stage(members.join(mixed.where("low < high"), "key"), "llm/apart")


def _sharing_rare(docs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different components that share one of their rarest shingles.

    Two sets this similar differ in so few shingles that, in any common order, they share one of
    the first ``n - similarity * n + 1`` of each. Shingles of a single component come first in
    the order, then rare ones, so documents that have only a frequent passage in common drop out
    one by one and are never paired.
    """
    rows = sets.join(docs, "id").select("id", "label", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    seen = rows.groupBy("shingle").agg(F.count("*").alias("docs"), F.min("label").alias("low"), F.max("label").alias("high"))
    shared = rows.join(seen.where("low < high").select("shingle", "docs"), "shingle")
    percent = round(similarity * 100)
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("order"))
    rare = (
        shared.groupBy("id", "label", "n")
        .agg(F.array_sort(F.collect_list(F.struct("docs", "shingle"))).alias("order"))
        .withColumn("first", first.cast("int"))
        .where("first > 0")
        .select("id", "label", "n", F.explode(F.array_distinct(F.slice("order.shingle", F.lit(1), F.col("first")))).alias("shingle"))
    )
    met = (
        _meetings(stage(rare, "llm/rare"))
        .groupBy("id", "label")
        .agg(F.array_sort(F.collect_set("meeting")).alias("meetings"))
        .select("id", "label", "meetings", F.posexplode("meetings").alias("at", "meeting"))
        .select("id", "label", "meeting", F.slice("meetings", F.lit(1), F.col("at")).alias("before"))
    )
    met = stage(met.join(sets.select("id", "sketch", F.size("shingles").alias("n_shingles")), "id"), "llm/meetings")
    left, right = (
        met.select("meeting", *[F.col(c).alias(f"{c}_{x}") for c in ("id", "label", "n_shingles", "sketch", "before")])
        for x in ("a", "b")
    )
    once = ~F.arrays_overlap("before_a", "before_b")  # a pair is made at its first common meeting
    alike = (left["meeting"] == right["meeting"]) & (F.col("label_a") < F.col("label_b")) & _promising(similarity, *FINE) & once
    return left.join(right, alike).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def _meetings(rare: DataFrame) -> DataFrame:
    """Where documents (id, label, n) meet: one ``meeting`` for all shingles that the same ones share.

    The shingles of a passage mostly occur in the same documents and would propose the same pairs.
    A meeting is named by a hash of its documents; if two names were equal, more pairs would be
    compared, and none lost. Shingles of a single component are left out.
    """
    meetings = rare.groupBy("shingle").agg(
        F.bit_xor(F.xxhash64("id", "n")).alias("meeting"), F.min("label").alias("low"), F.max("label").alias("high")
    )
    return rare.join(meetings.where("low < high"), "shingle").select("id", "label", "meeting")


def _edges(links: DataFrame) -> DataFrame:
    return links.select(F.col("a").alias("src"), F.col("b").alias("dst"))


def sketch_limit(similarity: float, samples: int, bits: int) -> int:
    """Most differing sketch bits that a pair of this similarity has, but for one in thousands.

    The samples of two sets differ in about ``2 samples (1 - similarity)`` places; each flips one
    of the bits, and bits flipped twice are lost.
    """
    flips = 2 * samples * (1 - similarity) + 8 * math.sqrt(samples * similarity * (1 - similarity))
    differing = bits / 2 * (1 - (1 - 2 / bits) ** flips)
    return math.ceil(differing + 2 * math.sqrt(differing))


def _promising(similarity: float, samples: int, bits: int):
    """Whether sizes and sketches (columns with suffix _a and _b) allow this similarity."""
    flipped = F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(flipped, F.lit(0), lambda total, x: total + x)
    small, large = F.least("n_shingles_a", "n_shingles_b"), F.greatest("n_shingles_a", "n_shingles_b")
    return (small >= large * similarity) & (differing <= sketch_limit(similarity, samples, bits))


def _confirmed(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) that pass the sketches and whose full sets are as similar as asked."""
    pairs = pairs.distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(*[F.col(c).alias(f"{c}_{side}") for c in sketches.columns]), F.col(side) == F.col(f"id_{side}"))
    pairs = stage(pairs.where(_promising(similarity, *COARSE)).select("a", "b"), "llm/promising")
    for side in ("a", "b"):  # both full sets meet in one row
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"s_{side}")), side)
    common = F.size(F.array_intersect("s_a", "s_b"))
    union = F.size("s_a") + F.size("s_b") - common
    percent = round(similarity * 100)
    return stage(pairs.where(100 * common >= percent * union).select("a", "b"), "llm/links")


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """The id and the distinct shingles of every row, as sorted 64-bit names."""
    ids = batch.column("id").to_pylist()
    raw, offsets = text_buffer(batch.column("text"))
    for a, b in row_groups(offsets):
        part = raw[offsets[a] : offsets[b]]
        part = part + ((part >= 65) & (part <= 90)).astype(np.uint8) * np.uint8(32)
        symbols, ends = word_symbols(part, offsets[a : b + 1] - offsets[a])
        hashes = StretchHash(symbols)
        names = hashes.every(words)
        for row in range(b - a):
            first, last = int(ends[row]), int(ends[row + 1])
            if last - first >= words:
                yield ids[a + row], np.unique(names[first : last - words + 1])
            elif last > first:
                yield ids[a + row], hashes.of(np.array([first]), np.array([last]))
            else:
                yield ids[a + row], np.zeros(0, np.uint64)


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    numbers = pa.list_(pa.int64())
    schema = pa.schema([("id", pa.int64()), ("shingles", numbers), ("sketch", numbers)])
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = list(_sets(batch.slice(at, 1000), words))
            ends = np.cumsum([0, *(len(s) for _, s in rows)], dtype=np.int32)
            flat = np.concatenate([s for _, s in rows]).view(np.int64)
            sketches = [odd_sketch(min_hashes(s, FINE[0]), FINE[1]) for _, s in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in rows], pa.int64()), pa.ListArray.from_arrays(ends, pa.array(flat)), pa.array(sketches, numbers)],
                schema=schema,
            )


def min_hashes(shingles: np.ndarray, samples: int) -> np.ndarray:
    """The least value of the shingles under each of ``samples`` hash functions."""
    factors = (mix(np.arange(1, samples + 1, dtype=np.uint64) * BASE) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(factors), ~np.uint32(0))
    step = max(1, (1 << 17) // samples)
    for at in range(0, len(short), step):
        values = np.multiply.outer(factors, short[at : at + step])
        low = np.minimum(low, (values ^ (factors >> np.uint32(7))[:, None]).min(axis=1))
    return low


def odd_sketch(samples: np.ndarray, bits: int) -> np.ndarray:
    """Parities of how many (function, least value) samples fall on each of ``bits`` bits."""
    places = mix(samples.astype(np.uint64) * BASE + np.arange(len(samples), dtype=np.uint64)) % np.uint64(bits)
    odd = np.bincount(places.astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("id", pa.int64()), ("n_shingles", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64())]
        + [("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))]
    )
    weights = mix(np.arange(1, ROWS + 1, dtype=np.uint64) * BASE)
    salt = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        rows = []
        for doc, shingles in _sets(batch, words):
            both = [int(mix(shingles ^ x).sum().view(np.int64)) for x in (np.uint64(0), BASE)]
            low = min_hashes(shingles, COARSE[0])
            keys = mix((low.reshape(BANDS, ROWS) * weights).sum(axis=1) + salt)
            rows.append((doc, len(shingles), *both, keys.view(np.int64), odd_sketch(low, COARSE[1])))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema
            )
