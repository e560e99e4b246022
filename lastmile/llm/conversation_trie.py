"""Shared beginnings of conversations, as a trie with one node for each distinct prefix."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.session import stage

WIDTH = 20
"""Bytes of a turn's id: 16 of the SHA-256 of role and text, then its number of words."""

WORD = r"[^\x20\x09-\x0D]+"
PER_TASK = 50_000

ROWS = pa.schema({
    "kind": pa.string(), "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(),
    "parent": pa.binary(), "name": pa.binary(), "n_convs": pa.int64(), "n_children": pa.int64(),
    "n_leaves": pa.int64(), "saved_words": pa.int64(), "key": pa.binary(),
})
DDL = ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'string' if f.type == pa.string() else 'long'}" for f in ROWS)


class Node:
    """A node of an adaptive radix tree; the keys below it agree in their first ``end`` bytes.

    Bytes without a branch take no node of their own. Up to 4 and up to 16 children lie beside
    their key bytes, up to 48 are found through an index over all byte values, and more than that
    have one place for each byte value.
    """

    __slots__ = ("below", "children", "convs", "end", "index", "key", "least", "leaves", "members", "saved", "size", "tops")

    def __init__(self, key: bytes, end: int):
        self.key, self.end = key, end
        self.size, self.index, self.below = 4, bytearray(), []
        self.convs, self.least, self.children, self.leaves, self.saved = 0, None, 0, 0, 0
        self.members: list[int] = []
        self.tops: list[int] = []

    def place(self, byte: int) -> int:
        """Where the child for ``byte`` lies, or -1."""
        if self.size <= 16:
            return self.index.find(byte)
        if self.size == 48:
            return self.index[byte] - 1
        return byte if self.below[byte] else -1

    def put(self, byte: int, child: Node) -> None:
        at = self.place(byte)
        if at >= 0:
            self.below[at] = child
            return
        if self.size == len(self.below) < 256:
            self.grow()
        if self.size == 256:
            self.below[byte] = child
            return
        self.below.append(child)
        if self.size == 48:
            self.index[byte] = len(self.below)
        else:
            self.index.append(byte)

    def grow(self) -> None:
        if self.size == 4:
            self.size = 16
        elif self.size == 16:
            places = bytearray(256)
            for at, byte in enumerate(self.index, 1):
                places[byte] = at
            self.size, self.index = 48, places
        else:
            self.below = [self.below[at - 1] if at else None for at in self.index]
            self.size, self.index = 256, bytearray()

    def add(self, convs: int, least: int, children: int, leaves: int, saved: int) -> None:
        self.convs += convs
        self.least = least if self.least is None else min(least, self.least)
        self.children += children
        self.leaves += leaves
        self.saved += saved


def common_end(a: bytes, b: bytes, start: int, end: int) -> int:
    """Up to where ``a`` and ``b`` agree from ``start`` on, at most ``end``."""
    differ = int.from_bytes(a[start:end]) ^ int.from_bytes(b[start:end])
    return end - (differ.bit_length() + 7) // 8


def node_of(root: Node, key: bytes) -> Node:
    """The node at which ``key`` ends; it is made where there is none."""
    node = root
    while node.end < len(key):
        byte = key[node.end]
        at = node.place(byte)
        if at < 0:
            child = Node(key, len(key))
            node.put(byte, child)
            return child
        child = node.below[at]
        agree = common_end(child.key, key, node.end, min(child.end, len(key)))
        if agree < child.end:
            fork = Node(key, agree)
            fork.put(child.key[agree], child)
            node.put(byte, fork)
            child = fork
        node = child
    return node


def name_of(key: bytes) -> bytes:
    return sha256(key).digest()[:16]


class Edge(NamedTuple):
    """A radix node with the one above it, and whether the least or greatest key runs through it."""

    node: Node
    above: Node | None
    first: bool
    last: bool


def trie_rows(root: Node, first: bytes, last: bytes, whole: bool, named: bool) -> Iterator[tuple]:
    """Rows in the form of ``ROWS`` for a tree over a sorted run of keys, from ``first`` to ``last``.

    Only byte depths at which a turn ends make a node of the trie. Prefixes of ``first`` and
    ``last`` may go on in neighbouring runs, unless the run is the ``whole`` input: what they hold
    by themselves is left open, as a row with its key, for a later run over all open rows.
    """
    edges = [Edge(root, None, not whole, not whole)]
    for node, _, on_first, on_last in edges:  # grows while it is read
        end = node.end
        for child in filter(None, node.below):
            byte = child.key[end]
            edges.append(Edge(
                child, node, on_first and first[end : end + 1] == bytes([byte]), on_last and last[end : end + 1] == bytes([byte])
            ))
    rows: list[list] = []
    for node, above, on_first, on_last in reversed(edges):
        at = node.end - node.end % WIDTH
        if on_first or on_last:
            key = node.key[:at]
            name = name_of(key) if node.tops or node.members else None
            for top in node.tops:
                rows[top][4] = name
            yield from (("member", c, at // WIDTH, None, name, *[None] * 6) for c in node.members)
            if node.convs:
                yield "open", node.least, None, None, None, None, node.convs, node.children, node.leaves, node.saved, key
            continue
        leaf, depth = node.children == 0, at // WIDTH
        while at > (above.end if above else -1):
            node.leaves += leaf
            node.saved += (node.convs - 1) * int.from_bytes(node.key[max(at - 4, 0) : at])
            for top in node.tops:
                rows[top][3] = node.least
            name = name_of(node.key[:at]) if named else None
            rows.append(["node", node.least, at // WIDTH, None, None, name, node.convs, node.children, node.leaves, node.saved, None])
            node.tops, node.children, leaf, at = [len(rows) - 1], 1, False, at - WIDTH
        yield from (("member", c, depth, node.least, *[None] * 7) for c in node.members)
        if above:
            above.add(node.convs, node.least, node.children, node.leaves, node.saved)
            above.tops += node.tops
    yield from rows


def conversation_keys(turns: DataFrame, conversations: DataFrame | None, names: dict[str, str]) -> DataFrame:
    """One open row for each conversation: its key is the ids of its turns in a row."""
    role, text = (F.coalesce(F.col(names[c]).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)
    turn_id = F.concat(F.substring(content, 1, 2 * (WIDTH - 4)), F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 8, "0"))
    conv_id = F.col(names["conv_id"]).cast("long").alias("least")
    found = turns.select(conv_id, F.struct(F.col(names["turn"]), role, turn_id.alias("id")).alias("turn"))
    if conversations is not None:
        found = found.unionByName(conversations.select(conv_id), allowMissingColumns=True)
    ids = F.transform(F.sort_array(F.collect_list("turn")), lambda turn: turn["id"])
    found = found.where("least is not null").groupBy("least").agg(F.unhex(F.array_join(ids, "")).alias("key"))
    zero = F.lit(0).cast("long")
    return found.select("key", F.lit(1).cast("long").alias("convs"), "least", *(zero.alias(c) for c in ("children", "leaves", "saved")))


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    per_task: int = PER_TASK,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' turns, and the node at which each conversation ends.

    A node is a distinct sequence of the first ``depth`` turns (role and text) of a conversation;
    the root has none. It is known by its depth and ``conv_id``, the least of the conversations
    that start with it. The first frame has one row for each node: ``parent_conv_id`` (null for
    the root), ``n_convs``, ``n_children``, and over the node and all below it ``n_leaves`` (nodes
    without children) and ``saved_words`` (words of last turns that need not be stored or computed
    again for further conversations). The second has ``conv_id``, ``node_conv_id`` and ``depth``.

    Turns are ordered by ``turn_col``, null first; equal ones by role, then by a hash of their
    content, and repeated rows are turns of their own. A null role or text is empty. Rows without
    a conversation id are ignored, as are other columns. ``conversations`` may name conversations
    that have no turns; they end at the root. Without conversations there is no node.

    Keys are sorted over the cluster; each task builds a radix tree of its run, of about
    ``per_task`` keys at most, and leaves open what neighbours may share. Open rows are few and go
    through the same step until one task can close them. A task holds the ids of its
    conversations' turns (``WIDTH`` bytes each), never their texts.
    """
    spark = turns.sparkSession
    names = {"conv_id": conv_col, "turn": turn_col, "role": role_col, "text": text_col}
    records = stage(conversation_keys(turns, conversations, names), "llm/conversation-keys")
    count, rounds, most = records.count(), [], int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = 1 if count <= per_task // 50 else max(most, count // per_task + 1)
    while True:
        runs = records.coalesce(1) if tasks == 1 else records.repartitionByRange(tasks, "key", "least")
        step = _tree_step(whole=tasks == 1, first_round=not rounds)
        rounds.append(stage(runs.sortWithinPartitions("key", "least").mapInArrow(step, DDL), "llm/conversation-trie"))
        if tasks == 1:
            break
        left = rounds[-1].where("kind = 'open'")
        columns = {"n_convs": "convs", "conv_id": "least", "n_children": "children", "n_leaves": "leaves", "saved_words": "saved"}
        records = left.select("key", *(F.col(c).alias(n) for c, n in columns.items()))
        tasks = min(tasks // 2, records.count() // per_task + 1)
    rows = reduce(DataFrame.union, rounds).where("kind <> 'open'")
    if len(rounds) > 1:
        named = rows.where("name is not null").select(F.col("name").alias("parent"), F.col("conv_id").alias("found"))
        rows = rows.join(named, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "found"))
    nodes = rows.where("kind = 'node'").select(
        F.col("conv_id").alias(conv_col), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words"
    )
    ends = rows.where("kind = 'member'").select(F.col("conv_id").alias(conv_col), F.col("parent_conv_id").alias("node_conv_id"), "depth")
    return nodes, ends


def _tree_step(whole: bool, first_round: bool):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, first, last = Node(b"", 0), None, b""
        for batch in batches:
            for key, convs, least, *below in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                node = node_of(root, key)
                node.add(convs, least, *below)
                if first_round:
                    node.members.append(least)
                first, last = key if first is None else first, key
        if first is None:
            return
        block: list[tuple] = []
        for row in trie_rows(root, first, last, whole, named=not first_round):
            block.append(row)
            if len(block) == 20_000:
                yield _batch(block)
                block = []
        yield _batch(block)

    return build


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(ROWS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ROWS, strict=True)], schema=ROWS)
