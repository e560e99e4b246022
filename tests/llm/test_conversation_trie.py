"""The conversation trie against dictionaries over all prefixes."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from lastmile.llm.conversation_trie import Node, conversation_trie, node_of


def test_radix_tree_grows_through_all_layouts():
    root, keys = Node(b"", 0), [bytes([i, 7, 7, i % 3]) for i in range(256)] + [b"\x05\x07", b""]
    random.Random(1).shuffle(keys)
    sizes = []
    for i, key in enumerate(keys):
        node_of(root, key).members.append(i)
        sizes.append(root.size)
    assert sorted(set(sizes)) == [4, 16, 48, 256]
    assert all(node_of(root, key).members == [i] for i, key in enumerate(keys))


def conversations():
    """Made-up chats that branch at every depth, with copies, nulls, ties and rows without an id."""
    draw = random.Random(3)
    paths = [[]]
    for _ in range(60):
        paths.append([*draw.choice(paths), (draw.choice(["user", "bot", None]), draw.choice(["a", "b c", "", None, "d  e\nf"]))])
    rows = [(c, t, *turn, "x") for c in range(-40, 160) for t, turn in enumerate(draw.choice(paths))]
    rows += [(c, t, "user", "the same", "x") for c in range(200, 320) for t in range(3)]
    rows += [(400, None, "user", "late", "x"), (400, 0, "user", "first", "x"), (401, 1, "bot", "tie", "x"), (401, 1, "a", "tie", "x")]
    return [*rows, rows[0], (None, 0, "user", "lost", "x")]


def expected(rows, ids):
    turns = {c: [] for c in ids}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            children[path[: d - 1]].update([path[:d]] if d else [])
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, own in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(own) - 1) * len(path[-1][1].split()) if path else 0
    nodes = {
        (min(m), len(p)): (min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p]) for p, m in members.items()
    }
    return nodes, {c: (min(members[p]), len(p)) for c, p in paths.items()}


@pytest.mark.parametrize("per_task", [50_000, 20, 5])
def test_trie_of_branching_conversations(spark, per_task):
    rows, ids = conversations(), range(-40, 170)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string")
    nodes, ends = conversation_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"), per_task)
    wanted_nodes, wanted_ends = expected(rows, ids)
    found = nodes.collect()
    assert len(found) == len(wanted_nodes)
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == wanted_nodes
    assert {r.conv_id: (r.node_conv_id, r.depth) for r in ends.collect()} == wanted_ends


def test_no_conversations(spark):
    nodes, ends = conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.count() == ends.count() == 0
