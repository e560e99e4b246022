"""Builders of small corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def corpus():
    """Made-up documents with shared passages, copies, runs of one word and odd rows."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["a", "the"] * 60

    def prose(n):
        return " ".join(draw.choices(words, k=n))

    shared, runs = prose(60), "a " * 90
    rows = [(i, f"{prose(draw.randrange(1, 90))} {shared if i % 4 == 0 else ''} {prose(20)}") for i in range(40)]
    rows += [(100 + i, rows[i][1]) for i in range(5)]
    rows += [(110 + i, f"{rows[7][1]} x{i}") for i in range(5)]
    rows += [(120, runs), (121, f"b {runs}"), (122, None), (123, ""), (124, "été " * 200), (125, "one two")]
    return rows
