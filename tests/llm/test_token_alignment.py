"""Token alignment against a version that compares every token's bytes with every other's."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from lastmile.llm.jobs import tokenizer_alignment
from lastmile.llm.token_alignment import align_documents, merge_ends, score_links

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.mark.parametrize("piece", [1, 2, 7, 256])
def test_merging_equals_comparing_all_ranges(piece):
    draw = random.Random(piece)
    for size in (1, 2, 5, 40, 300):
        a, b = (np.array(sorted({*draw.sample(range(1, 2 * size), size - 1), 2 * size})) for _ in range(2))
        ranges = [list(zip([0, *ends[:-1]], ends, strict=True)) for ends in (a.tolist(), b.tolist())]
        links = [(i, j) for i, (s, e) in enumerate(ranges[0]) for j, (t, f) in enumerate(ranges[1]) if max(s, t) < min(e, f)]
        assert list(zip(*(x.tolist() for x in merge_ends(a, b, piece)), strict=True)) == links


# Made up for the test: odd characters, special tokens' names, and texts that B can't keep.
TEXTS = [
    "plain words, and some more words", "unbelievably  spaced\n\n\ttext ", "été 中文字 \U0001f600 x\x00y", "", None,
    "a ▁ lower block", "<|endoftext|> and <s> <0x41> </s>", " ", "  two", "words " * 3000, "a\n b\n  c \n d  \n", "x \t", "x\u2003 y\x1c z",  "same same", "same same", "é ﬁ ½",
]


def brute(texts):
    """For every text its groups and its links."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a_tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    found = []
    for text in texts:
        spaced = " " + (text or "")
        encoded = a_tokenizer.encode(spaced, add_special_tokens=False)
        b_ids = b_tokenizer.encode(text or "")
        pieces = [b_tokenizer.id_to_piece(i) for i in b_ids]
        raw = [bytes([int(p[3:5], 16)]) if b_tokenizer.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b_ids, pieces, strict=True)]
        if not text or b"".join(raw) != spaced.encode():
            found.append(([], []))
            continue
        marks = [[], []]  # the token of A and of B that covers each byte
        for k, lengths in enumerate((_byte_lengths(a_tokenizer, encoded.ids), map(len, raw))):
            for at, n in enumerate(lengths):
                marks[k] += [at] * n
        links = sorted(set(zip(*marks, strict=True)))
        groups = []
        for n, (i, j) in enumerate(links):
            if not n or (i != links[n - 1][0] and j != links[n - 1][1]):
                groups.append((set(), set()))
            groups[-1][0].add(i)
            groups[-1][1].add(j)
        ids = [[[t[k] for k in sorted(side)] for side, t in zip(g, (encoded.ids, b_ids), strict=True)] for g in groups]
        found.append((ids, [(encoded.ids[i], b_ids[j]) for i, j in links]))
    return found


def _byte_lengths(tokenizer, ids):
    return [len(tokenizer.id_to_token(i)) for i in ids]  # one letter stands for each byte


def groups_of(row):
    i = j = 0
    groups = []
    for step in row.steps:
        if step == 3:
            groups.append([[], []])
        if step & 1:
            groups[-1][0].append(row.a_ids[i])
            i += 1
        if step & 2:
            groups[-1][1].append(row.b_ids[j])
            j += 1
    return groups


def test_alignment_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(0, "repeated id", 1)], "doc_id long, text string, row int")
    expected = brute([*TEXTS, "repeated id"])
    counts = Counter(link for _, links in expected for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    wanted = sorted(
        (i if i < len(TEXTS) else 0, groups, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        for i, (groups, links) in enumerate(expected)
    )
    assert sum(not w[1] for w in wanted) < 6

    def found(aligned, scores):
        scored = aligned.join(scores, "row")
        return sorted((r.doc_id, groups_of(r), len(r.steps), r.n_best, r.count_sum) for r in scored.collect())

    aligned, pairs = align_documents(docs)
    for most_known in (1000, 5, 0):  # the other pairs are joined
        assert found(aligned, score_links(aligned, pairs, most_known)) == wanted


def test_digest_of_groups(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in tokenizer_alignment(spark, str(tmp_path)).collect()}
    for i, (groups, links) in enumerate(brute(TEXTS)):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        sizes = [sum(len(g[k]) for g in groups) for k in (0, 1)]
        assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].n_links) == (*sizes, len(groups), len(links))
        assert got[i].groups_sha256 == (sha256(text.encode()).hexdigest() if text else "")


def test_no_documents(spark):
    assert score_links(*align_documents(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
