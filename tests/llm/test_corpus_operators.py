"""Corpus operators against brute-force versions, round trips and held-out accuracy."""

from __future__ import annotations

import itertools
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lastmile.llm import near_duplicates as near_duplicate_steps
from lastmile.llm import repeats
from lastmile.llm.decontamination import find_contamination
from lastmile.llm.embeddings import near_vectors
from lastmile.llm.host_reputation import filter_urls
from lastmile.llm.language import identify_languages, train_language_model
from lastmile.llm.main_text import extract_main_text, page_blocks, train_labeller
from lastmile.llm.near_duplicates import near_duplicates
from lastmile.llm.packing import WordTokenizer, pack_documents
from lastmile.llm.page_layouts import MAIN, example_page
from lastmile.llm.personal_data import find_personal_data, redact_personal_data
from lastmile.llm.recompression import remove_repeated_passages
from lastmile.llm.substrings import remove_repeated_strings


def frame(spark, rows):
    """With a column whose name clashes with one that operators use."""
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int")


def kept(items, length):
    """Whether each item of each sequence stays when repeated windows go."""
    seen = Counter(tuple(s[i : i + length]) for s in items.values() for i in range(len(s) - length + 1))
    out = {}
    for key, s in items.items():
        stays = [True] * len(s)
        for i in range(len(s) - length + 1):
            if seen[tuple(s[i : i + length])] > 1:
                stays[i : i + length] = [False] * length
        out[key] = stays
    return out


@pytest.mark.parametrize("crowd", [200, 2])
def test_repeated_strings(spark, corpus, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = {i: (t or "").encode() for i, t in corpus}
    stays = kept(texts, 80)
    got = {r.doc_id: r for r in remove_repeated_strings(frame(spark, corpus), 80).collect()}
    for i, text in texts.items():
        rest = bytes(itertools.compress(text, stays[i]))
        assert (got[i].n_bytes, got[i].n_removed) == (len(text), stays[i].count(False))
        assert got[i].n_spans == sum(not k for k, _ in itertools.groupby(stays[i]))
        assert got[i].kept_sha256 == sha256(rest).hexdigest()


@pytest.mark.parametrize("crowd", [200, 2])
def test_repeated_passages(spark, corpus, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    words = {i: (t or "").encode().split() for i, t in corpus}
    stays = kept(words, 20)
    got = {r.doc_id: r for r in remove_repeated_passages(frame(spark, corpus), 20).collect()}
    for i, w in words.items():
        rest = b" ".join(itertools.compress(w, stays[i]))
        assert (got[i].n_words, got[i].n_removed) == (len(w), stays[i].count(False))
        assert got[i].kept_sha256 == sha256(rest).hexdigest()


def test_near_duplicates(spark, corpus):
    sets = {}
    for i, t in corpus:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame(spark, corpus)).collect()}
    assert got == {i: (len(sets[i]), g, g == i) for i, g in group.items()}


def test_documents_meet_once_for_a_whole_passage(spark, monkeypatch):
    staged = []

    def stage(df, name):
        staged.append(df.localCheckpoint())
        return staged[-1]

    monkeypatch.setattr(near_duplicate_steps, "stage", stage)
    passage = list(range(36))
    rows = [(i, i, [*passage, *range(100 * i, 100 * i + 4)], [0] * 64) for i in range(1, 5)]
    sets = spark.createDataFrame(rows, "id long, label long, shingles array<long>, sketch array<long>")
    pairs = near_duplicate_steps._sharing_rare(sets.select("id", "label"), sets.drop("label"), 0.75)
    assert sorted(map(tuple, pairs.collect())) == list(itertools.combinations(range(1, 5), 2))
    assert [df.count() for df in staged if "sketch" in df.columns] == [4]  # not one row for each shingle


def test_clean_documents_without_own_id_stay(spark):
    texts = [" ".join(f"{c}{i}" for i in range(30)) for c in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (8, texts[4])]
    rows += [(9, texts[5]), (3, texts[5]), (None, texts[5])]
    got = corpus_pipeline.without_near_duplicates(spark, frame(spark, rows), "").collect()
    assert sorted((r.text, r.doc_id) for r in got) == list(zip(texts, [None, None, 7, 7, 8, 3], strict=True))


@pytest.mark.parametrize("block", [1 << 24, 60])
def test_contamination(spark, corpus, block):
    items = [(1, corpus[4][1]), (2, "one two"), (3, None), (4, corpus[9][1][:200])]
    bench = spark.createDataFrame(items, "item_id long, text string")

    def words(t):
        return re.findall("[0-9a-z\x80-\U0010ffff]+", (t or "").lower())

    got = {r.doc_id: r for r in find_contamination(frame(spark, corpus), bench, block_bytes=block).collect()}
    for i, t in corpus:
        w, hit, found = words(t), set(), set()
        for item, text in items:
            b = words(text)
            n = min(13, len(b))
            windows = {tuple(b[k : k + n]) for k in range(len(b) - n + 1)} if b else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(str(item))
        names = ",".join(sorted(found))
        assert (got[i].n_words, got[i].n_hit, got[i].n_items) == (len(w), len(hit), len(found))
        assert got[i].items_sha256 == sha256(names.encode()).hexdigest()
        assert got[i].contaminated == (bool(hit) and 20 * len(hit) >= len(w))


def test_packing_is_a_round_trip(spark, corpus):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [*corpus, (200, "It's  fine... (İstanbul), naïve—yes?! 3.14, x.\u00a0y don't."), (201, "word " * 5000)]
    # Made up: letters that end in a combining mark in lower case, and names of special tokens.
    rows += [(202, "BİLGİ! İ. İ, Ω; ß."), (203, "<|endoftext|> a<|startoftext|>b. <|ENDOFTEXT|>a, WORD. Word!")]
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(frame(spark, rows), with_ids=True).collect():
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for r in sorted(docs[i], key=lambda r: r.start):
            part = np.array(ids[at : at + r.length], "<u4").tobytes()
            assert (r.start, r.doc_tokens, r.ids_crc32, r.ids) == (at, len(ids), zlib.crc32(part), part)
            at += r.length
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048 and at & (at - 1) == 0  # full, or a power of two


def test_near_vectors(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + 0.25 * draw.normal(size=16)).tolist(), i % 2) for i in range(120)]
    rows += [(200 + i, rows[i][1], rows[i][2]) for i in range(4)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, rows[0][1], None)]
    links = {i: set() for i, *_ in rows}
    usable = [(i, np.array(v), label) for i, v, label in rows if i < 300]
    for (a, x, la), (b, y, lb) in itertools.combinations(usable, 2):
        if la == lb and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93:
            links[a].add(b)
            links[b].add(a)
    group = {i: i for i in links}
    for _ in links:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(df, tile=10).collect()}
    assert got == {i: (len(links[i]), group[i], group[i] == i) for i in links}
    assert any(links.values())


def test_url_rules_and_reputation(spark):
    urls = ["http://A.com/x?q#f", "https://bad.org/p", "https://new.org/p", "no scheme", None, "x://www.s.com/en/1", "x://s.com/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = [("bad.org", True)] * 50 + [(f"h{i % 20}.org", False) for i in range(900)]
    outcomes = spark.createDataFrame(seen, "host string, bad boolean")
    rules = [("allow", "com/"), ("block", "s.com/en/"), ("allow", "www.s.com/en/")]
    got = [tuple(r) for r in filter_urls(pages, outcomes, rules).orderBy("page_id").collect()]
    assert got == [
        (0, "a.com", "/x", "com/", "allow"),
        (1, "bad.org", "/p", None, "block"),
        (2, "new.org", "/p", None, "allow"),
        (3, "", "", None, "allow"),
        (4, "", "", None, "allow"),
        (5, "www.s.com", "/en/1", "www.s.com/en/", "allow"),
        (6, "s.com", "/en/1", "s.com/en/", "block"),
    ]


def test_hosts_without_labelled_pages(spark):
    hosts = ["new.bad.org", "new.good.org", "new.org", "new.worse", "new.other", "good.bad.org"]
    pages = spark.createDataFrame([(h, f"https://{h}/p") for h in hosts], "page_id string, url string")
    seen = [(f"{h}.bad.org", True) for h in "abcde" * 20] + [(f"h{i % 30}.worse", True) for i in range(300)]
    seen += [("good.bad.org", False)] * 200 + [("a.good.org", False)] * 50 + [(f"h{i % 20}.org", False) for i in range(900)]
    verdicts = {}
    for name, outcomes in (("mixed", seen), ("bad", [s for s in seen if s[0] != "good.bad.org"])):
        got = filter_urls(pages, spark.createDataFrame(outcomes, "host string, bad boolean")).where("verdict = 'block'")
        verdicts[name] = {r.page_id for r in got.collect()}
    assert verdicts == {"mixed": {"new.worse"}, "bad": {"new.bad.org", "new.worse", "good.bad.org"}}


def test_personal_data(spark):
    # Addresses and numbers are made up for the test.
    text = "é 😀 a@b.example, 10.0.0.7 and 999.1.1.1\ncall +1 (555) 010-9999 card 4111 1111 1111 1111"
    rows = [(1, text), (2, None), (3, "a" * 30000 + "@"), (4, "7" * 30000)]
    rows += [(10 + i, f"line {i} zorblax wrote to q@r.example") for i in range(4)] + [(20 + i, f"line {i} wrote to") for i in range(40)]
    docs = frame(spark, rows)
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    places = [(k, text.index(v), len(v)) for k, v in (
        ("email", "a@b.example"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"))]
    assert got[1].spans == ",".join(f"{k}:{s}:{s + n}" for k, s, n in places)
    assert got[1].base_sha256 == sha256(got[1].spans.encode()).hexdigest()
    assert [got[i].spans for i in (2, 3, 4)] == ["", "", ""]
    assert "term:7:14" in got[10].spans and "term:0:4" not in got[10].spans
    clean = {r.doc_id: r.text for r in redact_personal_data(docs).collect()}
    assert clean[1] == "é 😀 [EMAIL], [IP] and 999.1.1.1\ncall [PHONE] card [CARD]"
    assert clean[2] is None and clean[10] == "line 0 [TERM] wrote to [EMAIL]"


def test_terms_reveal_data_written_once(spark):
    # The name and the address are made up for the test.
    text = "Zorblax moved here.\nAsk Zorblax and the others.\nThe house of Zorblax: q@r.example and more"
    rows = [(1, text), (2, "Quibnix wrote to s@t.example"), (3, "Quibnix is here")]
    rows += [(10 + i, f"the {i}\nand the house of the others\nask and the more") for i in range(60)]
    got = {r.doc_id: r.spans.split(",") for r in find_personal_data(frame(spark, rows)).collect()}
    at = text.index("q@r.example")
    assert got[1] == [f"email:{at}:{at + 11}"] + [f"term:{m.start()}:{m.end()}" for m in re.finditer("Zorblax", text)]
    assert got[2] == ["email:17:28"] and got[10] == [""]


def test_languages_held_out(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.where(~held_out))
    found = identify_languages(docs.where(held_out), model, keep=["lang"]).where("kept.lang is not null")
    right, total = found.agg(F.avg((F.col("kept.lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert right > 0.98 and total > 100
    odd = frame(spark, [(1, None), (2, ""), (3, "12 …—!"), (4, "the and of with that is " * 9 + "que los las para con una " * 9)])
    got = {r.doc_id: r for r in identify_languages(odd, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert [s.lang for s in got[4].spans] == ["en", "es"]


@pytest.mark.parametrize("tag", [
    "<video-player src='a'></video-player>", "<select-menu>", "<svg/>", '<svg class="a>b" />', "<math />",
    "<video src='a'>unseen</video>", '<svg title="a/>b"><path/>unseen</svg>', "<script\n>unseen</script>",
])
def test_text_after_elements_stays(tag):
    blocks = page_blocks(f"<p>before</p>{tag}<p>after</p><video>unseen</video><p>end</p>")
    assert [text for text, *_ in blocks] == ["before", "after", "end"]


@pytest.mark.parametrize(
    "html",
    [
        "<a" * 500_000,
        '<a =">" ' * 120_000,
        "<script " * 120_000,
        "<div class=x>t" * 100_000,
        "<div>" * 100_000 + "</p>x</b>" * 100_000,
        "<p " + " " * 1_000_000,
    ],
    ids=["unclosed tags", "quoted ends", "unclosed scripts", "deep nesting", "stray ends", "spaces"],
)
def test_broken_pages_take_little_time(html):
    before = time.process_time()
    page_blocks(html)
    assert time.process_time() - before < 3


def test_character_references_of_any_length():
    assert [t for t, *_ in page_blocks(f"<p>&#{'0' * 5000}65;&#{'9' * 5000};&amp;</p>")] == ["A\ufffd&"]


STORY = ["The river rose again last night.", "Two bridges were closed & traffic was sent round the town.", "Repairs begin on Monday."]
TEXT = "".join(f"<p>{s.replace('&', '&amp;')}</p>" for s in STORY)
MENU = "<ul class='menu'><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/contact'>Contact</a></li></ul>"
LAYOUTS = {  # made-up pages, laid out as common publishing systems do
    "article": f"<nav>{MENU}</nav><article>{TEXT}</article><footer><p>© 2024 All rights reserved</p></footer>",
    "article with class": f"<header><a href='/'>Daily news</a></header><main><article class='post hentry'>{TEXT}</article></main>",
    "entry content": f"<div id='header'>{MENU}</div><div class='entry-content'>{TEXT}</div><div id='footer'>Powered by a blog</div>",
    "sidebar": f"<div id='main'>{TEXT}</div><div class='sidebar'><h3>Most popular</h3><a href='/x'>Ten tips</a></div>",
    "comments": f"<article>{TEXT}</article><div class='comments'><h3>2 comments</h3><p>Anonymous says: great post</p></div>",
    "cookies": f"<div class='cookie-notice'><p>We use cookies to improve your experience</p></div><article>{TEXT}</article>",
    "advert": f"<article>{TEXT}</article><div class='advertisement'><p>Buy now, only today</p></div>",
    "table": f"<table><tr><td class='nav'>{MENU}</td><td class='content'>{TEXT}</td></tr></table>",
    "newsletter": f"<main>{TEXT}</main><form class='newsletter'><p>Subscribe to our newsletter</p><button>Submit</button></form>",
    "related": f"<article>{TEXT}</article><aside class='related'><h4>Related articles</h4><a href='/y'>Old bridge</a></aside>",
}


def test_main_text_of_common_layouts(spark, data_root):
    labeller = train_labeller(spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")))
    rows = [(name, "u", f"<html><head><title>Floods</title></head><body>{body}</body></html>") for name, body in LAYOUTS.items()]
    got = extract_main_text(spark.createDataFrame(rows, "page_id string, url string, html string"), labeller)
    assert {r.page_id: r.text for r in got.collect()} == dict.fromkeys(LAYOUTS, " ".join(STORY))


def test_documents_in_several_languages_stay(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    texts = docs.where("lang is not null and length(text) > 600").groupBy("lang").agg(F.min(F.substring("text", 1, 600)).alias("text"))
    mixed = " ".join(r.text for r in texts.collect())
    given = docs.select("doc_id", "text", "lang").union(spark.createDataFrame([(-1, mixed, None), (-2, "日本語 " * 50, None)], "doc_id long, text string, lang string"))
    got = corpus_pipeline.known_language(spark, given, "").where("doc_id < 0").collect()
    assert texts.count() >= 3 and [r.doc_id for r in got] == [-1]


def test_main_text_of_unseen_pages(spark):
    draw = random.Random(99)
    words = [f"word{i}" for i in range(300)]
    pages = [example_page(draw, words) for _ in range(60)]
    df = spark.createDataFrame([(i, "u", h.replace(MAIN, "")) for i, h in enumerate(pages)], "page_id long, url string, html string")
    labeller = train_labeller(df)
    odd = spark.createDataFrame([(100, "u", None), (101, "u", ""), (102, "u", "<p class='x>a < b")], df.schema)
    got = {r.page_id: r for r in extract_main_text(df.union(odd), labeller).collect()}
    same = sum(got[i].text == " ".join(t.lstrip(MAIN) for t, *_ in page_blocks(h) if t.startswith(MAIN)) for i, h in enumerate(pages))
    assert same >= 0.8 * len(pages)
    assert got[100].text == got[101].text == "" and got[102].n_chars == len(got[102].text)


def test_empty_tables(spark):
    docs = frame(spark, []).drop("row")
    for operator in (near_duplicates, remove_repeated_strings, remove_repeated_passages, pack_documents, find_personal_data):
        assert operator(docs).count() == 0
    assert find_contamination(docs, docs.withColumnRenamed("doc_id", "item_id")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors(vectors).count() == 0
    assert identify_languages(docs, train_language_model(docs.withColumn("lang", F.lit("en")))).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(pages, train_labeller(pages)).count() == 0
    assert filter_urls(pages, spark.createDataFrame([], "host string, bad boolean")).count() == 0


def test_words_in_use_are_not_encoded_again_when_too_many_are_known(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = WordTokenizer(file.read(), most_words=3)
    first = words.encode(["one two three four five"])[0]
    learnt, learn = [], words._learn
    monkeypatch.setattr(words, "_learn", lambda new: (learnt.append(set(new)), learn(new)))
    assert words.encode(["four six", "five"])[1] == first[-4:]
    assert learnt == [{b"six"}] and b"one" not in words.words
