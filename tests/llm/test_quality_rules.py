"""Quality rules against plain counts, and their adaptive thresholds on made-up groups."""

from __future__ import annotations

import random
import re
from collections import Counter

from lastmile.llm.quality_rules import MEASURES, RULES, judge_quality, measure_text, sketch_values, usual_ranges

WORD = r"[^\x20\x09-\x0D]+"


def counted(text):
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), repeated, len(covered)


def test_measures_equal_plain_counts():
    draw = random.Random(2)
    texts = ["", " \n\t", "a b c d e a b c d e", "é x # $$\n\n x\r\nx\r\n", "a " * 3000, "one\x0btwo\x0cthree\x1cfour"]
    texts += [" ".join(draw.choices(["a", "b", "b\n", "c#", "été"], k=draw.randrange(60))) for _ in range(200)]
    for text in texts:
        assert measure_text(text) == counted(text)


def prose(draw, length, size):
    return " ".join("".join(draw.choices("abcdefgh", k=draw.choice([length - 1, length, length + 1]))) for _ in range(size))


def test_thresholds_follow_language_and_source(spark):
    """Long words are usual in one language, symbols in one source; elsewhere they are not."""
    draw = random.Random(4)
    rows = [(i, prose(draw, 5, 60), "en", "news") for i in range(150)]
    rows += [(1000 + i, prose(draw, 11, 60), "de", "news") for i in range(150)]
    rows += [(2000 + i, prose(draw, 5, 60).replace(" ", " #"), "en", "code") for i in range(150)]
    rows += [(3000, prose(draw, 11, 60), "en", "news"), (3001, prose(draw, 5, 60), "de", "news")]
    rows += [(3002, prose(draw, 5, 60).replace(" ", " #"), "en", "news"), (3003, prose(draw, 11, 60), "de", "rare")]
    rows += [(3004, "few words", "en", "news"), (3005, None, None, None), (3006, "", "en", None), (3007, "a b c d e " * 90, "en", "news")]
    rows += [(0, "x", "en", "news")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, n_words int")
    got = judge_quality(docs).collect()
    assert len(got) == len(rows)
    kept = Counter(r.doc_id for r in got if r.kept)
    assert all(kept[i] == 1 for start in (0, 1000, 2000) for i in range(start, start + 150))
    assert [kept[i] for i in range(3000, 3008)] == [0, 0, 0, 1, 0, 0, 0, 0]
    failed = {r.doc_id for r in got if r.base_failed}
    assert failed == {0, 3004, 3005, 3006, 3007}
    broken = {r.doc_id: r.broken for r in got}
    assert (broken[3000], broken[3002], broken[3005]) == (["word length"], ["symbols"], [])


def test_merged_sketches_equal_one_sketch(spark):
    """Ranges from sketches of two parts are those of the whole, and close to exact quartiles."""
    draw = random.Random(6)
    values = [(0, "en", "a", 100, round(100 * draw.lognormvariate(1.5, 0.4)), 0, 1, 0, 0) for _ in range(1000)]
    schema = ", ".join(["id long", "lang string", "source string", *(f"{m} long" for m in MEASURES)])
    whole, *parts = (sketch_values(spark.createDataFrame(v, schema)) for v in (values, values[:300], values[300:]))
    ranges = [usual_ranges(s, RULES, 1.0, 10).first().ranges for s in (whole, parts[0].union(parts[1]))]
    assert ranges[0] == ranges[1]
    lengths = sorted(v[4] / 100 for v in values)
    low, high = ranges[0]["word length"]
    assert abs(low / lengths[249] - 1) < 0.05 and abs(high / lengths[749] - 1) < 0.05


def test_no_documents(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
