"""Quality rules whose thresholds follow what is usual in each language and source."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import and_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile.session import stage

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
ACCURACY = 1.02
"""Each bucket of a sketch ends this many times higher than it starts."""


class Rule(NamedTuple):
    """A measured value that must stay near the values of the document's language and source.

    ``spread`` is the least distance between quartile and median that counts as usual, so that a
    group in which nearly all values are equal does not reject every other one.
    """

    name: str
    value: str
    spread: float


RULES = (
    Rule("word length", "word_chars / n_words", 0.3),
    Rule("symbols", "n_symbols / word_chars", 0.01),
    Rule("repeated lines", "n_dup_lines / n_lines", 0.08),
    Rule("repeated words", "n_repeat_words / n_words", 0.04),
)


def measure_text(text: str, window: int = 5) -> tuple[int, ...]:
    """The ``MEASURES`` of one text: words, their characters, symbols, lines with a word, those
    equal to an earlier line, and words inside a window of words that occurs more than once."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(*(words[i:] for i in range(window)), strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, end = Counter(windows), 0
        for at, found in enumerate(windows):
            if counts[found] > 1:
                repeated += at + window - max(at, end)
                end = at + window
    chars = len(b"".join(words).decode())
    symbols = sum(map(text.count, SYMBOLS))
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated


def measure_documents(documents: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """``id``, ``lang``, ``source`` and the ``MEASURES`` of every document (null text: none)."""
    names = {"id": id_col, "lang": lang_col, "source": source_col}
    docs = documents.select(*[F.col(c).alias(n) for n, c in names.items()], F.col(text_col).cast("string").alias("text"))
    ddl = [f"{n} {docs.schema[n].dataType.simpleString()}" for n in names] + [f"{m} long" for m in MEASURES]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure_text(t.as_py() or "") for t in batch.column(3)]
            columns = list(zip(*found, strict=True)) or [()] * len(MEASURES)
            arrays = [*batch.columns[:3], *(pa.array(c, pa.int64()) for c in columns)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*names, *MEASURES])

    return docs.mapInArrow(measure, ", ".join(ddl))


def sketch_values(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Quantile sketches: how many documents of a language and source have values in each bucket.

    Buckets grow by the factor ``ACCURACY``, which bounds the relative error of every quantile.
    Sketches merge by adding up their counts, in any order and with the same result.
    """
    values = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.expr(r.value).alias("value")) for r in rules])
    found = measured.where("n_words > 0").select("lang", "source", F.explode(values).alias("v"))
    bucket = F.when(F.col("v.value") > 0, F.ceil(F.log(ACCURACY, "v.value"))).cast("int")
    return found.groupBy("lang", "source", "v.rule", bucket.alias("bucket")).agg(F.count("*").alias("n"))


def usual_ranges(sketches: DataFrame, rules: tuple[Rule, ...], width: float, least: int) -> DataFrame:
    """``low`` and ``high`` of every rule by its name, for each language and source.

    They lie ``width`` times the distance between quartile and median away from the median.
    Sources with fewer than ``least`` documents take the range of their language, and languages
    with fewer take that of all documents; both come from merged sketches.
    """
    levels = [["lang", "source", "rule", "bucket"], ["lang", "rule", "bucket"], ["rule", "bucket"]]
    merged = sketches.groupingSets(levels, "lang", "source", "rule", "bucket").agg(
        F.sum("n").alias("n"), (F.grouping("lang") + F.grouping("source")).alias("level")
    )
    group = Window.partitionBy("level", "lang", "source", "rule")
    up_to = F.sum("n").over(group.orderBy(F.asc_nulls_first("bucket")))
    merged = merged.withColumns({"up_to": up_to, "total": F.sum("n").over(group)})
    middle = F.coalesce(F.pow(F.lit(ACCURACY), F.col("bucket") - 0.5), F.lit(0.0))
    quartiles = [F.min(F.when(F.col("up_to") >= F.col("total") * q / 4, middle)).alias(f"q{q}") for q in (1, 2, 3)]
    found = merged.groupBy("level", "lang", "source", "rule").agg(F.max("total").alias("n"), *quartiles)
    spread = F.create_map(*[F.lit(x) for r in rules for x in (r.name, r.spread)])[F.col("rule")]
    found = found.withColumns({
        "low": F.col("q2") - width * F.greatest(F.col("q2") - F.col("q1"), spread),
        "high": F.col("q2") + width * F.greatest(F.col("q3") - F.col("q2"), spread),
    })
    entry = F.struct("rule", F.struct("low", "high"))
    found = found.groupBy("level", "lang", "source").agg(
        F.max("n").alias("n"), F.map_from_entries(F.collect_list(entry)).alias("ranges")
    )
    found = stage(found, "llm/usual-ranges")
    own, language, everywhere = (found.where(F.col("level") == level).alias(f"l{level}") for level in range(3))
    ranges = F.when(F.col("l0.n") >= least, F.col("l0.ranges")).when(F.col("l1.n") >= least, F.col("l1.ranges"))
    return (
        own.join(language, F.col("l0.lang").eqNullSafe(F.col("l1.lang")))
        .join(F.broadcast(everywhere))  # a single row
        .select("l0.lang", "l0.source", ranges.otherwise(F.col("l2.ranges")).alias("ranges"))
    )


def within(rule: Rule) -> Column:
    """Whether the document's value lies in the usual range of its group."""
    return F.expr(rule.value).between(F.col("ranges")[rule.name]["low"], F.col("ranges")[rule.name]["high"])


def judge_quality(
    documents: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    width: float = 5.0,
    least: int = 100,
    fewest_words: int = 10,
    most_repeated: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Which documents to keep, by rules whose thresholds adapt to language and source.

    A document fails outright (``base_failed``) with fewer than ``fewest_words`` words, or with
    more than ``most_repeated`` percent of them in repeated windows; else each rule compares its value with
    the ``usual_ranges`` of its group. Returns the id, the ``MEASURES``, ``base_failed``, ``broken``
    (names of the broken rules) and ``kept``.

    A null or empty text has no words and fails. A null language or source is a value like others.
    Rows that repeat an id are judged each by itself; other columns are ignored; no documents give
    no rows.
    """
    measured = stage(measure_documents(documents, id_col, text_col, lang_col, source_col), "llm/measures")
    ranges = usual_ranges(sketch_values(measured, rules), rules, width, least)
    same = reduce(and_, (measured[c].eqNullSafe(ranges[c]) for c in ("lang", "source")))
    judged = measured.join(ranges, same, "left")
    broken = F.filter(F.array(*[F.when(~within(r), F.lit(r.name)) for r in rules]), lambda name: name.isNotNull())
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = judged.select(
        F.col("id").alias(id_col), *MEASURES, failed.alias("base_failed"),
        F.when(F.col("n_words") > 0, broken).otherwise(F.array().cast("array<string>")).alias("broken"),
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
