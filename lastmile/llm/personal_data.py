"""Personal data in documents, and the terms that would give it away.

Everything here is DataFrame code on built-in functions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.session import stage

BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Patterns are possessive and start at the edge of a run of characters (or where the match before
# ended), so that long runs without a match are read once.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}  # texts without it have no match
TERM = r"\p{L}[\p{L}\p{N}]+"
SPAN = "array<struct<kind:string,start:int,end:int>>"
SMALL = 200_000  # rows of a few words that are sent to every task; more are joined by a shuffle


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    back = F.reverse(digits)
    doubled = F.translate(back, "0123456789", "0246813579")  # digit sums of the doubled digits
    places = F.sequence(F.lit(1), F.length(digits))
    total = F.aggregate(
        places, F.lit(0), lambda acc, i: acc + F.when(i % 2 == 1, back).otherwise(doubled).substr(i, F.lit(1)).cast("int")
    )
    return total % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _is_kind(kind: str, span: Column) -> Column:
    return span["kind"] == kind


def _located(text: Column, pattern: str, kind: str, valid) -> Column:
    """Spans, in characters, of the matches of a pattern that are valid."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(SPAN).alias("found"))

    def step(acc: Column, part: Column) -> Column:
        begin = acc["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"))
        found = F.when(
            part["match"].isNotNull() & valid(part["match"]), F.concat(F.coalesce(acc["found"], F.array().cast(SPAN)), F.array(span))
        ).otherwise(acc["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    spans = F.aggregate(parts, start, step, lambda acc: acc["found"])
    none = F.array().cast(SPAN)
    return F.when(F.exists(matches, valid), F.coalesce(spans, none)).otherwise(none)


def base_spans(text: Column) -> Column:
    """Spans of emails, IP addresses, card and phone numbers, by kind and then by place."""
    none = F.array().cast(SPAN)
    kinds = [
        F.when(text.contains(NEEDED[k]), _located(text, p, k, partial(_valid, k))).otherwise(none)
        for k, p in KINDS.items()
    ]
    return F.concat(*kinds)


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """Personal data and revealing terms of every document, as ``kind:start:end`` in characters.

    Returns the id, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` (of the spans
    of these kinds, comma-joined) and ``spans`` (these and those of kind ``term``). A null text
    is empty. Rows that repeat an id are judged like others; other columns are ignored.
    ``limits`` are those of ``revealing_terms``.
    """
    docs = documents.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    found = docs.withColumn("_base", base_spans(F.col("_text")))
    lines = F.size(F.split("_text", "\n", -1)).alias("_lines")
    text = F.when(F.size("_base") > 0, F.col("_text")).alias("_text")
    found = stage(found.select("_id", "_base", lines, text), "llm/personal")
    found = _with_terms(found, docs, **limits)
    counts = [F.size(F.filter("_base", partial(_is_kind, k))).cast("long").alias(f"n_{k}") for k in KINDS]

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        F.col("_id").alias(id_col),
        *counts,
        F.sha2(written(F.col("_base")), 256).alias("base_sha256"),
        written(F.concat("_base", "_terms")).alias("spans"),
    )


def redact_personal_data(documents: DataFrame, text_col: str = "text", **limits) -> DataFrame:
    """The documents with personal data and revealing terms replaced by their kind, as ``[EMAIL]``.

    All other columns, and texts without such data, stay as they are.
    """
    docs = documents.withColumn("_text", F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    found = docs.withColumn("_base", base_spans(F.col("_text")))
    found = found.withColumn("_lines", F.size(F.split("_text", "\n", -1)))
    found = _with_terms(stage(found, "llm/personal"), docs.select("_text"), **limits)
    text = F.col("_text")
    spans = F.array_sort(F.transform(F.concat("_base", "_terms"), lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(acc: Column, s: Column) -> Column:
        part = F.concat(
            acc["out"], text.substr(acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]")
        )
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"), F.when(s["start"] >= acc["at"], part).otherwise(acc["out"]).alias("out")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, start, step, lambda acc: F.concat(acc["out"], text.substr(acc["at"] + 1, F.length(text))))
    clean = F.when(F.size(spans) > 0, clean).otherwise(F.col(text_col))
    return found.select(*[clean.alias(c) if c == text_col else F.col(c) for c in documents.columns])


def _with_terms(found: DataFrame, corpus: DataFrame, **limits) -> DataFrame:
    """Add ``_terms``: spans of terms that reveal personal data of the same text."""
    terms = revealing_terms(found, corpus, **limits)
    none = F.array().cast(SPAN)
    size = terms.count()
    if not size:
        return found.withColumn("_terms", none)
    holders = found.where("_text is not null and size(_base) > 0").select(
        F.xxhash64("_text").alias("_row"), F.explode(_values(F.col("_text"), F.col("_base"))).alias("entity")
    )
    held = holders.join(F.broadcast(terms) if size <= SMALL else terms, "entity").groupBy("_row").agg(F.collect_set("term").alias("_given"))
    held = stage(held, "llm/revealed")
    held = F.broadcast(held) if held.count() <= SMALL else held
    given = F.col("_given")
    spans = _located(F.col("_text"), TERM, "term", lambda m: F.array_contains(given, F.lower(m)))
    return (
        found.withColumn("_row", F.xxhash64("_text"))
        .join(held, "_row", "left")
        .withColumn("_terms", F.when(given.isNotNull(), spans).otherwise(none))
    )


def _values(text: Column, spans: Column) -> Column:
    return F.array_distinct(
        F.transform(spans, lambda s: F.concat(s["kind"], F.lit(":"), text.substr(s["start"] + 1, s["end"] - s["start"])))
    )


def revealing_terms(found: DataFrame, corpus: DataFrame, disclosure: float = 0.9, support: int = 3) -> DataFrame:
    """Pairs (entity, term) where a term gives away an item of personal data.

    What a term tells about an entity is their pointwise mutual information,
    ``ln(p(term, entity) / (p(term) p(entity)))``; knowing the entity itself is worth
    ``-ln p(entity)``. A term reveals the entity when it tells at least the share ``disclosure`` of
    that, either with text lines as contexts or with whole documents. One coincidence proves
    nothing, nor do copies: the term must stand in ``support`` different lines with the entity, or
    be mentioned so often in its documents, where a repeated line counts once. So an entity that
    is written a single time is judged by what its document keeps mentioning.
    """
    by_line = _revealing_in_lines(found, corpus, disclosure, support)
    by_document = _revealing_in_documents(found, corpus, disclosure, support)
    return stage(by_line.union(by_document).distinct(), "llm/revealing")


def _revealing_in_lines(found: DataFrame, corpus: DataFrame, disclosure: float, support: int) -> DataFrame:
    lines = found.where("_text is not null and size(_base) > 0").select(F.explode(F.split("_text", "\n", -1)).alias("line"))
    lines = lines.groupBy("line").agg(F.count("*").alias("copies")).withColumn("spans", base_spans(F.col("line")))
    lines = lines.where(F.size("spans") > 0).select("copies", F.explode(_values(F.col("line"), F.col("spans"))).alias("entity"), _terms("line"))
    lines = stage(lines, "llm/personal-lines")
    entities = lines.groupBy("entity").agg(F.sum("copies").alias("n_e"), F.count("*").alias("lines")).where(F.col("lines") >= support)
    pairs = lines.join(entities, "entity").select("entity", "n_e", "copies", F.explode("terms").alias("term"))
    pairs = pairs.groupBy("entity", "term").agg(F.max("n_e").alias("n_e"), F.sum("copies").alias("n_te"), F.count("*").alias("lines"))
    pairs = stage(pairs.where(F.col("lines") >= support), "llm/personal-terms")
    contexts = corpus.select(F.explode(F.split("_text", "\n", -1)).alias("line"))
    return _telling(pairs, contexts, "line", found.agg(F.sum("_lines")).first()[0], disclosure)


def _revealing_in_documents(found: DataFrame, corpus: DataFrame, disclosure: float, support: int) -> DataFrame:
    total = found.count()
    texts = found.where("_text is not null and size(_base) > 0").groupBy("_text", "_base").agg(F.count("*").alias("copies"))
    texts = stage(texts.withColumn("_row", F.xxhash64("_text")), "llm/personal-texts")
    holders = texts.select("_row", "copies", F.explode(_values(F.col("_text"), F.col("_base"))).alias("entity"))
    entities = holders.groupBy("entity").agg(F.sum("copies").alias("n_e"))
    holders = stage(holders.join(entities, "entity"), "llm/personal-holders")
    # A term in more documents than this tells too little about an entity in n_e of them, even if it
    # stands in all of these. Documents with personal data alone rule out most terms so.
    most = F.pow("n_e", F.lit(disclosure)) * F.pow(F.lit(float(max(total, 1))), F.lit(1 - disclosure)) * 1.000001
    widest = holders.groupBy("_row").agg(F.max(most).alias("most"))
    limit = widest.agg(F.max("most")).first()[0] or 0.0
    seen = texts.select("copies", F.explode(_terms("_text")).alias("term")).groupBy("term").agg(F.sum("copies").alias("seen"))
    seen = stage(seen.where(F.col("seen") <= limit), "llm/personal-seen")
    lines = texts.select("_row", F.explode(F.array_distinct(F.split("_text", "\n", -1))).alias("line"))
    words = lines.select("_row", F.xxhash64("line").alias("line"), F.posexplode(F.regexp_extract_all("line", F.lit(TERM), F.lit(0))))
    words = words.select("_row", F.xxhash64("line", "pos").alias("mention"), F.lower("col").alias("term"))
    words = words.join(F.broadcast(seen) if seen.count() <= SMALL else seen, "term").join(widest, "_row").where("seen <= most")
    words = words.groupBy("_row", "term").agg(F.slice(F.collect_set("mention"), 1, support).alias("mentions"), F.max("seen").alias("seen"))
    pairs = holders.join(words, "_row").where(F.col("seen") <= most)
    pairs = pairs.select("entity", "term", "n_e", "copies", F.posexplode("mentions").alias("at", "mention"))
    pairs = pairs.groupBy("entity", "term").agg(
        F.max("n_e").alias("n_e"), F.sum(F.when(F.col("at") == 0, F.col("copies"))).alias("n_te"), F.count_distinct("mention").alias("mentions")
    )
    pairs = stage(pairs.where(F.col("mentions") >= support), "llm/personal-mentions")
    return _telling(pairs, corpus, "_text", total, disclosure)


def _telling(pairs: DataFrame, contexts: DataFrame, text: str, total: int, disclosure: float) -> DataFrame:
    """The pairs whose term tells enough, where ``contexts`` are ``total`` texts."""
    wanted = pairs.select("term").distinct()
    size = wanted.count()
    if not size:
        return pairs.select("entity", "term")
    words = contexts.select(F.explode(_terms(text)).alias("term"))
    counts = words.join(F.broadcast(wanted) if size <= SMALL else wanted, "term", "left_semi").groupBy("term").agg(F.count("*").alias("n_t"))
    told = F.log(F.col("n_te") * F.lit(float(total)) / (F.col("n_t") * F.col("n_e")))
    worth = F.log(F.lit(float(total)) / F.col("n_e"))
    return pairs.join(counts, "term").where((told > 0) & (told >= disclosure * worth)).select("entity", "term")


def _terms(line: str) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(F.col(line), F.lit(TERM), F.lit(0)), F.lower)).alias("terms")
