"""One job for each corpus operator: ``(spark, data_dir) -> DataFrame`` over its whole table."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm.arrays import small_batches
from lastmile.llm.decontamination import find_contamination
from lastmile.llm.embeddings import near_vectors
from lastmile.llm.host_reputation import filter_urls, page_outcomes
from lastmile.llm.language import identify_languages, train_language_model
from lastmile.llm.main_text import extract_main_text, train_labeller
from lastmile.llm.near_duplicates import near_duplicates
from lastmile.llm.packing import pack_documents
from lastmile.llm.personal_data import find_personal_data
from lastmile.llm.quality_rules import judge_quality
from lastmile.llm.recompression import remove_repeated_passages
from lastmile.llm.substrings import remove_repeated_strings
from lastmile.llm.token_alignment import ENDS_A, ENDS_B, align_documents, score_links
from lastmile.session import stage

# Which pages a crawl takes or leaves whatever their host's reputation.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each group to keep."""
    return near_duplicates(read(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps without byte strings that occur elsewhere."""
    return remove_repeated_strings(read(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, data_dir, "pages")
    return extract_main_text(pages, train_labeller(pages))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to use each page, by its URL and the reputation of its host."""
    pages = read(spark, data_dir, "pages")
    outcomes = page_outcomes(pages, read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return filter_urls(pages, outcomes, URL_RULES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return pack_documents(read(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark."""
    return find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that are close to each other."""
    return near_vectors(read(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold personal data or terms that give it away."""
    return find_personal_data(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter is held out from training to judge the model."""
    documents = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(documents.where(~held_out))
    found = identify_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps without word passages that occur elsewhere."""
    return remove_repeated_passages(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep, by rules that adapt to their language and source."""
    found = judge_quality(read(spark, data_dir, "documents"))
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select(*base, "base_failed", "kept", "broken")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer overlap in every document."""
    aligned, pairs = align_documents(read(spark, data_dir, "documents"))
    groups = aligned.select("row", "a_ids", "b_ids", "steps").mapInArrow(
        _describe_groups, "row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    )
    with small_batches(spark):
        groups, scores = stage(groups, "llm/token-groups"), stage(score_links(aligned, pairs), "llm/link-scores")
    found = aligned.select("doc_id", "row").join(groups, "row").join(scores, "row")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _describe_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of tokens, groups and links, and a hash of the groups written as ``a1,a2|b1;a3|b2,b3``."""
    texts = [f"{i}{end}".encode() for i in range(1 << 16) for end in ",|;"]
    for batch in batches:
        rows = []
        for a, b, step in zip(*batch.columns[1:], strict=True):
            a, b, step = a.values.to_numpy(), b.values.to_numpy(), np.frombuffer(step.as_buffer(), np.uint8)
            group = np.cumsum(step == ENDS_A | ENDS_B)
            group_a, group_b = group[(step & ENDS_A) > 0], group[(step & ENDS_B) > 0]
            ids = np.empty(len(a) + len(b), np.int64)
            at_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
            at_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")
            ids[at_a], ids[at_b] = 3 * a, 3 * b
            ids[at_a[np.diff(group_a, append=0) != 0]] += 1
            ids[at_b[np.diff(group_b, append=0) != 0]] += 2
            text = b"".join([texts[i] for i in ids.tolist()])
            rows.append((len(a), len(b), int(group[-1]) if len(a) else 0, len(step), sha256(text[:-1]).hexdigest() if text else ""))
        n_a, n_b, groups, links, digests = zip(*rows, strict=True) if rows else [()] * 5
        counts = [pa.array(c, pa.int64()) for c in (n_a, n_b, groups, links)]
        columns = [batch.column(0), *counts, pa.array(digests, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
