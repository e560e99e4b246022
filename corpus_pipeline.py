"""From raw documents to packed training sequences, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm.decontamination import find_contamination
from lastmile.llm.jobs import read
from lastmile.llm.language import identify_languages, train_language_model
from lastmile.llm.near_duplicates import near_duplicates
from lastmile.llm.packing import pack_documents
from lastmile.llm.personal_data import redact_personal_data
from lastmile.session import stage

LEAST_SHARE = 0.4
"""Least share of a document's letters in labelled languages, whichever these are."""


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in labelled languages, the main one of which fills ``lang`` where it is null."""
    found = identify_languages(docs, train_language_model(docs), keep=docs.columns)
    lang = F.coalesce("kept.lang", "lang_pred")
    columns = [lang.alias(c) if c == "lang" else F.col(f"kept.{c}") for c in docs.columns]
    return found.where((F.col("lang_pred") != "und") & (F.col("known") >= LEAST_SHARE)).select(*columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows that repeat both id and text are one document. Rows without an id, and different texts
    that share one, are documents of their own.
    """
    text = F.xxhash64("text")
    shared = docs.groupBy("doc_id").agg((F.min(text) != F.max(text)).alias("_shared")).where("_shared")
    # Their keys come after all usual ids, so that a group keeps its least id where it has one.
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    key = F.when(F.col("doc_id").isNull() | F.col("_shared"), own).otherwise(F.col("doc_id"))
    keyed = docs.join(stage(shared, "pipeline/shared-ids"), "doc_id", "left").select(*docs.columns, key.alias("_key"))
    kept = near_duplicates(keyed, id_col="_key").where("kept").select("_key").distinct()
    return keyed.join(kept, "_key").dropDuplicates(["_key"]).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    found = find_contamination(docs, read(spark, sf_dir, "benchmark"), keep=docs.columns)
    return found.where("not contaminated").select("kept.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, placed in training sequences."""
    return pack_documents(docs, with_ids=True, most_words=250_000)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
