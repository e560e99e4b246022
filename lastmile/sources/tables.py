"""Stored KPI tables: checked, versioned full refreshes and keyed merges.

A table lives in a folder ``root``: each refresh writes its rows to a fresh folder
``root/data/v=<n>-<id>`` and only then a one-row commit record, naming that folder, to
``root/commits/commit-<n>``. Readers use the newest
committed version, so a run that fails part way leaves the previous table in place, and a
rerun simply commits another version with the same rows. Everything goes through Spark's
own Parquet reader and writer, so ``root`` can be on any file system the cluster mounts.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("committed_at", T.TimestampNTZType(), False),
        T.StructField("last_batch", T.LongType(), True),
        T.StructField("path", T.StringType(), False),
        T.StructField("meta", T.MapType(T.StringType(), T.StringType()), True),
    ]
)


class KeyViolation(ValueError):
    """Rows that the table cannot store (NULL or duplicate key, over-long text)."""


def key_violations(df: DataFrame, keys, lengths: dict | None = None) -> DataFrame:
    """Keys that occur twice, hold a NULL or exceed a length limit, with a reason and count."""
    lengths = lengths or {}
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    too_long = F.lit(False)
    for c, n in lengths.items():
        if c in keys:
            too_long = too_long | (F.char_length(c) > n)
    reason = (
        F.when(null_key, F.lit("null_key"))
        .when(too_long, F.lit("too_long"))
        .when(F.col("n") > 1, F.lit("duplicate_key"))
    )
    return g.select(*keys, "n", reason.alias("reason")).where(F.col("reason").isNotNull())


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The frame in the table's column order and types (ANSI casts fail loudly)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def fill_defaults(df: DataFrame, schema: T.StructType, defaults: dict) -> DataFrame:
    """Appends the schema's columns missing from ``df``: their default, else NULL.

    Columns ``df`` already has are kept as they are, NULLs included.
    """
    missing = [f for f in schema.fields if f.name not in df.columns]
    return df.select(
        "*", *[F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name) for f in missing]
    )


def commits(spark: SparkSession, root: str) -> DataFrame | None:
    """All commit records of the table at ``root``, or None if it has none."""
    try:
        return (
            spark.read.schema(COMMIT_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(f"{root}/commits")
        )
    except AnalysisException:
        return None


def current_commit(spark: SparkSession, root: str):
    """The newest commit record (a Row) or None."""
    c = commits(spark, root)
    if c is None:
        return None
    rows = c.orderBy(F.desc("version")).limit(1).collect()
    return rows[0] if rows else None


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The rows of the newest committed version, or None for a table never written."""
    c = current_commit(spark, root)
    if c is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(c["path"])


def commit_version(
    df: DataFrame,
    root: str,
    keys=None,
    lengths: dict | None = None,
    last_batch: int | None = None,
    meta: dict | None = None,
) -> int:
    """Writes ``df`` as the table's next version and returns the number of rows committed.

    Keys are checked first, as an action of their own: if any key is NULL, repeated or too
    long, nothing is written and ``KeyViolation`` is raised, so the current version stays.
    The rows are written to a fresh version folder and counted back from storage; the commit
    record is written last, so a failure before it leaves no visible change.
    """
    spark = df.sparkSession
    if keys:
        bad = key_violations(df, keys, lengths).limit(20).collect()
        if bad:
            raise KeyViolation(f"{len(bad)}+ offending key(s), e.g. {bad[0].asDict()}")
    previous = current_commit(spark, root)
    version = 1 if previous is None else int(previous["version"]) + 1
    path = f"{root}/data/v={version}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    rows = spark.read.parquet(path).count()
    record = spark.createDataFrame(
        [(version, rows, _now(), last_batch, path, meta)],
        COMMIT_SCHEMA,
    )
    record.coalesce(1).write.mode("errorifexists").parquet(commit_path(root, version))
    return rows


def commit_path(root: str, version: int) -> str:
    """Folder of one commit record; a second writer of the same version fails on it."""
    return f"{root}/commits/commit-{version:010d}"


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def full_refresh(df: DataFrame, root: str, keys, lengths: dict | None = None) -> int:
    """Replaces the table's contents by ``df`` in one committed write; returns rows written."""
    return commit_version(df, root, keys, lengths)


def merge_by_key(current: DataFrame, updates: DataFrame, keys) -> DataFrame:
    """``updates`` plus every row of ``current`` whose key is not among them (exact compare).

    A replaced row is replaced whole, even where the new values are NULL.
    """
    cols = current.columns
    kept = current.join(updates.select(*keys), list(keys), "left_anti")
    return updates.select(*cols).unionByName(kept.select(*cols))
