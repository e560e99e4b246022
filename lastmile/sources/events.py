"""Reading the delivery event log and the late feed with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.functions.columns import canonical_status
from lastmile.schema import EVENT_COLUMNS, EVENT_SCHEMA, LATE_EVENT_SCHEMA


class MissingColumnError(ValueError):
    """The input lacks a column the event log needs."""


def _require(df: DataFrame, schema) -> DataFrame:
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"event log is missing column(s): {', '.join(missing)}")
    return df.select(
        *[F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def conform_events(df: DataFrame) -> DataFrame:
    """Select and cast the six log columns of any frame, naming a missing column in the error.

    Extra columns are dropped and text is kept byte for byte; only ``Status`` is put into its
    canonical spelling when it equals one of the 14 names ignoring letter case.
    """
    df = _require(df, EVENT_SCHEMA)
    return df.withColumn("Status", canonical_status("Status"))


def conform_late_events(df: DataFrame) -> DataFrame:
    """The late feed: the six log columns (status canonicalised) plus ReceivedAt and BatchID."""
    df = _require(df, LATE_EVENT_SCHEMA)
    return df.withColumn("Status", canonical_status("Status"))


def raw_late_events(df: DataFrame) -> DataFrame:
    """The late feed's eight columns exactly as stored."""
    return _require(df, LATE_EVENT_SCHEMA)


def raw_events(df: DataFrame) -> DataFrame:
    """The six log columns exactly as stored, statuses included (for data-quality reports)."""
    return _require(df, EVENT_SCHEMA)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table at ``path`` (a file or a folder of files)."""
    return spark.read.parquet(path)


def scan_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the whole event log at ``path`` with its six-column schema, keeping every row."""
    return conform_events(read_table(spark, path))


def scan_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the event log at ``path`` without changing any value."""
    return raw_events(read_table(spark, path))


def scan_late_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the late feed at ``path``."""
    return conform_late_events(read_table(spark, path))


def event_columns(df: DataFrame) -> DataFrame:
    """Only the six log columns of a frame that already has them."""
    return df.select(*EVENT_COLUMNS)
