"""Session settings the jobs depend on, and the shared folder for written state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Whole-minute durations of wall-clock timestamps are only right in a zone without DST shifts.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}


# Event logs compress to a tenth or less, so a task of Spark's usual size (128 MB read, 64 MB
# shuffled) would hold several GB of groups in memory. A session's own sizes are kept.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need (UTC session zone, small tasks) and return the session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in TASK_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


SHUFFLED_BYTES = 4 << 20
"""Stored bytes of a log for each partition of its shuffles."""


def size_shuffles(spark: SparkSession, path: str) -> None:
    """Let shuffles start with partitions enough for the log at ``path``.

    A fixed number would let each task's memory grow with the log. Spark joins partitions that
    turn out small; a number that is larger already is kept.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    wanted = (files.agg(F.sum("length")).first()[0] or 0) // SHUFFLED_BYTES
    if wanted > int(spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(INITIAL_PARTITIONS, str(wanted))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write their state, staged tables and checkpoints below it, so they survive the loss
    of any executor. Raises when the session names no such folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/lastmile/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` use the shared folder named in the session."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/lastmile/rdd-checkpoints")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a frame below the shared folder and return it as read back.

    Cuts the lineage: later steps neither repeat its work nor depend on the executors that
    did it, and joins of staged frames can split their skewed partitions.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
