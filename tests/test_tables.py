"""Versioned tables: checked refresh, failed refresh keeps the old table, keyed merge."""

from __future__ import annotations

import tempfile

import pytest

from lastmile.sources.tables import (
    KeyViolation,
    commit_version,
    current_commit,
    merge_by_key,
    read_current,
)


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"


def test_refresh_replaces_and_failed_refresh_keeps_old(spark):
    root = _root()
    good = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert commit_version(good, root, ["k"]) == 2
    dup = spark.createDataFrame([("a", 1), ("a", 3)], "k string, v int")
    with pytest.raises(KeyViolation):
        commit_version(dup, root, ["k"])
    nulls = spark.createDataFrame([(None, 1)], "k string, v int")
    with pytest.raises(KeyViolation):
        commit_version(nulls, root, ["k"])
    too_long = spark.createDataFrame([("x" * 11, 1)], "k string, v int")
    with pytest.raises(KeyViolation):
        commit_version(too_long, root, ["k"], {"k": 10})
    assert sorted(tuple(r) for r in read_current(spark, root).collect()) == [("a", 1), ("b", 2)]
    assert current_commit(spark, root)["version"] == 1
    newer = spark.createDataFrame([("c", 5)], "k string, v int")
    commit_version(newer, root, ["k"])
    assert [tuple(r) for r in read_current(spark, root).collect()] == [("c", 5)]


def test_empty_refresh_keeps_schema(spark):
    root = _root()
    empty = spark.createDataFrame([], "k string, v int")
    assert commit_version(empty, root, ["k"]) == 0
    assert read_current(spark, root).columns == ["k", "v"]


def test_merge_replaces_whole_rows_and_is_idempotent(spark):
    current = spark.createDataFrame([("a", 1), ("b", 2), ("A", 9)], "k string, v int")
    updates = spark.createDataFrame([("a", None), ("c", 3)], "k string, v int")
    once = merge_by_key(current, updates, ["k"])
    twice = merge_by_key(once, updates, ["k"])
    expected = [("A", 9), ("a", None), ("b", 2), ("c", 3)]
    assert sorted(tuple(r) for r in once.collect()) == sorted(expected, key=str)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(expected, key=str)


def test_fill_defaults_adds_only_missing_columns(spark):
    from pyspark.sql import types as T

    from lastmile.sources.tables import fill_defaults

    schema = T.StructType(
        [
            T.StructField("k", T.StringType()),
            T.StructField("n", T.LongType()),
            T.StructField("rate", T.DecimalType(5, 2)),
            T.StructField("note", T.StringType()),
        ]
    )
    df = spark.createDataFrame([("a", None), ("b", 3)], "k string, n bigint")
    out = fill_defaults(df, schema, {"n": 7, "rate": 0})
    assert out.columns == ["k", "n", "rate", "note"]
    rows = sorted(out.collect())
    assert [tuple(r) for r in rows] == [("a", None, 0, None), ("b", 3, 0, None)]
    assert dict(out.dtypes)["rate"] == "decimal(5,2)"
