"""Edge cases of the shared column functions: minutes, rounding, rates and status names."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lastmile import session
from lastmile.functions.columns import canonical_status, minutes_between, percent, rounded_mean
from lastmile.schema import EVENT_SCHEMA
from lastmile.sources.events import MissingColumnError, conform_events


def _one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "a,b,expected",
    [
        ("2024-01-01 10:00:40", "2024-01-01 10:01:00", 0),
        ("2024-01-01 10:00:00", "2024-01-01 10:01:59", 1),
        ("2024-01-01 10:01:30", "2024-01-01 10:00:00", -1),
        ("2024-03-10 02:30:00", "2024-03-10 03:10:00", 40),
    ],
)
def test_minutes_truncate_toward_zero(spark, a, b, expected):
    col = minutes_between(F.lit(a).cast("timestamp_ntz"), F.lit(b).cast("timestamp_ntz"))
    assert _one(spark, col) == expected


@pytest.mark.parametrize(
    "total,count,expected",
    [(51, 101, "0.51"), (-51, 101, "-0.51"), (29, 10, "2.90"), (49, 3, "16.33"), (0, 5, "0.00")],
)
def test_rounded_mean_rounds_twice_half_away_from_zero(spark, total, count, expected):
    assert _one(spark, rounded_mean(F.lit(total), F.lit(count))) == Decimal(expected)


def test_rounded_mean_of_nothing_is_null(spark):
    assert _one(spark, rounded_mean(F.lit(0), F.lit(0))) is None


def test_percent_is_exact(spark):
    assert _one(spark, percent(F.lit(23), F.lit(160))) == Decimal("14.38")
    assert _one(spark, percent(F.lit(1), F.lit(3))) == Decimal("33.33")
    assert _one(spark, percent(F.lit(1), F.lit(0))) is None


def test_canonical_status(spark):
    df = spark.createDataFrame([("pickedup",), ("DELIVERED",), ("Delivered ",), ("Lost",), (None,)], "s string")
    got = [r[0] for r in df.select(canonical_status("s")).collect()]
    assert got == ["PickedUp", "Delivered", "Delivered ", "Lost", None]


def test_conform_names_missing_column(spark):
    df = spark.createDataFrame([("O1", "x")], "OrderID string, Status string")
    with pytest.raises(MissingColumnError, match="Timestamp"):
        conform_events(df)


def test_conform_accepts_extra_columns_and_numeric_ids(spark):
    df = spark.createDataFrame(
        [(1, 2, "", "500001", "accepted", dt.datetime(2024, 1, 1), "x")],
        "OrderID long, OrderRequestorID long, PartnerID string, PINCode string, Status string, "
        "Timestamp timestamp_ntz, Extra string",
    )
    r = conform_events(df).first()
    assert tuple(r) == ("1", "2", "", "500001", "Accepted", dt.datetime(2024, 1, 1))
    assert conform_events(df).schema == EVENT_SCHEMA


def test_shuffles_get_more_partitions_for_larger_logs(spark, tmp_path, monkeypatch):
    number = session.INITIAL_PARTITIONS
    before = spark.conf.get(number, None)
    spark.range(1000).repartition(2).write.parquet(f"{tmp_path}/log")
    try:
        session.size_shuffles(spark, f"{tmp_path}/log")
        assert spark.conf.get(number, None) == before  # a small log changes nothing
        monkeypatch.setattr(session, "SHUFFLED_BYTES", 10)
        session.size_shuffles(spark, f"{tmp_path}/log")
        assert int(spark.conf.get(number)) > 100
    finally:
        spark.conf.unset(number) if before is None else spark.conf.set(number, before)
