"""The clean event log: spelling, copies, and the ledger of rows set aside."""

from __future__ import annotations

import tempfile

import pytest
from helpers import assert_same, duckdb_rows, spark_rows
from pyspark.sql import functions as F

from lastmile import jobs
from lastmile.plans.cleaning import CLEAN_EVENTS_SQL, clean_event_log, cleaned_events
from lastmile.sources.parts import PartedTables


def store(spark):
    return PartedTables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables")


def test_one_spelling_and_every_row_accounted_for(spark):
    """Made-up rows: three spellings of one event, an unassigned one, and three unusable rows."""
    log = [
        ("o1", "m1", "p1", "123456", "accepted", "2025-01-01 10:00:00.9"),
        ("O1 ", " M1", "P1", " 123456\t", "Accepted ", "2025-01-01 10:00:00"),
        ("O2", "", None, "", "PICKEDUP", "2025-01-01 10:00:00"),
        (" ", "M1", "P1", "1", "Accepted", "2025-01-01 10:00:00"),
        ("O3", "M1", "P1", "1", "Accepted", None),
    ]
    late = [("O1", "M1", "p1", "123456", "ACCEPTED", "2025-01-01 10:00:00.1"), ("O3", "M1", "P1", "1", " Lost ", "2025-01-01 10:00:00")]
    names = "OrderID string, OrderRequestorID string, PartnerID string, PINCode string, Status string, Timestamp string"
    sources = {
        name: spark.createDataFrame(rows, names).withColumn("Timestamp", F.col("Timestamp").cast("timestamp_ntz"))
        for name, rows in (("log", log), ("late", late))
    }
    tables = store(spark)
    for _ in range(2):  # a rerun adds nothing
        got = sorted((*r[:5], str(r[5]), r[6]) for r in clean_event_log(sources, tables).collect())
        assert got == [("O1", "M1", "P1", "123456", "Accepted", "2025-01-01 10:00:00", 3), ("O2", None, "", None, "PickedUp", "2025-01-01 10:00:00", 1)]
        aside = sorted((r.Source, r.Reason) for r in tables.read("set_aside").collect())
        assert aside == [("late", "unknown_status"), ("log", "no_order"), ("log", "no_time")]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_clean_log_equals_reference_sql(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    tables, sources = store(spark), {"log": jobs.raw(spark, folder), "late": jobs.late_events(spark, folder)}
    assert_same(spark_rows(clean_event_log(sources, tables)), duckdb_rows(CLEAN_EVENTS_SQL, folder))
    rows = sum(df.count() for df in sources.values())
    assert tables.read("events").groupBy().sum("Copies").first()[0] + tables.read("set_aside").count() == rows


def test_a_status_is_cleaned_a_few_times_at_most(spark):
    """Not once more for each of the 14 names that it is compared with. The rows are made up."""
    rows = [("o1", "m", "p", "1", "\u00a0deLIVered\u3000", None), ("o2", "m", "p", "1", " odd ", None)]
    raw = spark.createDataFrame(rows, "OrderID string, OrderRequestorID string, PartnerID string, PINCode string, Status string, Timestamp timestamp_ntz")
    clean = cleaned_events({"log": raw})
    assert [r.Status for r in clean.orderBy("OrderID").collect()] == ["Delivered", "odd"]
    plan = clean.where("Reason is null")._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("Status#") < 28
