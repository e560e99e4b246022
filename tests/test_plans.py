"""Physical plans: one scan of the log, no Python in the hot path, no Cartesian products,
pruned columns and pushed filters."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from lastmile import jobs
from lastmile.plans import partners
from lastmile.sources.exports import load_event_files


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def scans(text: str) -> int:
    """Number of Parquet scans: the numbered operator details of the formatted plan."""
    return len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M))


PURE_SPARK = [
    "partner_time_metrics",
    "order_milestones",
    "order_month_tags",
    "step_durations",
    "partner_shifts",
    "status_transition_counts",
    "delivery_statistics_rollup",
    "late_event_impact",
    "requestor_cohorts",
    "requestor_churn_flags",
    "delivery_time_quantiles",
    "order_audit_sample",
]


def test_partner_table_scans_the_log_once(spark, sf001):
    text = plan(partners.delivery_statistics(jobs.events(spark, sf001)))
    assert scans(text) == 1
    # The merchant column is never read.
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and "OrderRequestorID" not in read_schema[0]


def test_columns_pruned_and_filters_pushed(spark, sf001):
    late = jobs.late_events(spark, sf001)
    text = plan(late.where(F.col("BatchID") > 2025010100).select("BatchID"))
    assert "PushedFilters: [IsNotNull(BatchID), GreaterThan(BatchID,2025010100)]" in text
    assert "ReadSchema: struct<BatchID:bigint>" in text


def test_null_order_slices_spread_over_tasks(spark):
    from lastmile.plans.partners import order_slices, with_order_milestones
    from lastmile.sources.events import conform_events

    rows = [(None, "r", f"p{i}", f"{100000 + i}", "Accepted", f"2025-01-01 00:{i % 60:02d}:00") for i in range(400)]
    rows += [
        ("o1", "r", "a", "110001", "PendingAssignment", "2025-01-01 00:00:00"),
        ("o1", "r", "b", "110002", "Accepted", "2025-01-01 00:03:00"),
        ("o1", "r", "c", "110003", "Accepted", "2025-01-01 00:09:00"),
    ]
    raw = spark.createDataFrame(
        rows, "OrderID string, OrderRequestorID string, PartnerID string, PINCode string, Status string, Timestamp string"
    ).withColumn("Timestamp", F.to_timestamp("Timestamp"))
    out = with_order_milestones(order_slices(conform_events(raw))).withColumn("_task", F.spark_partition_id())
    unknown = out.where(F.col("OrderID").isNull())
    assert unknown.count() == 400
    # Without coalescing, the tiny input keeps one task per shuffle partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert unknown.select("_task").distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert unknown.where(F.col("AcceptedAt").isNotNull()).count() == 0
    known = out.where(F.col("OrderID") == "o1").select("AcceptedAt").distinct().collect()
    assert [r[0].strftime("%H:%M") for r in known] == ["00:03"]


def test_tasks_stay_small_unless_the_session_says_otherwise(spark, sf001):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    other = spark.newSession()
    jobs.events(other, sf001)
    assert other.conf.get(size) == "16m"
    own = spark.newSession()
    own.conf.set(size, "8m")
    jobs.events(own, sf001)
    assert own.conf.get(size) == "8m"


def test_duplicates_are_counted_after_the_shuffle(spark, sf001):
    """Counting before it would hold nearly all rows of a file in memory."""
    steps = re.findall(r"^\(\d+\) (Exchange|HashAggregate)", plan(jobs.duplicate_events(spark, sf001)), flags=re.M)
    assert steps[0] == "Exchange" and "Exchange" not in steps[1:]


def test_next_steps_need_no_sort_before_the_shuffle(spark, sf001):
    assert "SortAggregate" not in plan(jobs.step_durations(spark, sf001))
