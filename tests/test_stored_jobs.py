"""Jobs that store their results: refreshes, reports, and incremental jobs that stop and go on."""

from __future__ import annotations

import datetime as dt
import logging
import shutil
from pathlib import Path

import pytest

from lastmile import jobs
from lastmile.operators.sequences import lifecycle_state_validation
from lastmile.plans import partners
from lastmile.schema import EVENT_COLUMNS, EVENT_SCHEMA
from lastmile.sources import tables
from lastmile.streaming.state import KpiStore


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def folder(data_root, tmp_path):
    """A copy of the smallest sample, which a test may change."""
    for name in ("delivery_events", "late_events", "event_lines"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_table_is_refreshed_by_itself(spark, folder):
    root = jobs.warehouse(spark, folder)
    expected = _rows(partners.delivery_statistics(jobs.events(spark, folder)))
    for version in (1, 2):
        assert _rows(jobs.refresh_delivery_statistics(spark, folder)) == [("deliverystatistics", len(expected))]
        assert tables.current_commit(spark, f"{root}/deliverystatistics")["version"] == version
        assert _rows(tables.read_current(spark, f"{root}/deliverystatistics")) == expected
    rejects = tables.read_current(spark, f"{root}/deliverystatistics_rejects")
    assert _rows(rejects) == _rows(jobs.delivery_key_violations(spark, folder))
    assert tables.current_commit(spark, f"{root}/requestorstatistics") is None
    ((name, count),) = _rows(jobs.refresh_requestor_statistics(spark, folder))
    assert (name, count) == ("requestorstatistics", tables.read_current(spark, f"{root}/requestorstatistics").count())
    assert tables.current_commit(spark, f"{root}/deliverystatistics")["version"] == 2


def test_export_events_and_quality_report_are_stored(spark, folder, caplog):
    root = jobs.warehouse(spark, folder)
    for _ in range(2):
        events = _rows(jobs.load_event_files(spark, folder))
        assert events and _rows(tables.read_current(spark, f"{root}/export_events")) == events
    assert _rows(tables.read_current(spark, f"{root}/export_rejects")) == _rows(jobs.event_file_rejects(spark, folder))
    with caplog.at_level(logging.WARNING, "lastmile.jobs"):
        report = _rows(jobs.event_log_quality_report(spark, folder))
    assert _rows(tables.read_current(spark, f"{root}/event_log_quality_report")) == report
    assert len(caplog.records) == sum(count > 0 for check, count in report if check != "rows")


def test_incremental_job_goes_on_where_it_stopped(spark, folder, monkeypatch):
    apply, calls = KpiStore.apply, []

    def stopping(self, *args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return apply(self, *args, **kwargs)

    monkeypatch.setattr(KpiStore, "apply", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.incremental_delivery_statistics(spark, folder)
    late = jobs.late_events(spark, folder).select(*EVENT_COLUMNS)
    expected = _rows(partners.delivery_statistics(jobs.events(spark, folder).unionByName(late)))
    assert _rows(jobs.incremental_delivery_statistics(spark, folder)) == expected
    assert jobs.incremental_store(spark, folder).current()["version"] == len(calls) - 1  # nothing was applied again

    half = spark.read.parquet(f"{folder}/delivery_events.parquet").where("PINCode < '5'")
    half.coalesce(1).write.parquet(f"{folder}/other")
    (part,) = Path(f"{folder}/other").glob("*.parquet")
    shutil.copyfile(part, f"{folder}/delivery_events.parquet")
    spark.catalog.refreshByPath(folder)
    expected = _rows(partners.delivery_statistics(jobs.events(spark, folder).unionByName(late)))
    assert _rows(jobs.incremental_delivery_statistics(spark, folder)) == expected


def test_lifecycle_takes_equal_times_in_the_order_of_the_lifecycle(spark):
    # Orders made up for the test.
    steps = {
        "same": [("PendingAssignment", 0), ("Accepted", 0), ("HeadingforPickup", 0), ("Cancelled", 5), ("Cancelled", 5)],
        "dropped": [("PendingAssignment", 0), ("Accepted", 1), ("PendingAssignment", 2), ("Dropped", 2), ("Accepted", 3)],
        "jump": [("PendingAssignment", 0), ("PickedUp", 1)],
        "late": [("PendingAssignment", 0), ("Cancelled", 1), ("Accepted", 2)],
        "odd": [("Accepted", 0), ("Lost", 1)],
    }
    start = dt.datetime(2025, 1, 1)
    rows = [(o, "M", "P", "1", s, start + dt.timedelta(minutes=m)) for o, all_ in steps.items() for s, m in all_]
    found = lifecycle_state_validation(spark.createDataFrame(rows, EVENT_SCHEMA)).select("OrderID", "Violation")
    assert _rows(found) == [
        ("jump", "not_allowed"),
        ("late", "after_terminal"),
        ("odd", "missing_pending"),
        ("odd", "unknown_status"),
    ]
