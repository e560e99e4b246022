"""Alerts for stalled orders: over several micro-batches, with a restart, against brute force."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

import pytest

from lastmile import jobs
from lastmile.schema import STATUSES
from lastmile.sources.parts import PartedTables
from lastmile.streaming import pipelines

WAIT = dt.timedelta(minutes=120)


def expected(rows):
    """Stalls of every order by looking at all its instants."""
    canon = {s.lower(): s for s in STATUSES}
    steps, high = defaultdict(lambda: defaultdict(set)), max(r.Timestamp for r in rows if r.Timestamp)
    for r in rows:
        if r.OrderID is not None and r.Timestamp is not None:
            steps[r.OrderID][r.Timestamp].add(r.Status if r.Status is None else canon.get(r.Status.lower(), r.Status))
    found = {}
    for order, instants in steps.items():
        done = min((t for t, s in instants.items() if s & {"Delivered", "Returned", "Cancelled"}), default=None)
        for t, statuses in instants.items():
            moved = any(t < other <= t + WAIT for other in instants)
            if not moved and t + WAIT <= high and (done is None or t < done):
                found[order, t] = statuses
    return found


def check(alerts, wanted):
    rows = alerts.collect()
    assert len(rows) == len(wanted)
    for r in rows:
        assert r.AlertAt == r.StalledAt + WAIT and r.LastStatus in wanted[r.OrderID, r.StalledAt]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_alerts_of_the_whole_log(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    wanted = expected(jobs.raw(spark, folder).collect())
    for _ in range(2):  # the second run finds nothing new
        check(jobs.stalled_order_alerts(spark, folder), wanted)


def test_alerts_over_batches_and_a_restart(spark, sf001):
    """Part of the log arrives as four files in order of time; the stream stops after two."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = jobs.raw(spark, sf001).where("OrderID like '%7' and Timestamp >= '2025-01-01'").cache()
    for i, (start, end) in enumerate((("2025-01-01", "2025-01-10"), ("2025-01-10", "2025-02-01"), ("2025-02-01", "2025-02-02"), ("2025-02-02", "2026-01-01"))):
        part = log.where(f"Timestamp >= '{start}' and Timestamp < '{end}'")
        part.coalesce(1).write.mode("append").parquet(f"{root}/log")
        if i in (1, 3):
            stream = pipelines.read_log_stream(spark, f"{root}/log", files_per_trigger=1)
            pipelines.alert_stalled_orders(stream, f"{root}/alerts", f"{root}/checkpoint")
            check(PartedTables(spark, f"{root}/alerts").read("alerts"), expected(log.where(f"Timestamp < '{end}'").collect()))
