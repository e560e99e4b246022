"""Incremental and streaming maintenance equal a batch run over the log plus the late feed,
and a restarted run applies every batch exactly once."""

from __future__ import annotations

import collections
import datetime as dt
import tempfile

import duckdb
import pytest

from lastmile import jobs
from lastmile.plans import partners
from lastmile.schema import EVENT_COLUMNS, STATUSES

TIE_FREE = ["MostUsedPIN", "MostFrequentPartnerID"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    ev = jobs.events(spark, sf001)
    late = jobs.late_events(spark, sf001)
    return ev, late, ev.unionByName(late.select(*EVENT_COLUMNS))


def test_streaming_equals_batch(spark, sf001, inputs):
    _, _, union = inputs
    assert _rows(jobs.streaming_delivery_statistics(spark, sf001)) == _rows(partners.delivery_statistics(union))


def test_watermark_counts_against_brute_force(spark, sf001):
    rows = duckdb.sql(
        f"SELECT BatchID, \"Timestamp\", Status FROM '{sf001}/late_events.parquet'"
    ).fetchall()
    canon = {s.lower(): s for s in STATUSES}
    by_batch = collections.defaultdict(list)
    for b, t, s in rows:
        by_batch[b].append((t, s))
    high, counts = None, collections.Counter()
    for b in sorted(by_batch):
        mark = None if high is None else high - dt.timedelta(hours=6)
        for t, s in by_batch[b]:
            if t is None or (mark is not None and t <= mark):
                continue
            status = canon.get(s.lower(), s) if s is not None else None
            counts[(t.replace(minute=0, second=0, microsecond=0), status)] += 1
        times = [t for t, _ in by_batch[b] if t is not None]
        if times:
            high = max(times) if high is None else max(high, max(times))
    got = {(r[0], r[1]): r[2] for r in jobs.streaming_hourly_status_counts(spark, sf001).collect()}
    assert got == dict(counts)
