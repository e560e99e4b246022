"""Operators without reference SQL, against brute force or their stated tolerances."""

from __future__ import annotations

import collections
import math

import duckdb
import pytest

from lastmile import jobs
from lastmile.operators.graph import connected_components
from lastmile.operators.orders import order_month_earliest
from lastmile.plans.partners import delivery_statistics
from lastmile.schema import EVENT_COLUMNS


def test_components_against_union_find(spark, sf001):
    pairs = duckdb.sql(
        f"SELECT DISTINCT OrderID, PartnerID FROM '{sf001}/delivery_events.parquet' "
        "WHERE PartnerID IS NOT NULL AND PartnerID <> ''"
    ).fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_order = collections.defaultdict(list)
    for o, p in pairs:
        find(p)
        if o is not None:
            by_order[o].append(p)
    for ps in by_order.values():
        for p in ps[1:]:
            a, b = find(ps[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    expected = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r[0]: (r[1], r[2]) for r in jobs.partner_handoff_components(spark, sf001).collect()}
    assert got == expected


def test_components_on_a_chain(spark):
    # A path a-b-c-d-e needs several rounds; f is alone.
    v = spark.createDataFrame([(x,) for x in "abcdef"], "id string")
    e = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")]
    e = spark.createDataFrame(e + [(y, x) for x, y in e], "src string, dst string")
    got = {r["id"]: r["label"] for r in connected_components(v, e).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "f": "f"}


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = {(r[0], r[1], r[2]): r for r in jobs.delivery_time_quantiles(spark, sf001).collect()}
    rows = duckdb.sql(
        f"""WITH ev AS (SELECT OrderID, PINCode, lower(Status) s, "Timestamp" t FROM '{sf001}/delivery_events.parquet'
                       WHERE OrderID IS NOT NULL),
        m AS (SELECT OrderID, min(t) FILTER (WHERE s = 'pendingassignment') p, min(t) FILTER (WHERE s = 'delivered') d,
                     min(t) t0 FROM ev GROUP BY 1),
        c AS (SELECT DISTINCT ev.OrderID, ev.PINCode FROM ev JOIN m ON ev.OrderID = m.OrderID AND ev.t = m.p
              AND ev.s = 'pendingassignment')
        SELECT c.PINCode, month(coalesce(p, t0)), year(coalesce(p, t0)), date_sub('minute', p, d)
        FROM m JOIN c USING (OrderID) WHERE p IS NOT NULL AND d IS NOT NULL"""
    ).fetchall()
    groups = collections.defaultdict(list)
    for pin, mo, y, v in rows:
        groups[(pin, mo, y)].append(v)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k]["Orders"] == n
        for q, col in ((0.5, "P50"), (0.9, "P90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[k][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (k, col)


def test_late_event_impact_against_two_runs(spark, sf001):
    ev, late = jobs.events(spark, sf001), jobs.late_events(spark, sf001)
    before = {tuple(r[:4]): tuple(r) for r in delivery_statistics(ev).collect()}
    after = {tuple(r[:4]): tuple(r) for r in delivery_statistics(ev.unionByName(late.select(*EVENT_COLUMNS))).collect()}
    expected = {}
    for k in set(before) | set(after):
        if k not in before:
            expected[k] = ("added", None, after[k][4])
        elif k not in after:
            expected[k] = ("removed", before[k][4], None)
        elif before[k] != after[k]:
            expected[k] = ("changed", before[k][4], after[k][4])
    got = {tuple(r[:4]): tuple(r[4:]) for r in jobs.late_event_impact(spark, sf001).collect()}
    assert got == expected


@pytest.mark.parametrize("sample", ["sf0.01"])
def test_with_exports_equals_union(spark, data_root, sample):
    from lastmile.sources.events import conform_events
    from lastmile.sources.exports import exported_events

    d = f"{data_root}/{sample}"
    union = jobs.events(spark, d).unionByName(conform_events(exported_events(jobs.event_lines(spark, d))))
    assert sorted(map(tuple, jobs.delivery_statistics_with_exports(spark, d).collect()), key=str) == sorted(
        map(tuple, delivery_statistics(union).collect()), key=str
    )


def test_components_of_a_long_chain(spark):
    v = spark.createDataFrame([(f"p{i:03}",) for i in range(300)], "id string")
    e = spark.createDataFrame([(f"p{i:03}", f"p{i + 1:03}") for i in range(299)], "src string, dst string")
    assert {r["label"] for r in connected_components(v, e).collect()} == {"p000"}


def test_data_folders_with_a_common_ending_have_their_own_tables():
    ending = "/x" * 60
    assert jobs._slug(f"/a{ending}") != jobs._slug(f"/b{ending}")
