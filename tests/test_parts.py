"""Tables stored in parts: merges by key, and which parts they write again."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from lastmile import jobs
from lastmile.plans import partners
from lastmile.schema import EVENT_COLUMNS, PARTNER_KEY, TIME_METRICS
from lastmile.sources.parts import Commit, PartedTables, added, part_of, replaced, replaced_in
from lastmile.streaming.state import KpiStore

SCHEMA = "pin string, month int, orders long, minutes long"


@pytest.fixture
def stored(spark):
    """Three months; the first has a row without a PIN code."""
    tables = PartedTables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables")
    commit = Commit(tables)
    rows = [("a", 1, 1, 10), (None, 1, 2, 20), ("a", 2, 3, None), ("b", 2, 4, 40), ("a", 3, 5, 50)]
    commit.append("t", spark.createDataFrame(rows, SCHEMA), part_of("month"))
    commit.save()
    return tables


def merged(tables, rows, value, **how):
    """Rows after a merge by pin and month, how many changed, and the parts whose folders changed."""
    before = Commit(tables).folders["t"]
    commit = Commit(tables)
    schema = how.pop("schema", SCHEMA)
    changed = commit.merge("t", tables.spark.createDataFrame(rows, schema), ["pin", "month"], part_of("month"), value, **how)
    assert sorted(Commit(tables).folders["t"]) == sorted(before)  # nothing shows before it is saved
    commit.save()
    after = Commit(tables).folders["t"]
    return {tuple(r[:2]): tuple(r[2:]) for r in tables.read("t").collect()}, changed, {p for p, _ in set(before) ^ set(after)}


OLD = {("a", 1): (1, 10), (None, 1): (2, 20), ("a", 2): (3, None), ("b", 2): (4, 40), ("a", 3): (5, 50)}


def test_whole_rows_are_replaced_or_added(stored):
    rows, changed, parts = merged(stored, [(None, 1, 9, None), ("a", 3, 5, 50), ("c", 4, 6, 60)], replaced)
    assert rows == {**OLD, (None, 1): (9, None), ("c", 4): (6, 60)}
    assert (changed, parts) == (2, {"1", "4"})  # the row of month 3 is as before


def test_chosen_columns_take_null_and_add_no_row(stored):
    rows, changed, parts = merged(stored, [("b", 2, 0, None), ("x", 2, 1, 1), ("a", 3, 0, 50)], replaced_in("minutes"), insert=False)
    assert rows == {**OLD, ("b", 2): (4, None)}
    assert (changed, parts) == (1, {"2"})


def test_numbers_are_added_and_empty_groups_go(stored):
    rows, changed, parts = merged(stored, [("a", 1, -1, -10), ("a", 2, 1, 5), ("d", 3, 1, 1)], added, keep=F.col("orders") > 0)
    left = {k: v for k, v in OLD.items() if k != ("a", 1)}
    assert rows == {**left, ("a", 2): (4, 5), ("d", 3): (1, 1)}
    assert (changed, parts) == (3, {"1", "2", "3"})


def test_a_second_writer_fails(stored):
    one, other = Commit(stored), Commit(stored)
    one.save()
    with pytest.raises(Exception, match="exists"):
        other.save()


def test_late_events_rewrite_only_their_months(spark, sf001):
    """Two events of one order change its own groups; all other parts keep their files."""
    log = jobs.events(spark, sf001)
    store = KpiStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    store.apply(log)
    before = Commit(store.tables).folders
    order = log.where("OrderID is not null and Status = 'Delivered' and month(Timestamp) = 12").limit(1)
    late = order.withColumn("Timestamp", F.expr("Timestamp - interval 1 minute")).select(*EVENT_COLUMNS)
    late = spark.createDataFrame(late.union(late).collect(), late.schema)
    store.apply(late)
    after = Commit(store.tables).folders
    changed = {name: {p for p, _ in set(before[name]) ^ set(after[name])} for name in before}
    assert 1 <= len(changed["delivery"]) <= 3 < len(before["delivery"])
    assert all(len(changed[name]) == 1 < len(before[name]) for name in ("requestor", "pins", "partners", "slices"))
    assert set(before["slices"]) < set(after["slices"])
    assert all(set(before[name]) < set(after[name]) for name in before)  # nothing stored is written again
    expected = partners.delivery_statistics(log.unionByName(late))
    assert sorted(map(str, store.delivery_statistics().collect())) == sorted(map(str, expected.collect()))


def test_published_table_is_merged_and_corrected(spark, sf001):
    """Both jobs against plain dictionaries; the second run of each changes nothing."""

    def by_key(df):
        return {tuple(r[k] for k in PARTNER_KEY): r.asDict() for r in df.collect()}

    prior = by_key(jobs.partner_stats_prior(spark, sf001))
    new = by_key(partners.delivery_statistics(jobs.events(spark, sf001)))
    corrected = {k: {**row, **{m: new[k][m] for m in TIME_METRICS if k in new}} for k, row in prior.items()}
    for job, expected in ((jobs.upsert_partner_stats_prior, {**prior, **new}), (jobs.correct_published_times, corrected)):
        assert by_key(job(spark, sf001)) == expected
        assert by_key(job(spark, sf001)) == expected


def test_appended_rows_are_written_once(spark):
    """A commit works with the slices as it stored them, not with a copy."""
    store = KpiStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    rows = spark.createDataFrame([("a", 1, 2, 3)], SCHEMA)
    found = Commit(store.tables).append("t", rows, part_of("month"))
    assert [tuple(r) for r in found.collect()] == [("a", 1, 2, 3)]
    assert all(store.root in f for f in found.inputFiles())
