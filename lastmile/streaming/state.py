"""Incrementally maintained KPI tables for a log that keeps receiving events.

All state lies in tables stored in parts (``lastmile.sources.parts``) that change together:

* ``slices``: the ``shared_slices`` pre-aggregate of all events applied so far.
* ``delivery``: the partner table's groups as sums (orders, events, minutes and what they cover).
* ``requestor``, ``pins``, ``partners``: the merchant table's order counts, and how often each
  merchant's events name each PIN code and partner.

Everything in a group is a sum over orders. So a batch of events reads only the slices of its own
orders, works out what these orders added to each group before and what they add now, and stores
the difference as rows of its own: what it writes grows with the batch, not with the history, and
nothing stored is written again. Readers add up the rows of each group; groups that no event belongs
to any more vanish.

The commit record holds the last BatchID applied and, for streams, the micro-batch it came from. A
restart goes on after it, so every batch is applied exactly once and never seen in part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.functions.columns import null_safe_key_equal
from lastmile.plans import partners, requestors
from lastmile.plans.refresh import order_slices_from, requestor_slices_from, shared_slices
from lastmile.schema import MILESTONES, PARTNER_KEY, REQUESTOR_KEY, STATUSES, status_column
from lastmile.session import stage
from lastmile.sources.parts import Commit, PartedTables, part_of

_SLICE_KEY = ["OrderID", "OrderRequestorID", "PINCode", "PartnerID", "MonthofOrder", "YearofOrder"]


def _merchant_month(value: str) -> list[str]:
    return ["OrderRequestorID", "EventMonth", "EventYear", value]


def _slice_part() -> F.Column:
    return part_of(spread="OrderID", over=16)


class KpiStore:
    """The partner and merchant KPI tables kept current under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = PartedTables(spark, root)
        self.root = self.tables.root

    def current(self):
        """The newest commit record, or None before the first commit."""
        return self.tables.current()

    def last_batch(self) -> int | None:
        c = self.current()
        return None if c is None else c["last_batch"]

    def has_epoch(self, stream: str, epoch: int) -> bool:
        """Whether a micro-batch of a stream was already committed (a replay after restart)."""
        return self.tables.has_epoch(stream, epoch)

    def delivery_statistics(self) -> DataFrame | None:
        sums = self.tables.read("delivery")
        return None if sums is None else partners.to_delivery_table(partners.kpis_from_sums(_added_up(sums, PARTNER_KEY, "TotalEvents")))

    def requestor_statistics(self) -> DataFrame | None:
        now = Commit(self.tables)  # all three as of one record
        if "requestor" not in now.schemas:
            return None
        keys = {"requestor": REQUESTOR_KEY, "pins": _merchant_month("PINCode"), "partners": _merchant_month("PartnerID")}
        return requestors.to_requestor_table(requestors.kpis_from_counts(*[_added_up(now.read(name), k, "Events") for name, k in keys.items()]))

    def apply(
        self,
        events: DataFrame,
        last_batch: int | None = None,
        stream: str | None = None,
        epoch: int | None = None,
    ) -> int:
        """Adds conformed ``events`` (six log columns) to the tables in one commit.

        Returns the committed version.
        """
        commit, stored = Commit(self.tables), Commit(self.tables)
        new = commit.append("slices", shared_slices(events), _slice_part())
        before = self._slices_of_same_orders(stored, new)
        after = new if before is None else stage(_regroup(before.unionByName(new)), "slices-after")

        delivery = _difference(before, after, lambda s: partners.sums_from_slices(order_slices_from(s)), PARTNER_KEY)
        commit.append("delivery", delivery, part_of("YearofOrder", "MonthofOrder", spread="PINCode"))
        of_merchant = {"spread": "OrderRequestorID"}
        counts = _difference(before, after, lambda s: requestors.counts_from_slices(requestor_slices_from(s)), REQUESTOR_KEY)
        commit.append("requestor", counts, part_of("YearofOrder", "MonthofOrder", **of_merchant))
        rows = requestor_slices_from(new)  # events only come to these counts, none leaves
        for name, found in (("pins", requestors.pin_frequencies(rows)), ("partners", requestors.partner_frequencies(rows))):
            commit.append(name, found, part_of("EventYear", "EventMonth", **of_merchant))
        return commit.save(last_batch, stream, epoch)

    def _slices_of_same_orders(self, commit: Commit, new: DataFrame) -> DataFrame | None:
        """Stored slices of the orders in ``new``, from their parts and within their range of IDs."""
        if "slices" not in commit.schemas:
            return None
        orders = new.select("OrderID", _slice_part().alias("part")).distinct()
        parts = [p for (p,) in orders.select("part").distinct().collect()]
        low, high = orders.agg(F.min("OrderID"), F.max("OrderID")).first()
        stored = commit.read("slices", parts)
        in_range = F.col("OrderID").isNull() if low is None else F.col("OrderID").isNull() | F.col("OrderID").between(low, high)
        found = stored.where(in_range).join(orders, null_safe_key_equal(stored, orders, ["OrderID"]), "left_semi")
        return stage(_regroup(found), "slices-before")


def _regroup(slices: DataFrame) -> DataFrame:
    """Sums slices that share a key (events added by different commits)."""
    return slices.groupBy(*_SLICE_KEY).agg(
        F.sum("Events").alias("Events"),
        *[F.sum(status_column(s)).alias(status_column(s)) for s in STATUSES],
        *[F.min(m).alias(m) for m in MILESTONES.values()],
    )


def _added_up(changes: DataFrame, keys, events: str) -> DataFrame:
    """Groups from the changes of all commits, without those that have no ``events`` left."""
    numbers = [F.sum(c).alias(c) for c in changes.columns if c not in keys]
    return changes.groupBy(*keys).agg(*numbers).where(F.col(events) > 0)


def _difference(before: DataFrame | None, after: DataFrame, sums, keys) -> DataFrame:
    """By how much the groups' sums grow when slices ``before`` become ``after``."""
    new = sums(after)
    numbers = [c for c in new.columns if c not in keys]
    if before is not None:
        new = new.unionByName(sums(before).withColumns({c: -F.col(c) for c in numbers}))
    grown = new.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in numbers])
    return grown.where(" or ".join(f"{c} <> 0" for c in numbers))


def batch_groups(batch_ids: list[int], per_commit: int) -> list[list[int]]:
    """Consecutive runs of ascending BatchIDs, ``per_commit`` batches each."""
    ids = sorted(batch_ids)
    return [ids[i : i + per_commit] for i in range(0, len(ids), per_commit)]


def apply_late_batches(store: KpiStore, late: DataFrame, per_commit: int = 720) -> KpiStore:
    """Applies the late feed's batches after the store's last committed BatchID, in
    ascending BatchID order, ``per_commit`` hourly batches per commit.

    Only the distinct BatchIDs (one per hour of the feed) reach the driver, to plan the
    commits; the rows are read with a BatchID range filter that Parquet pushes down.
    """
    done = store.last_batch()
    pending = late if done is None else late.where(F.col("BatchID") > F.lit(done))
    ids = [r[0] for r in pending.select("BatchID").distinct().orderBy("BatchID").collect()]
    for group in batch_groups(ids, per_commit):
        lo, hi = group[0], group[-1]
        rows = pending.where(F.col("BatchID").between(lo, hi)).select(
            "OrderID", "OrderRequestorID", "PartnerID", "PINCode", "Status", "Timestamp"
        )
        store.apply(rows, last_batch=hi)
    return store
