"""Alerts for orders that make no step in time, raised while the event log streams in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.columns import is_terminal
from lastmile.session import stage
from lastmile.sources.events import conform_events
from lastmile.sources.parts import Commit, PartedTables, part_of


def find_stalls(steps: DataFrame, high: Column, minutes: int) -> DataFrame:
    """The instants at which unfinished orders stood, whether each is ``stalled``, and ``_next``.

    An instant is stalled when no other one of the order follows within ``minutes``, as far as
    events up to ``high`` tell. An order is finished from its first step with ``_ends`` on.
    """
    steps = steps.groupBy("OrderID", "Timestamp").agg(F.min("Status").alias("Status"), F.max("_ends").alias("_ends"))
    order = Window.partitionBy("OrderID")
    done = F.min(F.when(F.col("_ends"), F.col("Timestamp"))).over(order)
    alert = F.col("Timestamp") + F.expr(f"INTERVAL {int(minutes)} MINUTES")
    steps = steps.withColumns({"_next": F.lead("Timestamp").over(order.orderBy("Timestamp")), "_done": done, "AlertAt": alert})
    stalled = F.coalesce(F.col("_next") > F.col("AlertAt"), F.col("AlertAt") <= high)
    return steps.where("_done is null or Timestamp < _done").withColumn("stalled", stalled)


def raise_alerts(batch: DataFrame, tables: PartedTables, stream: str, epoch: int, minutes: int = 120) -> None:
    """Adds the alerts that a micro-batch brings to ``tables``, in one commit.

    Kept for later batches are the ``clock`` (the latest time seen), the ``waiting`` orders, whose
    last step may still get a successor in time, and the ``finished`` ones. Of these only the parts
    and the range of IDs that the batch touches are read, so work does not grow with the history.
    """
    commit, by_order = Commit(tables), part_of(spread="OrderID", over=16)
    first = commit.record is None
    events = conform_events(batch)
    clock = events.select(F.max("Timestamp").alias("high"))
    clock = stage(clock if first else clock.union(commit.read("clock")).agg(F.max("high").alias("high")), "alert-clock")
    high = F.lit(clock.select(F.col("high").cast("string")).first()[0]).cast("timestamp_ntz")

    steps = events.where(F.col("OrderID").isNotNull() & F.col("Timestamp").isNotNull())
    steps = stage(steps.select("OrderID", "Timestamp", "Status", F.coalesce(is_terminal(), F.lit(False)).alias("_ends")), "alert-steps")
    ended = steps.where("_ends").select("OrderID").distinct()
    if not first:
        touched = [p for (p,) in steps.select(by_order).distinct().collect()]
        low, last = steps.agg(F.min("OrderID"), F.max("OrderID")).first()
        finished = stage(commit.read("finished", touched).where(F.col("OrderID").between(low, last)), "alert-finished")
        steps = steps.join(finished, "OrderID", "left_anti").unionByName(commit.read("waiting"))
        ended = ended.join(finished, "OrderID", "left_anti")
    found = stage(find_stalls(steps, high, minutes), "alert-stalls")
    alerts = found.where("stalled").select("OrderID", F.col("Timestamp").alias("StalledAt"), "AlertAt", F.col("Status").alias("LastStatus"))
    waiting = found.where("_next is null and not stalled").select("OrderID", "Timestamp", "Status", "_ends")
    commit.append("alerts", alerts, part_of(F.to_date("StalledAt")))
    commit.append("finished", ended, by_order)
    commit.replace("waiting", waiting, by_order)
    commit.replace("clock", clock, part_of())
    commit.save(stream=stream, epoch=epoch)
