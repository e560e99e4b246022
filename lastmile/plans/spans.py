"""Statistics per PIN code over any span of months, from small summaries stored per month.

Distinct orders of several months don't add up, since one order can count in two of them. So the
summary of a month tells how many of its orders were last seen at the same PIN code in which earlier
month, if any. Over a span, each order counts in the first month in which it occurs there: where it
was last seen before the span, or never. Delivery times are stored as the number of deliveries of
each length in minutes, so spans add up and quantiles are exact. Neither grows with the number of
orders: a month has at most as many rows per PIN code as there are earlier months or minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.columns import is_status, minutes_between
from lastmile.functions.sql import EVENTS_CTE, MILESTONES_CTE
from lastmile.operators.orders import order_milestones
from lastmile.sources.parts import Commit, PartedTables, part_of


def _month(c: str) -> Column:
    return F.trunc(F.to_date(c), "month")


def monthly_orders(ev: DataFrame) -> DataFrame:
    """Per PIN code and month: its orders, by the month in which the PIN code had them before.

    Months with rows but without orders have a row of no orders.
    """
    seen = ev.where(F.col("Timestamp").isNotNull()).select("PINCode", "OrderID", _month("Timestamp").alias("Month")).distinct()
    # Rows without an order need no window, where all of them would meet.
    earlier = F.lag("Month").over(Window.partitionBy("PINCode", "OrderID").orderBy("Month")).alias("Before")
    orders = seen.where("OrderID is not null").select("PINCode", "OrderID", "Month", earlier)
    none = seen.where("OrderID is null").select("*", F.lit(None).cast("date").alias("Before"))
    return orders.unionByName(none).groupBy("PINCode", "Month", "Before").agg(F.count("OrderID").alias("Orders"))


def monthly_minutes(ev: DataFrame) -> DataFrame:
    """Per PIN code and month of delivery: how many orders took each number of minutes."""
    times = order_milestones(ev).select("OrderID", "DeliveredAt", minutes_between("PendingAt", "DeliveredAt").alias("Minutes"))
    delivered = ev.where(F.col("OrderID").isNotNull() & is_status("Delivered")).select("OrderID", "PINCode", F.col("Timestamp").alias("DeliveredAt"))
    found = delivered.distinct().join(times.where("Minutes is not null"), ["OrderID", "DeliveredAt"])
    return found.groupBy("PINCode", _month("DeliveredAt").alias("Month"), "Minutes").agg(F.count("*").alias("Deliveries"))


def store_summaries(ev: DataFrame, tables: PartedTables) -> None:
    """Replaces the stored monthly summaries by those of the log."""
    commit = Commit(tables)
    commit.replace("orders", monthly_orders(ev), part_of("Month"))
    commit.replace("minutes", monthly_minutes(ev), part_of("Month"))
    commit.save()


def pin_statistics(tables: PartedTables, spans: DataFrame | None = None) -> DataFrame:
    """Distinct orders, deliveries, and median and 90th percentile of delivery minutes per PIN code.

    ``spans`` has ``PINCode``, ``FromMonth`` and ``ToMonth`` (first days of months); by default, all
    pairs of months in which a PIN code has rows. Only the stored summaries are read.
    """
    now = Commit(tables)
    orders, minutes = now.read("orders"), now.read("minutes")
    if spans is None:
        months = orders.groupBy("PINCode").agg(F.array_sort(F.collect_set("Month")).alias("months"))
        starts = months.select("PINCode", "months", F.explode("months").alias("FromMonth"))
        later = F.filter("months", lambda m: m >= F.col("FromMonth"))
        spans = starts.select("PINCode", "FromMonth", F.explode(later).alias("ToMonth"))
    key = ["PINCode", "FromMonth", "ToMonth"]

    def within(summary: DataFrame) -> DataFrame:
        same = spans["PINCode"].eqNullSafe(summary["PINCode"]) & summary["Month"].between(spans["FromMonth"], spans["ToMonth"])
        return spans.join(summary, same).drop(summary["PINCode"])

    new = F.col("Before").isNull() | (F.col("Before") < F.col("FromMonth"))
    counts = within(orders).groupBy(*key).agg(F.sum(F.when(new, F.col("Orders")).otherwise(0)).alias("Orders"))
    lengths = within(minutes).groupBy(*key, "Minutes").agg(F.sum("Deliveries").alias("n"))
    span = Window.partitionBy(*key)
    lengths = lengths.withColumns({"up_to": F.sum("n").over(span.orderBy("Minutes")), "all": F.sum("n").over(span)})
    quantiles = [F.min(F.when(100 * F.col("up_to") >= q * F.col("all"), F.col("Minutes"))).alias(f"P{q}") for q in (50, 90)]
    times = lengths.groupBy(*key).agg(F.sum("n").alias("Deliveries"), *quantiles)
    same = counts["PINCode"].eqNullSafe(times["PINCode"])
    for c in key[1:]:
        same = same & (counts[c] == times[c])
    return counts.join(times, same, "left").select(
        *[counts[c] for c in key], "Orders", F.coalesce("Deliveries", F.lit(0)).alias("Deliveries"), "P50", "P90"
    )


# DuckDB reference SQL over a ``delivery_events`` view, used by the tests: every span by itself.

PIN_STATISTICS_SQL = f"""WITH {EVENTS_CTE},
  {MILESTONES_CTE},
  dated AS (SELECT *, CAST(date_trunc('month', "Timestamp") AS DATE) AS m FROM ev WHERE "Timestamp" IS NOT NULL),
  months AS (SELECT DISTINCT PINCode, m FROM dated),
  spans AS (SELECT a.PINCode AS pin, a.m AS f, b.m AS t FROM months a JOIN months b ON a.PINCode IS NOT DISTINCT FROM b.PINCode AND a.m <= b.m),
  counts AS (
    SELECT pin, f, t, count(DISTINCT OrderID) AS Orders FROM spans
    JOIN dated ON pin IS NOT DISTINCT FROM PINCode AND m BETWEEN f AND t GROUP BY ALL),
  deliveries AS (
    SELECT DISTINCT d.OrderID, d.PINCode, d.m, date_sub('minute', PendingAt, DeliveredAt) AS n FROM dated d
    JOIN ms ON ms.OrderID = d.OrderID AND DeliveredAt = "Timestamp" WHERE Status = 'Delivered' AND PendingAt IS NOT NULL),
  times AS (
    SELECT pin, f, t, list_sort(list(n)) AS ns FROM spans
    JOIN deliveries ON pin IS NOT DISTINCT FROM PINCode AND m BETWEEN f AND t GROUP BY ALL)
SELECT c.pin AS PINCode, c.f AS FromMonth, c.t AS ToMonth, CAST(Orders AS BIGINT) AS Orders, CAST(coalesce(len(ns), 0) AS BIGINT) AS Deliveries,
  ns[(len(ns) + 1) // 2] AS P50, ns[(9 * len(ns) + 9) // 10] AS P90
FROM counts c LEFT JOIN times s ON c.pin IS NOT DISTINCT FROM s.pin AND c.f = s.f AND c.t = s.t"""
