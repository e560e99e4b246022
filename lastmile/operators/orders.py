"""Order-level operators: one row per order, computed with partial (map-side) aggregation.

Every operator here groups by ``OrderID``; Spark pre-aggregates each map task before the
shuffle, so an order with very many events still reaches one reducer as a handful of rows.
Inputs are frames from ``conform_events`` (canonical statuses).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.columns import (
    any_status,
    at_status,
    is_assigned,
    is_status,
    minutes_between,
    month_of,
    year_of,
)
from lastmile.functions.sql import DATED_CTE, EVENTS_CTE, MILESTONES_CTE
from lastmile.schema import MILESTONES, TIME_METRIC_SPANS


def milestone_aggs() -> list:
    """Aggregates giving the earliest timestamp of each milestone status."""
    return [F.min(at_status(s)).alias(name) for s, name in MILESTONES.items()]


def order_milestones(ev: DataFrame) -> DataFrame:
    """First time each order reached PendingAssignment, Accepted, PickedUp, ArrivedatDoorStep
    and Delivered, over all its rows whatever partner, PIN, merchant or month."""
    return ev.where(F.col("OrderID").isNotNull()).groupBy("OrderID").agg(*milestone_aggs())


def milestone_minutes(ms: DataFrame) -> DataFrame:
    """Adds the four whole-minute milestone gaps (NULL when a milestone is missing)."""
    names = {
        "TimetoAccept": "AcceptMinutes",
        "TimetoPickup": "PickupMinutes",
        "TimetoArriveatDoorStep": "DoorStepMinutes",
        "TimetoDeliver": "DeliverMinutes",
    }
    return ms.select(
        "*",
        *[minutes_between(a, b).alias(names[m]) for m, (a, b) in TIME_METRIC_SPANS.items()],
    )


def order_month_earliest(ev: DataFrame) -> DataFrame:
    """One month per order: that of its first PendingAssignment, else of its earliest event."""
    agg = (
        ev.where(F.col("OrderID").isNotNull())
        .groupBy("OrderID")
        .agg(F.min(at_status("PendingAssignment")).alias("_p"), F.min("Timestamp").alias("_t"))
    )
    t = F.coalesce("_p", "_t")
    return agg.select(
        "OrderID",
        month_of(t).alias("MonthofOrder"),
        year_of(t).alias("YearofOrder"),
        F.col("_p").isNotNull().alias("HasPending"),
    )


def order_month_tags(ev: DataFrame) -> DataFrame:
    """Tags every event with the month its order belongs to in the merchant KPI table.

    P is the earliest PendingAssignment among the rows of the (OrderRequestorID, OrderID)
    pair, NULLs pooled; rows without one keep their own month. P is aggregated per pair and
    joined back (null-safe) rather than windowed, so a pair with very many rows is split by
    adaptive skew-join handling instead of landing in one task.
    """
    pairs = ev.groupBy("OrderRequestorID", "OrderID").agg(
        F.min(at_status("PendingAssignment")).alias("_p")
    )
    l, r = ev.alias("l"), pairs.alias("r")
    cond = F.col("l.OrderRequestorID").eqNullSafe(F.col("r.OrderRequestorID")) & F.col(
        "l.OrderID"
    ).eqNullSafe(F.col("r.OrderID"))
    j = l.join(r, cond, "left")
    t = F.coalesce(F.col("r._p"), F.col("l.Timestamp"))
    return j.select(
        *[F.col(f"l.{c}").alias(c) for c in ev.columns],
        month_of(t).alias("MonthofOrder"),
        year_of(t).alias("YearofOrder"),
    )


def final_partner(ev: DataFrame) -> DataFrame:
    """The final partner of each order.

    The partner of the latest assigned Delivered row (basis 'delivered'), else of the latest
    assigned row of any status ('last_assigned'), else '' ('unassigned'). Equal timestamps
    go to the greatest PartnerID.
    """
    assigned = is_assigned() & F.col("Timestamp").isNotNull()
    pick = F.struct(F.col("Timestamp").alias("ts"), F.col("PartnerID").alias("p"))
    agg = (
        ev.where(F.col("OrderID").isNotNull())
        .groupBy("OrderID")
        .agg(
            F.max(F.when(assigned & is_status("Delivered"), pick)).alias("_d"),
            F.max(F.when(assigned, pick)).alias("_l"),
        )
    )
    return agg.select(
        "OrderID",
        F.coalesce(F.col("_d.p"), F.col("_l.p"), F.lit("")).alias("FinalPartnerID"),
        F.when(F.col("_d").isNotNull(), F.lit("delivered"))
        .when(F.col("_l").isNotNull(), F.lit("last_assigned"))
        .otherwise(F.lit("unassigned"))
        .alias("basis"),
        F.coalesce(F.col("_d.ts"), F.col("_l.ts")).alias("FinalAt"),
    )


def order_lifecycle_summary(ev: DataFrame) -> DataFrame:
    """One row per order: events, first and last time, partners, merchants, months, outcomes.

    The distinct counts are taken over a pre-aggregate per (order, partner, merchant, month),
    so Spark's distinct expansion works on that, not on raw events.
    """
    ym = F.year("Timestamp") * 100 + F.month("Timestamp")
    base = (
        ev.where(F.col("OrderID").isNotNull())
        .groupBy(
            "OrderID",
            F.when(is_assigned(), F.col("PartnerID")).alias("_p"),
            F.col("OrderRequestorID").alias("_r"),
            ym.alias("_ym"),
        )
        .agg(
            F.count("*").alias("_n"),
            F.min("Timestamp").alias("_first"),
            F.max("Timestamp").alias("_last"),
            any_status("Delivered").alias("_del"),
            any_status("Cancelled").alias("_can"),
            any_status("DeliveryFailed").alias("_fail"),
            any_status("Returned").alias("_ret"),
        )
    )
    return base.groupBy("OrderID").agg(
        F.sum("_n").alias("Events"),
        F.min("_first").alias("FirstAt"),
        F.max("_last").alias("LastAt"),
        F.count_distinct("_p").alias("Partners"),
        F.count_distinct("_r").alias("Requestors"),
        F.count_distinct("_ym").alias("Months"),
        F.max("_del").alias("Delivered"),
        F.max("_can").alias("Cancelled"),
        F.max("_fail").alias("Failed"),
        F.max("_ret").alias("Returned"),
    )


def order_creation(ev: DataFrame) -> DataFrame:
    """When and where each order was created: its first PendingAssignment time and the
    PINCode(s) of its PendingAssignment rows at that instant (one row per distinct PIN).

    Pending rows are first reduced to the earliest time per (order, PIN); a PIN was used at
    creation exactly when its earliest time is the order's, which a window over those few
    rows per order tells. Orders without a PendingAssignment row are left out.
    """
    pend = ev.where(F.col("OrderID").isNotNull() & is_status("PendingAssignment")).where(
        F.col("Timestamp").isNotNull()
    )
    per_pin = pend.groupBy("OrderID", "PINCode").agg(F.min("Timestamp").alias("_at"))
    first = F.min("_at").over(Window.partitionBy("OrderID"))
    return (
        per_pin.select("OrderID", "PINCode", "_at", first.alias("PendingAt"))
        .where(F.col("_at") == F.col("PendingAt"))
        .select("OrderID", "PendingAt", "PINCode")
    )


def order_month_of(ev: DataFrame) -> DataFrame:
    """Orders with their month from ``order_month_earliest``, dropping orders with no month."""
    return order_month_earliest(ev).where(F.col("MonthofOrder").isNotNull())


# DuckDB reference SQL over a ``delivery_events`` view, used by the tests.

ORDER_MILESTONES_SQL = f"""WITH {EVENTS_CTE},
  {MILESTONES_CTE}
SELECT * FROM ms"""

ORDER_MONTH_EARLIEST_SQL = f"""WITH {EVENTS_CTE},
  o AS (
    SELECT OrderID, min("Timestamp") FILTER (WHERE Status = 'PendingAssignment') AS p,
      min("Timestamp") AS t
    FROM ev WHERE OrderID IS NOT NULL GROUP BY OrderID)
SELECT OrderID, CAST(month(coalesce(p, t)) AS INT) AS MonthofOrder,
  CAST(year(coalesce(p, t)) AS INT) AS YearofOrder, p IS NOT NULL AS HasPending
FROM o"""

ORDER_MONTH_TAGS_SQL = f"""WITH {EVENTS_CTE},
  {DATED_CTE}
SELECT OrderID, OrderRequestorID, PartnerID, PINCode, Status, "Timestamp",
  CAST(month(month_at) AS INT) AS MonthofOrder, CAST(year(month_at) AS INT) AS YearofOrder
FROM dated"""

ORDER_LIFECYCLE_SUMMARY_SQL = f"""WITH {EVENTS_CTE}
SELECT OrderID, CAST(count(*) AS BIGINT) AS Events, min("Timestamp") AS FirstAt,
  max("Timestamp") AS LastAt,
  CAST(count(DISTINCT CASE WHEN PartnerID <> '' THEN PartnerID END) AS BIGINT) AS Partners,
  CAST(count(DISTINCT OrderRequestorID) AS BIGINT) AS Requestors,
  CAST(count(DISTINCT year("Timestamp") * 100 + month("Timestamp")) AS BIGINT) AS Months,
  coalesce(bool_or(Status = 'Delivered'), false) AS Delivered,
  coalesce(bool_or(Status = 'Cancelled'), false) AS Cancelled,
  coalesce(bool_or(Status = 'DeliveryFailed'), false) AS Failed,
  coalesce(bool_or(Status = 'Returned'), false) AS Returned
FROM ev WHERE OrderID IS NOT NULL GROUP BY OrderID"""

SCAN_EVENTS_SQL = f"""WITH {EVENTS_CTE}
SELECT * FROM ev"""

FINAL_PARTNER_SQL = f"""WITH {EVENTS_CTE},
  a AS (SELECT * FROM ev WHERE OrderID IS NOT NULL AND PartnerID IS NOT NULL AND PartnerID <> ''
        AND "Timestamp" IS NOT NULL),
  d AS (SELECT OrderID, max(struct_pack(ts := "Timestamp", p := PartnerID)) AS s FROM a
        WHERE Status = 'Delivered' GROUP BY OrderID),
  l AS (SELECT OrderID, max(struct_pack(ts := "Timestamp", p := PartnerID)) AS s FROM a GROUP BY OrderID),
  o AS (SELECT DISTINCT OrderID FROM ev WHERE OrderID IS NOT NULL)
SELECT o.OrderID, coalesce(d.s.p, l.s.p, '') AS FinalPartnerID,
  CASE WHEN d.s IS NOT NULL THEN 'delivered' WHEN l.s IS NOT NULL THEN 'last_assigned' ELSE 'unassigned' END AS basis,
  coalesce(d.s.ts, l.s.ts) AS FinalAt
FROM o LEFT JOIN d USING (OrderID) LEFT JOIN l USING (OrderID)"""
