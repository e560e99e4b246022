"""Reports on the late feed: arrival delays, orders it completes and KPI rows it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.functions.columns import is_terminal, minutes_between
from lastmile.plans.partners import delivery_statistics
from lastmile.schema import DELIVERY_STATISTICS_SCHEMA, EVENT_COLUMNS, PARTNER_KEY


def arrival_delay_by_batch(late: DataFrame) -> DataFrame:
    """Per arrival batch: rows, rows with a time, rows over a day late, max and negative delays."""
    delay = minutes_between("Timestamp", "ReceivedAt")
    return late.groupBy("BatchID").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count(delay).alias("TimedRows"),
        F.count_if(delay > 1440).alias("OverDay"),
        F.max(delay).alias("MaxDelayMinutes"),
        F.count_if(delay < 0).alias("NegativeDelays"),
    )


def late_completed_orders(ev: DataFrame, late: DataFrame) -> DataFrame:
    """Orders open in the log (no terminal row) that the late feed brings to an end.

    TerminalStatus is that of the earliest timed terminal late row; when all of them lack a
    Timestamp, the smallest of their statuses.
    """
    open_in_log = (
        ev.where(F.col("OrderID").isNotNull())
        .groupBy("OrderID")
        .agg(F.coalesce(F.max(is_terminal()), F.lit(False)).alias("_done"))
        .where(~F.col("_done"))
        .select("OrderID")
    )
    ends = (
        late.where(F.col("OrderID").isNotNull() & is_terminal())
        .groupBy("OrderID")
        .agg(
            F.min("Timestamp").alias("TerminalAt"),
            F.min(F.struct(F.col("Timestamp").isNull().alias("_n"), "Timestamp", "Status")).alias("_first"),
            F.min("BatchID").alias("FirstBatchID"),
        )
    )
    j = ends.join(open_in_log, "OrderID", "left_semi")
    return j.select(
        "OrderID", F.col("_first.Status").alias("TerminalStatus"), "TerminalAt", "FirstBatchID"
    )


def late_event_impact(ev: DataFrame, late: DataFrame) -> DataFrame:
    """Partner KPI keys added, removed or changed when the late feed joins the log."""
    before = delivery_statistics(ev)
    after = delivery_statistics(ev.unionByName(late.select(*EVENT_COLUMNS)))
    values = [f.name for f in DELIVERY_STATISTICS_SCHEMA.fields if f.name not in PARTNER_KEY]
    a = before.select(*PARTNER_KEY, F.struct(*values).alias("_a"))
    b = after.select(*PARTNER_KEY, F.struct(*values).alias("_b"))
    j = a.join(b, list(PARTNER_KEY), "full_outer")
    change = (
        F.when(F.col("_a").isNull(), F.lit("added"))
        .when(F.col("_b").isNull(), F.lit("removed"))
        .when(~F.col("_a").eqNullSafe(F.col("_b")), F.lit("changed"))
    )
    return j.select(
        *PARTNER_KEY,
        change.alias("change"),
        F.col("_a.TotalOrders").alias("OrdersBefore"),
        F.col("_b.TotalOrders").alias("OrdersAfter"),
    ).where(F.col("change").isNotNull())


# DuckDB reference SQL over ``delivery_events`` and ``late_events`` views, used by the tests.

APPEND_LATE_EVENTS_SQL = """WITH f AS (
    SELECT OrderID, OrderRequestorID, PartnerID, PINCode, Status, "Timestamp",
      min(ReceivedAt) AS ReceivedAt, arg_min(BatchID, ReceivedAt) AS BatchID
    FROM late_events GROUP BY ALL)
SELECT * FROM f WHERE NOT EXISTS (
  SELECT 1 FROM delivery_events d
  WHERE d.OrderID IS NOT DISTINCT FROM f.OrderID
    AND d.OrderRequestorID IS NOT DISTINCT FROM f.OrderRequestorID
    AND d.PartnerID IS NOT DISTINCT FROM f.PartnerID AND d.PINCode IS NOT DISTINCT FROM f.PINCode
    AND d.Status IS NOT DISTINCT FROM f.Status AND d."Timestamp" IS NOT DISTINCT FROM f."Timestamp")"""

ARRIVAL_DELAY_BY_BATCH_SQL = """WITH d AS (
    SELECT BatchID, date_sub('minute', "Timestamp", ReceivedAt) AS m FROM late_events)
SELECT BatchID, CAST(count(*) AS BIGINT) AS Rows, CAST(count(m) AS BIGINT) AS TimedRows,
  CAST(count(*) FILTER (WHERE m > 1440) AS BIGINT) AS OverDay, CAST(max(m) AS BIGINT) AS MaxDelayMinutes,
  CAST(count(*) FILTER (WHERE m < 0) AS BIGINT) AS NegativeDelays
FROM d GROUP BY ALL"""

LATE_COMPLETED_ORDERS_SQL = """WITH term AS (
    SELECT OrderID, "Timestamp", BatchID,
      CASE lower(Status) WHEN 'delivered' THEN 'Delivered' WHEN 'returned' THEN 'Returned'
        WHEN 'cancelled' THEN 'Cancelled' END AS s
    FROM late_events WHERE OrderID IS NOT NULL AND lower(Status) IN ('delivered', 'returned', 'cancelled')),
  open_orders AS (
    SELECT OrderID FROM delivery_events WHERE OrderID IS NOT NULL GROUP BY OrderID
    HAVING count(*) FILTER (WHERE lower(Status) IN ('delivered', 'returned', 'cancelled')) = 0)
SELECT OrderID,
  CASE WHEN min("Timestamp") IS NULL THEN min(s) ELSE arg_min(s, "Timestamp") END AS TerminalStatus,
  min("Timestamp") AS TerminalAt,
  min(BatchID) AS FirstBatchID
FROM term WHERE OrderID IN (SELECT OrderID FROM open_orders) GROUP BY OrderID"""
