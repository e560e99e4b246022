"""Operational reports over the event log: order follow-ups, monthly summaries and funnels.

All are aggregations with partial (map-side) aggregation; distinct counts are taken over
pre-aggregated rows so Spark never expands raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.columns import (
    any_status,
    at_status,
    count_status,
    is_assigned,
    is_status,
    is_terminal,
    minutes_between,
    month_of,
    percent,
    year_of,
)
from lastmile.functions.sql import EVENTS_CTE, MILESTONES_CTE, minutes, pct
from lastmile.operators.orders import (
    milestone_minutes,
    order_creation,
    order_milestones,
)

def _year_month() -> F.Column:
    """A (year, month) pair as one integer, yyyymm."""
    return F.year("Timestamp") * 100 + F.month("Timestamp")


def _known_orders(ev: DataFrame) -> DataFrame:
    return ev.where(F.col("OrderID").isNotNull())


def orders_without_pending(ev: DataFrame) -> DataFrame:
    """Orders with no PendingAssignment row: their rows, first time and months touched."""
    per_month = _known_orders(ev).groupBy("OrderID", _year_month().alias("_ym")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("Timestamp").alias("_first"),
        F.max(is_status("PendingAssignment")).alias("_p"),
    )
    res = per_month.groupBy("OrderID").agg(
        F.sum("_n").alias("Events"),
        F.min("_first").alias("FirstAt"),
        F.count("_ym").alias("Months"),
        F.max("_p").alias("_p"),
    )
    return res.where(~F.coalesce("_p", F.lit(False))).drop("_p")


def cross_month_orders(ev: DataFrame) -> DataFrame:
    """Orders whose timestamps fall in two or more calendar months."""
    per_month = (
        _known_orders(ev)
        .where(F.col("Timestamp").isNotNull())
        .groupBy("OrderID", _year_month().alias("_ym"))
        .agg(F.min("Timestamp").alias("_first"), F.max("Timestamp").alias("_last"))
    )
    res = per_month.groupBy("OrderID").agg(
        F.min("_first").alias("FirstAt"), F.max("_last").alias("LastAt"), F.count("_ym").alias("Months")
    )
    return res.where(F.col("Months") >= 2)


def negative_duration_orders(ev: DataFrame) -> DataFrame:
    """Orders with at least one negative milestone gap (device clock drift)."""
    m = milestone_minutes(order_milestones(ev))
    cols = ["AcceptMinutes", "PickupMinutes", "DoorStepMinutes", "DeliverMinutes"]
    neg = F.lit(False)
    for c in cols:
        neg = neg | F.coalesce(F.col(c) < 0, F.lit(False))
    return m.where(neg).select("OrderID", *cols)


def slow_deliveries(ev: DataFrame, threshold_minutes: int = 60) -> DataFrame:
    """Orders whose first pending to first delivered gap exceeds the threshold."""
    m = order_milestones(ev).select(
        "OrderID", "PendingAt", "DeliveredAt", minutes_between("PendingAt", "DeliveredAt").alias("Minutes")
    )
    return m.where(F.col("Minutes") > threshold_minutes)


def open_orders(ev: DataFrame) -> DataFrame:
    """Orders without a Delivered, Returned or Cancelled row, with their last activity."""
    res = _known_orders(ev).groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("Events"),
        F.max("Timestamp").alias("LastAt"),
        F.coalesce(F.max(is_assigned()), F.lit(False)).alias("Assigned"),
        F.coalesce(F.max(is_terminal()), F.lit(False)).alias("_done"),
    )
    return res.where(~F.col("_done")).drop("_done")


def reassigned_orders(ev: DataFrame) -> DataFrame:
    """Orders handled by two or more assigned partners, with their drops and outcome."""
    per_partner = _known_orders(ev).groupBy(
        "OrderID", F.when(is_assigned(), F.col("PartnerID")).alias("_p")
    ).agg(count_status("Dropped").alias("_drops"), any_status("Delivered").alias("_del"))
    res = per_partner.groupBy("OrderID").agg(
        F.count("_p").alias("Partners"),
        F.sum("_drops").alias("Dropped"),
        F.max("_del").alias("Delivered"),
    )
    return res.where(F.col("Partners") >= 2)


def pin_month_summary(ev: DataFrame) -> DataFrame:
    """Per PIN code and event month: orders, delivered/failed/cancelled orders, partners."""
    keys = ["PINCode", "MonthofOrder", "YearofOrder"]
    base = ev.select(
        "PINCode", month_of().alias("MonthofOrder"), year_of().alias("YearofOrder"), "OrderID",
        "PartnerID", "Status",
    )
    orders = base.groupBy(*keys, "OrderID").agg(
        any_status("Delivered").alias("_d"),
        any_status("DeliveryFailed").alias("_f"),
        any_status("Cancelled").alias("_c"),
    )
    has = F.col("OrderID").isNotNull()
    o = orders.groupBy(*keys).agg(
        F.count("OrderID").alias("Orders"),
        F.count_if(has & F.col("_d")).alias("DeliveredOrders"),
        F.count_if(has & F.col("_f")).alias("FailedOrders"),
        F.count_if(has & F.col("_c")).alias("CancelledOrders"),
    )
    p = (
        base.where(is_assigned())
        .groupBy(*keys, "PartnerID")
        .agg(F.lit(1).alias("_one"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("Partners"))
    )
    j = o.join(p, [o[k].eqNullSafe(p[k]) for k in keys], "left").select(
        *[o[k] for k in keys], "Orders", "DeliveredOrders", "FailedOrders", "CancelledOrders",
        F.coalesce(p["Partners"], F.lit(0)).alias("Partners"),
    )
    return j


def partner_month_summary(ev: DataFrame) -> DataFrame:
    """Monthly scorecard per assigned partner: orders, acceptances, deliveries, drops, drop rate."""
    res = (
        ev.where(is_assigned())
        .groupBy("PartnerID", month_of().alias("MonthofOrder"), year_of().alias("YearofOrder"))
        .agg(
            F.count_distinct("OrderID").alias("Orders"),
            count_status("Accepted").alias("Accepted"),
            count_status("Delivered").alias("Delivered"),
            count_status("Dropped").alias("Dropped"),
        )
    )
    return res.select("*", percent("Dropped", "Accepted", 7).alias("DropRate"))


def delivery_funnel(ev: DataFrame) -> DataFrame:
    """Per order month: orders and how many reached each milestone, failed or were cancelled."""
    stages = {
        "Pending": "PendingAssignment",
        "Accepted": "Accepted",
        "PickedUp": "PickedUp",
        "DoorStep": "ArrivedatDoorStep",
        "Delivered": "Delivered",
        "Failed": "DeliveryFailed",
        "Cancelled": "Cancelled",
    }
    # One aggregate per order gives both its outcomes and its month (first pending event,
    # else earliest event); orders without any timestamp have no month and are left out.
    per_order = _known_orders(ev).groupBy("OrderID").agg(
        *[any_status(s).alias(name) for name, s in stages.items()],
        F.min(at_status("PendingAssignment")).alias("_p"),
        F.min("Timestamp").alias("_t"),
    )
    t = F.coalesce("_p", "_t")
    j = per_order.where(t.isNotNull()).select(
        "*", month_of(t).alias("MonthofOrder"), year_of(t).alias("YearofOrder")
    )
    return j.groupBy("MonthofOrder", "YearofOrder").agg(
        F.count(F.lit(1)).alias("Orders"), *[F.count_if(F.col(n)).alias(n) for n in stages]
    )


def pin_failure_rates(ev: DataFrame) -> DataFrame:
    """Per PIN code over the whole log: orders, failed orders and failure rate."""
    orders = ev.groupBy("PINCode", "OrderID").agg(any_status("DeliveryFailed").alias("_f"))
    res = orders.groupBy("PINCode").agg(
        F.count("OrderID").alias("Orders"),
        F.count_if(F.col("OrderID").isNotNull() & F.col("_f")).alias("FailedOrders"),
    )
    return res.select("*", percent("FailedOrders", "Orders").alias("FailureRate"))


def hourly_status_counts(ev: DataFrame) -> DataFrame:
    """Events and distinct orders per clock hour and status."""
    return (
        ev.where(F.col("Timestamp").isNotNull())
        .groupBy(F.date_trunc("hour", "Timestamp").cast("timestamp_ntz").alias("EventHour"), "Status")
        .agg(F.count(F.lit(1)).alias("Events"), F.count_distinct("OrderID").alias("Orders"))
    )


def daily_partner_activity(ev: DataFrame) -> DataFrame:
    """Per assigned partner and day: events, orders, deliveries, first and last event."""
    return (
        ev.where(is_assigned() & F.col("Timestamp").isNotNull())
        .groupBy("PartnerID", F.to_date("Timestamp").alias("ActivityDate"))
        .agg(
            F.count(F.lit(1)).alias("Events"),
            F.count_distinct("OrderID").alias("Orders"),
            count_status("Delivered").alias("Delivered"),
            F.min("Timestamp").alias("FirstEvent"),
            F.max("Timestamp").alias("LastEvent"),
        )
    )


def time_to_accept_histogram(ev: DataFrame) -> DataFrame:
    """Orders per order month and wait-for-acceptance bucket."""
    ms = order_milestones(ev).where(F.col("PendingAt").isNotNull() & F.col("AcceptedAt").isNotNull())
    wait = minutes_between("PendingAt", "AcceptedAt")
    bucket = (
        F.when(wait < 0, F.lit("negative"))
        .when(wait == 0, F.lit("0"))
        .when(wait < 5, F.lit("1-4"))
        .when(wait < 10, F.lit("5-9"))
        .when(wait < 30, F.lit("10-29"))
        .otherwise(F.lit("30+"))
    )
    # An order with a pending event takes that event's month as its order month.
    j = ms.select(month_of("PendingAt").alias("MonthofOrder"), year_of("PendingAt").alias("YearofOrder"), bucket.alias("bucket"))
    return j.groupBy("MonthofOrder", "YearofOrder", "bucket").agg(F.count(F.lit(1)).alias("Orders"))


def hourly_demand_profile(ev: DataFrame) -> DataFrame:
    """Orders created per PIN code, weekday (1 = Monday) and hour of day."""
    created = order_creation(ev)
    weekday = ((F.dayofweek("PendingAt") + 5) % 7 + 1).cast("int")
    # ``created`` holds an order once per PIN code, so counting rows per PIN counts orders.
    return created.groupBy("PINCode", weekday.alias("Weekday"), F.hour("PendingAt").cast("int").alias("Hour")).agg(
        F.count(F.lit(1)).alias("Orders")
    )


def rolling_7day_orders_per_pin(ev: DataFrame) -> DataFrame:
    """Per PIN code and creation day: orders created that day and in the trailing 7 days.

    An order is created once, and ``order_creation`` holds it once per PIN code, so a day's
    rows per PIN are its orders and the trailing sum adds distinct orders; the range window
    runs over one row per (PIN, day).
    """
    created = order_creation(ev).select("PINCode", F.to_date("PendingAt").alias("OrderDate"))
    daily = created.groupBy("PINCode", "OrderDate").agg(F.count(F.lit(1)).alias("DayOrders"))
    day_no = F.unix_date("OrderDate")
    w = Window.partitionBy("PINCode").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select("PINCode", "OrderDate", "DayOrders", F.sum("DayOrders").over(w).alias("Orders7d"))


def sliding_order_intake(ev: DataFrame) -> DataFrame:
    """Orders created per PIN code in one-hour windows sliding every 15 minutes."""
    created = order_creation(ev)
    win = F.window("PendingAt", "1 hour", "15 minutes")
    # One row per (order, PIN code) in ``created``: rows per PIN and window are orders.
    res = created.groupBy("PINCode", win.alias("w")).agg(F.count(F.lit(1)).alias("Orders"))
    return res.select(
        "PINCode",
        F.col("w.start").cast("timestamp_ntz").alias("WindowStart"),
        F.col("w.end").cast("timestamp_ntz").alias("WindowEnd"),
        "Orders",
    )


def delivery_time_values_quantiles(ev: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per creation PIN and month."""
    from lastmile.operators.sampling import order_value_quantiles

    ms = order_milestones(ev).where(F.col("PendingAt").isNotNull() & F.col("DeliveredAt").isNotNull())
    # An order with a pending event takes that event's month as its order month.
    values = ms.select(
        "OrderID",
        minutes_between("PendingAt", "DeliveredAt").alias("_v"),
        month_of("PendingAt").alias("MonthofOrder"),
        year_of("PendingAt").alias("YearofOrder"),
    )
    pins = order_creation(ev).select("OrderID", "PINCode")
    j = values.join(pins, "OrderID")
    return order_value_quantiles(j, ["PINCode", "MonthofOrder", "YearofOrder"], "_v")


# DuckDB reference SQL over a ``delivery_events`` view, used by the tests.

_CREATED_CTE = """pend AS (
    SELECT OrderID, PINCode, "Timestamp" FROM ev
    WHERE OrderID IS NOT NULL AND Status = 'PendingAssignment' AND "Timestamp" IS NOT NULL),
  first_pend AS (SELECT OrderID, min("Timestamp") AS PendingAt FROM pend GROUP BY OrderID),
  created AS (
    SELECT DISTINCT pend.OrderID, first_pend.PendingAt, pend.PINCode
    FROM pend JOIN first_pend ON pend.OrderID = first_pend.OrderID AND pend."Timestamp" = first_pend.PendingAt)"""

_ORDER_MONTH_CTE = """om AS (
    SELECT OrderID, CAST(month(coalesce(p, t)) AS INT) AS MonthofOrder, CAST(year(coalesce(p, t)) AS INT) AS YearofOrder
    FROM (SELECT OrderID, min("Timestamp") FILTER (WHERE Status = 'PendingAssignment') AS p, min("Timestamp") AS t
          FROM ev WHERE OrderID IS NOT NULL GROUP BY OrderID)
    WHERE coalesce(p, t) IS NOT NULL)"""

ORDERS_WITHOUT_PENDING_SQL = f"""WITH {EVENTS_CTE}
SELECT OrderID, CAST(count(*) AS BIGINT) AS Events, min("Timestamp") AS FirstAt,
  CAST(count(DISTINCT year("Timestamp") * 100 + month("Timestamp")) AS BIGINT) AS Months
FROM ev WHERE OrderID IS NOT NULL GROUP BY OrderID
HAVING count(*) FILTER (WHERE Status = 'PendingAssignment') = 0"""

CROSS_MONTH_ORDERS_SQL = f"""WITH {EVENTS_CTE}
SELECT OrderID, min("Timestamp") AS FirstAt, max("Timestamp") AS LastAt,
  CAST(count(DISTINCT year("Timestamp") * 100 + month("Timestamp")) AS BIGINT) AS Months
FROM ev WHERE OrderID IS NOT NULL AND "Timestamp" IS NOT NULL GROUP BY OrderID
HAVING count(DISTINCT year("Timestamp") * 100 + month("Timestamp")) >= 2"""

NEGATIVE_DURATION_ORDERS_SQL = f"""WITH {EVENTS_CTE},
  {MILESTONES_CTE},
  m AS (
    SELECT OrderID, {minutes("PendingAt", "AcceptedAt")} AS AcceptMinutes,
      {minutes("AcceptedAt", "PickedUpAt")} AS PickupMinutes,
      {minutes("PickedUpAt", "DoorStepAt")} AS DoorStepMinutes,
      {minutes("PendingAt", "DeliveredAt")} AS DeliverMinutes
    FROM ms)
SELECT * FROM m WHERE AcceptMinutes < 0 OR PickupMinutes < 0 OR DoorStepMinutes < 0 OR DeliverMinutes < 0"""

SLOW_DELIVERIES_SQL = f"""WITH {EVENTS_CTE},
  {MILESTONES_CTE}
SELECT OrderID, PendingAt, DeliveredAt, {minutes("PendingAt", "DeliveredAt")} AS Minutes
FROM ms WHERE {minutes("PendingAt", "DeliveredAt")} > 60"""

OPEN_ORDERS_SQL = f"""WITH {EVENTS_CTE}
SELECT OrderID, CAST(count(*) AS BIGINT) AS Events, max("Timestamp") AS LastAt,
  coalesce(bool_or(PartnerID IS NOT NULL AND PartnerID <> ''), false) AS Assigned
FROM ev WHERE OrderID IS NOT NULL GROUP BY OrderID
HAVING count(*) FILTER (WHERE Status IN ('Delivered', 'Returned', 'Cancelled')) = 0"""

REASSIGNED_ORDERS_SQL = f"""WITH {EVENTS_CTE}
SELECT OrderID, CAST(count(DISTINCT CASE WHEN PartnerID <> '' THEN PartnerID END) AS BIGINT) AS Partners,
  CAST(count(*) FILTER (WHERE Status = 'Dropped') AS BIGINT) AS Dropped,
  coalesce(bool_or(Status = 'Delivered'), false) AS Delivered
FROM ev WHERE OrderID IS NOT NULL GROUP BY OrderID
HAVING count(DISTINCT CASE WHEN PartnerID <> '' THEN PartnerID END) >= 2"""

PIN_MONTH_SUMMARY_SQL = f"""WITH {EVENTS_CTE},
  g AS (SELECT *, CAST(month("Timestamp") AS INT) AS m, CAST(year("Timestamp") AS INT) AS y FROM ev),
  o AS (
    SELECT PINCode, m, y, OrderID, bool_or(Status = 'Delivered') AS d, bool_or(Status = 'DeliveryFailed') AS f,
      bool_or(Status = 'Cancelled') AS c
    FROM g WHERE OrderID IS NOT NULL GROUP BY ALL),
  keys AS (SELECT DISTINCT PINCode, m, y FROM g),
  oc AS (
    SELECT PINCode, m, y, count(*) AS n, count(*) FILTER (WHERE d) AS nd, count(*) FILTER (WHERE f) AS nf,
      count(*) FILTER (WHERE c) AS nc
    FROM o GROUP BY ALL),
  pc AS (
    SELECT PINCode, m, y, count(DISTINCT PartnerID) AS np FROM g
    WHERE PartnerID IS NOT NULL AND PartnerID <> '' GROUP BY ALL)
SELECT k.PINCode, k.m AS MonthofOrder, k.y AS YearofOrder, CAST(coalesce(n, 0) AS BIGINT) AS Orders,
  CAST(coalesce(nd, 0) AS BIGINT) AS DeliveredOrders, CAST(coalesce(nf, 0) AS BIGINT) AS FailedOrders,
  CAST(coalesce(nc, 0) AS BIGINT) AS CancelledOrders, CAST(coalesce(np, 0) AS BIGINT) AS Partners
FROM keys k
LEFT JOIN oc ON k.PINCode IS NOT DISTINCT FROM oc.PINCode AND k.m IS NOT DISTINCT FROM oc.m AND k.y IS NOT DISTINCT FROM oc.y
LEFT JOIN pc ON k.PINCode IS NOT DISTINCT FROM pc.PINCode AND k.m IS NOT DISTINCT FROM pc.m AND k.y IS NOT DISTINCT FROM pc.y"""

PARTNER_MONTH_SUMMARY_SQL = f"""WITH {EVENTS_CTE},
  g AS (
    SELECT PartnerID, CAST(month("Timestamp") AS INT) AS MonthofOrder, CAST(year("Timestamp") AS INT) AS YearofOrder,
      count(DISTINCT OrderID) AS o, count(*) FILTER (WHERE Status = 'Accepted') AS a,
      count(*) FILTER (WHERE Status = 'Delivered') AS d, count(*) FILTER (WHERE Status = 'Dropped') AS dr
    FROM ev WHERE PartnerID IS NOT NULL AND PartnerID <> '' GROUP BY ALL)
SELECT PartnerID, MonthofOrder, YearofOrder, CAST(o AS BIGINT) AS Orders, CAST(a AS BIGINT) AS Accepted,
  CAST(d AS BIGINT) AS Delivered, CAST(dr AS BIGINT) AS Dropped, {pct("dr", "a", 7)} AS DropRate
FROM g"""

DELIVERY_FUNNEL_SQL = f"""WITH {EVENTS_CTE},
  {_ORDER_MONTH_CTE},
  r AS (
    SELECT OrderID, bool_or(Status = 'PendingAssignment') AS p, bool_or(Status = 'Accepted') AS a,
      bool_or(Status = 'PickedUp') AS k, bool_or(Status = 'ArrivedatDoorStep') AS ds,
      bool_or(Status = 'Delivered') AS d, bool_or(Status = 'DeliveryFailed') AS f, bool_or(Status = 'Cancelled') AS c
    FROM ev WHERE OrderID IS NOT NULL GROUP BY OrderID)
SELECT MonthofOrder, YearofOrder, CAST(count(*) AS BIGINT) AS Orders,
  CAST(count(*) FILTER (WHERE p) AS BIGINT) AS Pending, CAST(count(*) FILTER (WHERE a) AS BIGINT) AS Accepted,
  CAST(count(*) FILTER (WHERE k) AS BIGINT) AS PickedUp, CAST(count(*) FILTER (WHERE ds) AS BIGINT) AS DoorStep,
  CAST(count(*) FILTER (WHERE d) AS BIGINT) AS Delivered, CAST(count(*) FILTER (WHERE f) AS BIGINT) AS Failed,
  CAST(count(*) FILTER (WHERE c) AS BIGINT) AS Cancelled
FROM om JOIN r USING (OrderID) GROUP BY ALL"""

PIN_FAILURE_RATES_SQL = f"""WITH {EVENTS_CTE},
  o AS (SELECT PINCode, OrderID, bool_or(Status = 'DeliveryFailed') AS f FROM ev GROUP BY ALL),
  g AS (SELECT PINCode, count(OrderID) AS n, count(*) FILTER (WHERE OrderID IS NOT NULL AND f) AS nf FROM o GROUP BY ALL)
SELECT PINCode, CAST(n AS BIGINT) AS Orders, CAST(nf AS BIGINT) AS FailedOrders, {pct("nf", "n")} AS FailureRate FROM g"""

HOURLY_STATUS_COUNTS_SQL = f"""WITH {EVENTS_CTE}
SELECT date_trunc('hour', "Timestamp") AS EventHour, Status, CAST(count(*) AS BIGINT) AS Events,
  CAST(count(DISTINCT OrderID) AS BIGINT) AS Orders
FROM ev WHERE "Timestamp" IS NOT NULL GROUP BY ALL"""

DAILY_PARTNER_ACTIVITY_SQL = f"""WITH {EVENTS_CTE}
SELECT PartnerID, CAST("Timestamp" AS DATE) AS ActivityDate, CAST(count(*) AS BIGINT) AS Events,
  CAST(count(DISTINCT OrderID) AS BIGINT) AS Orders,
  CAST(count(*) FILTER (WHERE Status = 'Delivered') AS BIGINT) AS Delivered,
  min("Timestamp") AS FirstEvent, max("Timestamp") AS LastEvent
FROM ev WHERE PartnerID IS NOT NULL AND PartnerID <> '' AND "Timestamp" IS NOT NULL GROUP BY ALL"""

TIME_TO_ACCEPT_HISTOGRAM_SQL = f"""WITH {EVENTS_CTE},
  {MILESTONES_CTE},
  {_ORDER_MONTH_CTE},
  w AS (SELECT OrderID, {minutes("PendingAt", "AcceptedAt")} AS m FROM ms WHERE PendingAt IS NOT NULL AND AcceptedAt IS NOT NULL)
SELECT MonthofOrder, YearofOrder,
  CASE WHEN m < 0 THEN 'negative' WHEN m = 0 THEN '0' WHEN m < 5 THEN '1-4' WHEN m < 10 THEN '5-9'
    WHEN m < 30 THEN '10-29' ELSE '30+' END AS bucket,
  CAST(count(*) AS BIGINT) AS Orders
FROM w JOIN om USING (OrderID) GROUP BY ALL"""

HOURLY_DEMAND_PROFILE_SQL = f"""WITH {EVENTS_CTE},
  {_CREATED_CTE}
SELECT PINCode, CAST(isodow(PendingAt) AS INT) AS Weekday, CAST(hour(PendingAt) AS INT) AS Hour,
  CAST(count(DISTINCT OrderID) AS BIGINT) AS Orders
FROM created GROUP BY ALL"""

ROLLING_7DAY_ORDERS_PER_PIN_SQL = f"""WITH {EVENTS_CTE},
  {_CREATED_CTE},
  d AS (SELECT PINCode, CAST(PendingAt AS DATE) AS OrderDate, count(DISTINCT OrderID) AS n FROM created GROUP BY ALL)
SELECT a.PINCode, a.OrderDate, CAST(a.n AS BIGINT) AS DayOrders, CAST(sum(b.n) AS BIGINT) AS Orders7d
FROM d a JOIN d b ON a.PINCode IS NOT DISTINCT FROM b.PINCode
  AND b.OrderDate BETWEEN a.OrderDate - INTERVAL 6 DAY AND a.OrderDate
GROUP BY a.PINCode, a.OrderDate, a.n"""

SLIDING_ORDER_INTAKE_SQL = f"""WITH {EVENTS_CTE},
  {_CREATED_CTE},
  w AS (
    SELECT PINCode, OrderID, time_bucket(INTERVAL 15 MINUTE, PendingAt) - k * INTERVAL 15 MINUTE AS WindowStart
    FROM created, range(4) t(k))
SELECT PINCode, WindowStart, WindowStart + INTERVAL 1 HOUR AS WindowEnd, CAST(count(DISTINCT OrderID) AS BIGINT) AS Orders
FROM w GROUP BY ALL"""
