"""How orders and partners move through the day: peak loads of partners, complete order paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.columns import is_assigned, minutes_between, percent
from lastmile.functions.sql import EVENTS_CTE, pct
from lastmile.schema import EVENT_COLUMNS, TERMINAL_STATUSES

# Statuses in the order in which one order can reach them at the same instant.
COURSE = (
    "PendingAssignment",
    "Accepted",
    "HeadingforPickup",
    "ArrivedatPickup",
    "DelayedatPickup",
    "PickedUp",
    "OutforDelivery",
    "ArrivedatDoorStep",
    "DeliveryFailed",
    "Delivered",
    "ReturningtoStore",
    "Returned",
    "Dropped",
    "Cancelled",
)


def partner_peak_load(ev: DataFrame) -> DataFrame:
    """The most orders that each partner had in hand at once on each day, and since when.

    A partner has an order in hand from its first to its last event for it, both instants
    included. Every day on which it has one in hand gets a row, days without an event included.

    Each order adds a start to every day it touches (midnight, if it comes from the day before)
    and an end to its last one. Starts and ends of one instant are added up first; a running sum
    over those of one partner and day then gives the load, so a partner's days spread over tasks.
    """
    held = ev.where(F.col("OrderID").isNotNull() & is_assigned() & F.col("Timestamp").isNotNull())
    held = held.groupBy("PartnerID", "OrderID").agg(F.min("Timestamp").alias("_from"), F.max("Timestamp").alias("_to"))
    days = F.explode(F.sequence(F.to_date("_from"), F.to_date("_to"))).alias("LoadDate")
    daily = held.select("PartnerID", "_from", "_to", days)
    start = F.struct(F.greatest("_from", F.col("LoadDate").cast("timestamp_ntz")).alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends"))
    end = F.struct(F.col("_to").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))
    changes = F.when(F.to_date("_to") == F.col("LoadDate"), F.array(start, end)).otherwise(F.array(start))
    at = daily.select("PartnerID", "LoadDate", F.inline(changes)).groupBy("PartnerID", "LoadDate", "at")
    at = at.agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    day = Window.partitionBy("PartnerID", "LoadDate").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # An order is still in hand at the instant at which it ends.
    load = F.sum(F.col("starts") - F.col("ends")).over(day) + F.col("ends")
    peak = F.min(F.struct((-F.col("load")).alias("n"), "at"))
    found = at.withColumn("load", load).groupBy("PartnerID", "LoadDate").agg(peak.alias("_peak"))
    return found.select("PartnerID", "LoadDate", (-F.col("_peak.n")).alias("PeakOrders"), F.col("_peak.at").alias("PeakAt"))


def order_path_frequencies(*logs: DataFrame) -> DataFrame:
    """The complete status paths of all orders in the ``logs`` together, with their frequency.

    An order's events are taken by time, and those of one instant in the order of ``COURSE``. A
    status that directly follows itself counts once; events without an order, a time or a known
    status are left out, and repeated events change nothing. ``MedianMinutes`` is the lower median
    of the minutes from an order's first to its last event.

    Only changes of status are gathered per order. The median comes from how many orders of a path
    took each number of minutes, so a common path is never gathered in one place.
    """
    place = F.array_position(F.array(*map(F.lit, COURSE)), F.col("Status"))
    steps = None
    for log in logs:
        rows = log.where(F.col("OrderID").isNotNull() & F.col("Timestamp").isNotNull() & F.col("Status").isin(*COURSE))
        rows = rows.select("OrderID", "Timestamp", place.alias("_place"))
        steps = rows if steps is None else steps.unionByName(rows)
    in_order = Window.partitionBy("OrderID").orderBy("Timestamp", "_place")
    before = F.lag("_place").over(in_order)
    steps = steps.distinct().withColumn("_new", before.isNull() | (before != F.col("_place")))
    step = F.when(F.col("_new"), F.struct("Timestamp", "_place"))
    orders = steps.groupBy("OrderID").agg(
        F.sort_array(F.collect_list(step)).alias("_steps"), F.min("Timestamp").alias("_from"), F.max("Timestamp").alias("_to")
    )
    names = F.transform("_steps", lambda s: F.element_at(F.array(*map(F.lit, COURSE)), s["_place"].cast("int")))
    paths = orders.select(F.array_join(names, " > ").alias("Path"), minutes_between("_from", "_to").alias("_minutes"))
    counts = paths.groupBy("Path", "_minutes").agg(F.count("*").alias("_n"))
    path = Window.partitionBy("Path")
    counts = counts.withColumns({"_up_to": F.sum("_n").over(path.orderBy("_minutes")), "_all": F.sum("_n").over(path)})
    found = counts.groupBy("Path").agg(
        F.sum("_n").alias("Orders"), F.min(F.when(2 * F.col("_up_to") >= F.col("_all"), F.col("_minutes"))).alias("MedianMinutes")
    )
    total = found.agg(F.sum("Orders").alias("_total"))
    return found.join(F.broadcast(total)).select("Path", "Orders", percent("Orders", "_total").alias("SharePct"), "MedianMinutes")


def hourly_backlog(ev: DataFrame) -> DataFrame:
    """How many unfinished orders stood in each status at every full hour.

    An order stands in the status of its latest event so far; of several at one instant, the one
    that comes last in ``COURSE``. Events without an order, a time or a known status are left out.

    An order enters a status at the first full hour from its event on and leaves it at that of the
    next. Only the hourly sums of both are carried along the hours, so an order that never moves on
    costs no more than any other.
    """
    place = F.array_position(F.array(*map(F.lit, COURSE)), F.col("Status"))
    rows = ev.where(F.col("OrderID").isNotNull() & F.col("Timestamp").isNotNull() & (place > 0))
    rows = rows.groupBy("OrderID", "Timestamp").agg(F.max(place).alias("_place"))
    hour = F.date_trunc("hour", F.col("Timestamp") + F.expr("INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND")).cast("timestamp_ntz")
    left = F.lead(hour).over(Window.partitionBy("OrderID").orderBy("Timestamp"))
    stays = rows.select("_place", hour.alias("_from"), left.alias("_to")).where("_to is null or _from < _to")
    moves = F.array(F.struct(F.col("_from").alias("AtHour"), F.lit(1).alias("n")), F.struct(F.col("_to").alias("AtHour"), F.lit(-1).alias("n")))
    moves = stays.select("_place", F.inline(moves)).where("AtHour is not null").groupBy("_place", "AtHour").agg(F.sum("n").alias("n"))
    span = rows.agg(F.min(hour).alias("a"), F.date_trunc("hour", F.max("Timestamp")).cast("timestamp_ntz").alias("b")).where("a <= b")
    open_ = [i for i, s in enumerate(COURSE, 1) if s not in TERMINAL_STATUSES]
    hours = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 HOUR"))).alias("AtHour"))
    grid = hours.select("AtHour", F.explode(F.array(*map(F.lit, open_)).cast("array<long>")).alias("_place"))
    so_far = Window.partitionBy("_place").orderBy("AtHour")  # one row for each hour of the log
    found = grid.join(moves, ["_place", "AtHour"], "left").withColumn("Orders", F.sum(F.coalesce("n", F.lit(0))).over(so_far))
    status = F.element_at(F.array(*map(F.lit, COURSE)), F.col("_place").cast("int"))
    return found.where("Orders > 0").select("AtHour", status.alias("Status"), "Orders")


# DuckDB reference SQL, used by the tests: peaks by comparing every start with every interval.

PARTNER_PEAK_LOAD_SQL = f"""WITH {EVENTS_CTE},
  held AS (
    SELECT PartnerID, OrderID, min("Timestamp") AS a, max("Timestamp") AS b FROM ev
    WHERE OrderID IS NOT NULL AND PartnerID <> '' AND "Timestamp" IS NOT NULL GROUP BY ALL),
  days AS (
    SELECT DISTINCT PartnerID, CAST(unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) AS DATE) AS d FROM held),
  instants AS (
    SELECT PartnerID, d, CAST(d AS TIMESTAMP) AS t FROM days
    UNION SELECT PartnerID, CAST(a AS DATE), a FROM held),
  loads AS (
    SELECT i.PartnerID, i.d, i.t, count(*) AS n FROM instants i
    JOIN held h ON h.PartnerID = i.PartnerID AND i.t BETWEEN h.a AND h.b GROUP BY ALL)
SELECT PartnerID, d AS LoadDate, CAST(max(n) AS BIGINT) AS PeakOrders, arg_min(t, (-n, t)) AS PeakAt
FROM loads GROUP BY PartnerID, d"""

_PLACES = ", ".join(f"'{s}'" for s in COURSE)

ORDER_PATH_FREQUENCIES_SQL = f"""WITH {EVENTS_CTE.replace("delivery_events", f"(SELECT {', '.join(EVENT_COLUMNS)} FROM delivery_events "
                                                          f"UNION ALL SELECT {', '.join(EVENT_COLUMNS)} FROM late_events)")},
  steps AS (
    SELECT DISTINCT OrderID, "Timestamp" AS t, Status, list_position([{_PLACES}], Status) AS place FROM ev
    WHERE OrderID IS NOT NULL AND "Timestamp" IS NOT NULL AND Status IN ({_PLACES})),
  marked AS (SELECT *, lag(Status) OVER (PARTITION BY OrderID ORDER BY t, place) AS previous FROM steps),
  paths AS (
    SELECT OrderID, string_agg(Status, ' > ' ORDER BY t, place) FILTER (WHERE previous IS DISTINCT FROM Status) AS Path,
      date_sub('minute', min(t), max(t)) AS m FROM marked GROUP BY OrderID)
SELECT Path, CAST(count(*) AS BIGINT) AS Orders, {pct("count(*)", "(SELECT count(*) FROM paths)")} AS SharePct,
  list_sort(list(m))[CAST(ceil(count(*) / 2) AS INT)] AS MedianMinutes
FROM paths GROUP BY Path"""


HOURLY_BACKLOG_SQL = f"""WITH {EVENTS_CTE},
  steps AS (
    SELECT OrderID, "Timestamp" AS t, max(list_position([{_PLACES}], Status)) AS place FROM ev
    WHERE OrderID IS NOT NULL AND "Timestamp" IS NOT NULL AND Status IN ({_PLACES}) GROUP BY ALL),
  stays AS (SELECT *, lead(t) OVER (PARTITION BY OrderID ORDER BY t) AS until FROM steps),
  hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(t)), max(t), INTERVAL 1 HOUR)) AS h FROM steps)
SELECT h AS AtHour, [{_PLACES}][place] AS Status, CAST(count(*) AS BIGINT) AS Orders
FROM hours JOIN stays ON h >= t AND (until IS NULL OR h < until)
WHERE h >= (SELECT min(t) FROM steps) AND [{_PLACES}][place] NOT IN ('Delivered', 'Returned', 'Cancelled') GROUP BY ALL"""
