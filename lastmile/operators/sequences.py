"""Per-entity event sequences (orders, partners) without one task per hot entity.

A plain window partitioned by OrderID or PartnerID sends all of one key's rows to one task.
Here every window is partitioned by (key, time bucket) instead, and the edges between
buckets are stitched through a small per-bucket summary (one row per key and bucket), so a
key with a large share of the log is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.columns import is_assigned, minutes_between, percent, rounded_2
from lastmile.functions.sql import EVENTS_CTE, mean_2, minutes, pct
from lastmile.schema import TERMINAL_STATUSES

DAY_BUCKET = "day"
HOUR_BUCKET = "hour"


def time_bucket(c: str = "Timestamp", width: str = DAY_BUCKET) -> F.Column:
    """A bucket number that grows with time (days or hours since the epoch)."""
    days = F.unix_date(F.to_date(F.col(c))).cast("long")
    if width == DAY_BUCKET:
        return days
    return days * 24 + F.hour(F.col(c))


def with_next(df: DataFrame, key: str, order_cols: list, carry: list, bucket: str = "_b") -> DataFrame:
    """Adds ``_next``: a struct of ``carry`` columns of the next row of the same ``key`` in
    ascending ``order_cols`` order (NULLs first), NULL for the key's last row.

    ``bucket`` must be a column of ``df`` that never decreases along ``order_cols``. Rows whose
    ``key`` or ``bucket`` is NULL belong to no sequence and are left out.
    """
    order = [F.asc_nulls_first(c) for c in order_cols]
    w = Window.partitionBy(key, bucket).orderBy(*order)
    # The join below only asks for known keys of the heads; asked for here too, both sides share one shuffle.
    df = df.where(F.col(key).isNotNull() & F.col(bucket).isNotNull())
    inner = df.withColumn("_in_next", F.lead(F.struct(*[F.col(c) for c in carry])).over(w))
    # First row of every (key, bucket): the one that no other comes before in ``w``.
    heads = df.withColumn("_later", F.lag(F.lit(True)).over(w)).where("_later is null")
    wb = Window.partitionBy(key).orderBy(bucket)
    heads = heads.select(key, bucket, F.lead(F.struct(*[F.col(c) for c in carry])).over(wb).alias("_next_head"))
    j = inner.join(heads, [key, bucket], "left")
    return j.withColumn("_next", F.coalesce("_in_next", "_next_head")).drop("_in_next", "_next_head")


def step_durations(ev: DataFrame) -> DataFrame:
    """Every event of a known order and time, with the order's next status and the whole
    minutes until it (both NULL for the order's last event).

    Within an order, events are ordered by Timestamp, Status, PartnerID, PINCode and
    OrderRequestorID, NULLs first.
    """
    rows = ev.where(F.col("OrderID").isNotNull() & F.col("Timestamp").isNotNull()).withColumn(
        "_b", time_bucket()
    )
    order_cols = ["Timestamp", "Status", "PartnerID", "PINCode", "OrderRequestorID"]
    j = with_next(rows, "OrderID", order_cols, ["Status", "Timestamp"])
    return j.select(
        "OrderID",
        "OrderRequestorID",
        "PartnerID",
        "PINCode",
        "Status",
        "Timestamp",
        F.col("_next.Status").alias("NextStatus"),
        minutes_between("Timestamp", F.col("_next.Timestamp")).alias("Minutes"),
    )


def status_transition_counts(steps: DataFrame) -> DataFrame:
    """Counts, mean minutes and share of negative gaps per (Status, NextStatus) pair."""
    t = steps.where(F.col("NextStatus").isNotNull())
    g = t.groupBy("Status", "NextStatus").agg(
        F.count(F.lit(1)).alias("Transitions"),
        F.sum("Minutes").alias("_s"),
        F.count_if(F.col("Minutes") < 0).alias("_neg"),
    )
    return g.select(
        "Status",
        "NextStatus",
        "Transitions",
        rounded_2("_s", "Transitions", 12).alias("AvgMinutes"),
        percent("_neg", "Transitions").alias("NegativeShare"),
    )


def partner_shifts(ev: DataFrame, idle_minutes: int = 30, bucket: str = HOUR_BUCKET) -> DataFrame:
    """Each assigned partner's activity split into shifts at idle gaps over ``idle_minutes``.

    A row starts a shift when it comes more than ``idle_minutes`` after the partner's
    previous row; equal times never split. One row per shift with its first and last time,
    events and distinct orders.
    """
    rows = ev.where(is_assigned() & F.col("Timestamp").isNotNull()).select(
        "PartnerID", "OrderID", "Timestamp", time_bucket(width=bucket).alias("_b")
    )
    key = ["PartnerID", "_b"]
    w = Window.partitionBy(*key).orderBy("Timestamp")
    per_bucket = Window.partitionBy("PartnerID").orderBy("_b")
    gap = F.expr(f"INTERVAL {int(idle_minutes)} MINUTES")

    # The previous row's time: within the bucket, else the last time of an earlier bucket.
    tails = rows.groupBy(*key).agg(F.max("Timestamp").alias("_tail"))
    tails = tails.select(*key, F.lag("_tail").over(per_bucket).alias("_prev_tail"))
    r = rows.withColumn("_prev_in", F.lag("Timestamp").over(w)).join(tails, key, "left")
    prev = F.coalesce("_prev_in", "_prev_tail")
    r = r.withColumn("_start", prev.isNull() | (F.col("Timestamp") > prev + gap))

    # Shift start of every row: the latest start at or before it, looking back across buckets.
    r = r.withColumn("_start_in", F.max(F.when(F.col("_start"), F.col("Timestamp"))).over(w))
    starts = r.groupBy(*key).agg(F.max(F.when(F.col("_start"), F.col("Timestamp"))).alias("_last"))
    starts = starts.select(
        *key,
        F.last("_last", ignorenulls=True)
        .over(per_bucket.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried"),
    )
    r = r.join(starts, key, "left").withColumn("ShiftStart", F.coalesce("_start_in", "_carried"))
    return r.groupBy("PartnerID", "ShiftStart").agg(
        F.max("Timestamp").alias("ShiftEnd"),
        F.count(F.lit(1)).alias("Events"),
        F.count_distinct("OrderID").alias("Orders"),
    )


# Lifecycle state machine: the statuses that may follow each status. Repeats of a status
# (ingest retries) are always allowed; terminal statuses allow nothing else after them.
ALLOWED_NEXT = {
    "PendingAssignment": ["Accepted", "Cancelled"],
    "Accepted": ["HeadingforPickup", "ArrivedatPickup", "Dropped", "Cancelled"],
    "HeadingforPickup": ["ArrivedatPickup", "Dropped", "Cancelled"],
    "ArrivedatPickup": ["PickedUp", "DelayedatPickup", "Dropped", "Cancelled"],
    "DelayedatPickup": ["PickedUp", "Dropped", "Cancelled"],
    "PickedUp": ["OutforDelivery", "ArrivedatDoorStep"],
    "OutforDelivery": ["ArrivedatDoorStep", "Delivered", "DeliveryFailed"],
    "ArrivedatDoorStep": ["Delivered", "DeliveryFailed"],
    "DeliveryFailed": ["ReturningtoStore", "OutforDelivery", "ArrivedatDoorStep", "Delivered"],
    "ReturningtoStore": ["Returned"],
    "Dropped": ["PendingAssignment"],
    "Delivered": [],
    "Returned": [],
    "Cancelled": [],
}


def lifecycle_state_validation(ev: DataFrame) -> DataFrame:
    """Transitions of each order's time-ordered events that the delivery lifecycle forbids.

    Repeats count once; events of equal time are taken in the order of the lifecycle, a drop
    before the new search for a partner. Each flagged row names the order, both statuses, the
    time of the first and a ``Violation``: 'unknown_status' (a status outside the 14),
    'after_terminal' (an event after Delivered, Returned or Cancelled) or 'not_allowed'.
    Orders whose first event is not PendingAssignment are flagged 'missing_pending'.
    """
    course = F.array(F.lit("Dropped"), *[F.lit(s) for s in ALLOWED_NEXT if s != "Dropped"])
    place = F.coalesce(F.array_position(course, F.col("Status")), F.lit(0)).alias("_place")
    rows = ev.where(F.col("OrderID").isNotNull() & F.col("Timestamp").isNotNull())
    rows = rows.select("OrderID", "Timestamp", place, "Status", time_bucket().alias("_b")).distinct()
    steps = with_next(rows, "OrderID", ["Timestamp", "_place", "Status"], ["Status", "Timestamp"])
    steps = steps.withColumn("NextStatus", F.col("_next.Status"))
    allowed = F.lit(False)
    for status, following in ALLOWED_NEXT.items():
        allowed = allowed | ((F.col("Status") == status) & F.col("NextStatus").isin([*following, status]))
    known = F.col("Status").isin(list(ALLOWED_NEXT)) & F.col("NextStatus").isin(list(ALLOWED_NEXT))
    terminal = F.col("Status").isin(list(TERMINAL_STATUSES)) & (F.col("Status") != F.col("NextStatus"))
    violation = (
        F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown_status"))
        .when(terminal, F.lit("after_terminal"))
        .when(~allowed, F.lit("not_allowed"))
    )
    columns = ["OrderID", "Status", "NextStatus", "Timestamp"]
    flagged = steps.where(F.col("_next").isNotNull()).select(*columns, violation.alias("Violation"))
    first = rows.groupBy("OrderID").agg(F.min(F.struct("Timestamp", "_place", "Status")).alias("_f"))
    bad_start = first.where(~F.coalesce(F.col("_f.Status") == "PendingAssignment", F.lit(False))).select(
        "OrderID",
        F.lit(None).cast("string").alias("Status"),
        F.col("_f.Status").alias("NextStatus"),
        F.col("_f.Timestamp").alias("Timestamp"),
        F.lit("missing_pending").alias("Violation"),
    )
    return flagged.where(F.col("Violation").isNotNull()).unionByName(bad_start)


# DuckDB reference SQL over a ``delivery_events`` view, used by the tests.

STEP_DURATIONS_SQL = f"""WITH {EVENTS_CTE},
  s AS (
    SELECT *, lead(Status) OVER w AS NextStatus, lead("Timestamp") OVER w AS nt
    FROM ev WHERE OrderID IS NOT NULL AND "Timestamp" IS NOT NULL
    WINDOW w AS (PARTITION BY OrderID ORDER BY "Timestamp" ASC NULLS FIRST, Status ASC NULLS FIRST,
      PartnerID ASC NULLS FIRST, PINCode ASC NULLS FIRST, OrderRequestorID ASC NULLS FIRST))
SELECT OrderID, OrderRequestorID, PartnerID, PINCode, Status, "Timestamp", NextStatus,
  {minutes('"Timestamp"', "nt")} AS Minutes
FROM s"""

STATUS_TRANSITION_COUNTS_SQL = f"""WITH t AS ({STEP_DURATIONS_SQL})
SELECT Status, NextStatus, CAST(count(*) AS BIGINT) AS Transitions,
  {mean_2("sum(Minutes)", "count(*)", 12)} AS AvgMinutes,
  {pct("count(*) FILTER (WHERE Minutes < 0)", "count(*)")} AS NegativeShare
FROM t WHERE NextStatus IS NOT NULL GROUP BY ALL"""

PARTNER_SHIFTS_SQL = f"""WITH {EVENTS_CTE},
  r AS (
    SELECT PartnerID, OrderID, "Timestamp",
      lag("Timestamp") OVER (PARTITION BY PartnerID ORDER BY "Timestamp") AS prev
    FROM ev WHERE PartnerID IS NOT NULL AND PartnerID <> '' AND "Timestamp" IS NOT NULL),
  f AS (
    SELECT *, max(CASE WHEN prev IS NULL OR "Timestamp" > prev + INTERVAL 30 MINUTE THEN "Timestamp" END)
      OVER (PARTITION BY PartnerID ORDER BY "Timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ShiftStart
    FROM r)
SELECT PartnerID, ShiftStart, max("Timestamp") AS ShiftEnd, CAST(count(*) AS BIGINT) AS Events,
  CAST(count(DISTINCT OrderID) AS BIGINT) AS Orders
FROM f GROUP BY ALL"""
