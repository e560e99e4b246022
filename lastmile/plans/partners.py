"""The monthly partner KPI table (per PIN code, partner and event month) and its parts.

Plan, designed for a log far larger than memory:

1. ``order_slices``: one pass over the log, grouped by (OrderID, PINCode, PartnerID, month,
   year) with partial aggregation, gives per slice its event count, 14 status counts and the
   earliest timestamp of each milestone. An order has only a few slices, and map-side
   combining absorbs hot PIN codes, partners and NULL keys.
2. The order's milestones are the minimum over its slices: a window partitioned by OrderID
   over slices, so the shuffle moves slices, never raw events.
3. Each slice contributes ``events x minutes`` to its group's sums, which reproduces the
   per-event weighting of the KPI definition; the final aggregation by the table key is a
   second small shuffle with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.columns import (
    at_status,
    count_status,
    is_assigned,
    is_status,
    minutes_between,
    month_of,
    rounded_mean,
    year_of,
)
from lastmile.functions.sql import EVENTS_CTE, MILESTONES_CTE, mean_4_then_2, minutes, status_counts
from lastmile.operators.orders import milestone_aggs
from lastmile.schema import (
    DELIVERY_STATISTICS_SCHEMA,
    MAX_ID_LENGTH,
    MAX_PIN_LENGTH,
    MILESTONES,
    PARTNER_KEY,
    STATUSES,
    TIME_METRIC_SPANS,
    TIME_METRICS,
    status_column,
)


def order_slices(ev: DataFrame) -> DataFrame:
    """Per (OrderID, PINCode, PartnerID, event month, event year): Events, the 14 status counts
    and the slice's earliest milestone timestamps."""
    return ev.groupBy(
        "OrderID",
        "PINCode",
        "PartnerID",
        month_of().alias("MonthofOrder"),
        year_of().alias("YearofOrder"),
    ).agg(
        F.count(F.lit(1)).alias("Events"),
        *[count_status(s).alias(status_column(s)) for s in STATUSES],
        *milestone_aggs(),
    )


def with_order_milestones(slices: DataFrame) -> DataFrame:
    """Replaces slice milestones by the order's own (minimum over all its slices).

    Rows with a NULL OrderID match no order and get no milestones. Since they share no
    order, the window spreads them by their other keys instead of sending all of them to
    the one task of the NULL order.
    """
    known = F.col("OrderID").isNotNull()
    spread = F.when(~known, F.xxhash64("PINCode", "PartnerID", "MonthofOrder", "YearofOrder"))
    w = Window.partitionBy(F.col("OrderID"), spread)
    return slices.select(
        *[c for c in slices.columns if c not in MILESTONES.values()],
        *[F.when(known, F.min(m).over(w)).alias(m) for m in MILESTONES.values()],
    )


def _metric_sums(df: DataFrame) -> DataFrame:
    """Per slice: event-weighted minute sums and the number of events each sum covers."""
    cols = []
    for metric, (a, b) in TIME_METRIC_SPANS.items():
        d = minutes_between(a, b)
        cols.append((d * F.col("Events")).alias(f"_{metric}_sum"))
        cols.append(F.when(d.isNotNull(), F.col("Events")).alias(f"_{metric}_n"))
    return df.select("*", *cols)


def partner_kpis(ev: DataFrame) -> DataFrame:
    """All partner KPI groups, NULL keys and over-long keys included (bigint counts)."""
    return partner_kpis_from_slices(order_slices(ev))


def partner_kpis_from_slices(order_slices_df: DataFrame) -> DataFrame:
    """``partner_kpis`` from precomputed ``order_slices``."""
    return kpis_from_sums(sums_from_slices(order_slices_df))


def sums_from_slices(order_slices_df: DataFrame) -> DataFrame:
    """Every partner KPI group as sums over its orders: orders, events, status counts, and for
    each time metric its minutes and the events they cover."""
    slices = _metric_sums(with_order_milestones(order_slices_df))
    metrics = [f"_{m}_{part}" for m in TIME_METRICS for part in ("sum", "n")]
    return slices.groupBy(*PARTNER_KEY).agg(
        F.count("OrderID").alias("TotalOrders"),
        F.sum("Events").alias("TotalEvents"),
        *[F.sum(c).alias(c) for c in [*map(status_column, STATUSES), *metrics]],
    )


def kpis_from_sums(sums: DataFrame) -> DataFrame:
    """The groups' sums with each time metric as a mean."""
    means = [rounded_mean(f"_{m}_sum", f"_{m}_n").alias(m) for m in TIME_METRICS]
    return sums.select(*PARTNER_KEY, "TotalOrders", "TotalEvents", *map(status_column, STATUSES), *means)


def partner_key_problem() -> F.Column:
    """Why a partner KPI group cannot be stored: 'null_key', 'too_long', or NULL when it can."""
    null_key = F.lit(False)
    for k in PARTNER_KEY:
        null_key = null_key | F.col(k).isNull()
    too_long = (F.char_length("PINCode") > MAX_PIN_LENGTH) | (
        F.char_length("PartnerID") > MAX_ID_LENGTH
    )
    return F.when(null_key, F.lit("null_key")).when(too_long, F.lit("too_long"))


def to_delivery_table(kpis: DataFrame) -> DataFrame:
    """Storable groups only, in the 23-column layout and types of the partner table."""
    ok = kpis.where(partner_key_problem().isNull())
    return ok.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in DELIVERY_STATISTICS_SCHEMA.fields]
    )


def delivery_statistics(ev: DataFrame) -> DataFrame:
    """The partner KPI table: storable groups of ``partner_kpis`` in the table's layout."""
    return to_delivery_table(partner_kpis(ev))


def published_stats_reconciliation(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Published partner KPIs against recomputed ones, in the calendar months that both cover.

    One row per key on either side: whether all other columns agree, how many differ, and the
    orders on each side. NULL equals NULL.
    """
    months = ["MonthofOrder", "YearofOrder"]
    covered = published.select(*months).distinct().join(recomputed.select(*months).distinct(), months)
    values = [c for c in published.columns if c not in PARTNER_KEY]
    old, new = (
        df.join(covered, months, "left_semi").select(*PARTNER_KEY, F.struct(*values).alias(side))
        for df, side in ((published, "_old"), (recomputed, "_new"))
    )
    differing = sum((~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))).cast("int") for c in values)
    outcome = (
        F.when(F.col("_new").isNull(), "only_published")
        .when(F.col("_old").isNull(), "only_recomputed")
        .when(differing == 0, "equal")
        .otherwise("different")
    )
    return old.join(new, list(PARTNER_KEY), "full").select(
        *PARTNER_KEY,
        outcome.alias("outcome"),
        F.col("_old.TotalOrders").alias("PublishedOrders"),
        F.col("_new.TotalOrders").alias("RecomputedOrders"),
        F.when(F.col("_old").isNotNull() & F.col("_new").isNotNull(), differing).alias("DifferingColumns"),
    )


def delivery_key_violations(ev: DataFrame) -> DataFrame:
    """Partner KPI groups that cannot be stored (NULL or too long key), with their events."""
    groups = ev.groupBy(
        "PINCode", "PartnerID", month_of().alias("MonthofOrder"), year_of().alias("YearofOrder")
    ).agg(F.count(F.lit(1)).alias("Events"))
    return groups.select(*PARTNER_KEY, partner_key_problem().alias("reason"), "Events").where(
        F.col("reason").isNotNull()
    )


def partner_status_counts(ev: DataFrame) -> DataFrame:
    """The count half of the partner table over all groups, NULL keys included."""
    g = ev.groupBy(
        "PINCode", "PartnerID", month_of().alias("MonthofOrder"), year_of().alias("YearofOrder")
    )
    # One distinct count: Spark plans it as a two-level aggregate, no row expansion.
    return g.agg(
        F.count_distinct("OrderID").alias("TotalOrders"),
        F.count(F.lit(1)).alias("TotalEvents"),
        *[count_status(s).alias(status_column(s)) for s in STATUSES],
    )


def partner_time_metrics(ev: DataFrame) -> DataFrame:
    """The timing half of the partner table over all groups, NULL keys included."""
    return partner_kpis(ev).select(*PARTNER_KEY, *TIME_METRICS)


def delivery_statistics_rollup(ev: DataFrame) -> DataFrame:
    """Orders, events, deliveries, cancellations and mean time to deliver per event month at
    four levels: PIN and partner ('pin_partner'), PIN ('pin'), partner ('partner'), 'all'.

    The log is read and shuffled into order slices once. Grouping sets then expand each
    slice into its four levels right before a partial aggregate, which collapses every level
    to one row per (group, order), so distinct orders become a plain count in the last,
    small aggregation.
    """
    slices = _metric_sums(with_order_milestones(order_slices(ev))).select(
        "OrderID",
        "PINCode",
        "PartnerID",
        "MonthofOrder",
        "YearofOrder",
        "Events",
        F.col(status_column("Delivered")).alias("_del"),
        F.col(status_column("Cancelled")).alias("_can"),
        F.col("_TimetoDeliver_sum").alias("_s"),
        F.col("_TimetoDeliver_n").alias("_n"),
    )
    month = ["MonthofOrder", "YearofOrder"]
    sets = [
        ["PINCode", "PartnerID", *month, "OrderID"],
        ["PINCode", *month, "OrderID"],
        ["PartnerID", *month, "OrderID"],
        [*month, "OrderID"],
    ]
    by_pin, by_partner = F.grouping("PINCode") == 0, F.grouping("PartnerID") == 0
    level = (
        F.when(by_pin & by_partner, F.lit("pin_partner"))
        .when(by_pin, F.lit("pin"))
        .when(by_partner, F.lit("partner"))
        .otherwise(F.lit("all"))
    )
    per_order = slices.groupingSets(sets, "PINCode", "PartnerID", *month, "OrderID").agg(
        level.alias("Level"), *[F.sum(c).alias(c) for c in ("Events", "_del", "_can", "_s", "_n")]
    )
    res = per_order.groupBy("Level", "PINCode", "PartnerID", *month).agg(
        F.count("OrderID").alias("Orders"),
        F.sum("Events").alias("Events"),
        F.sum("_del").alias("Delivered"),
        F.sum("_can").alias("Cancelled"),
        rounded_mean(F.sum("_s"), F.sum("_n")).alias("TimetoDeliver"),
    )
    return res.select(
        "Level",
        "PINCode",
        "PartnerID",
        "MonthofOrder",
        "YearofOrder",
        "Orders",
        "Events",
        "Delivered",
        "Cancelled",
        "TimetoDeliver",
    )


def final_partner_statistics(ev: DataFrame) -> DataFrame:
    """The partner table under the documented attribution rules.

    Every event of an order is re-keyed to the order's final partner and to its one month
    (first pending, else earliest event), so each order counts in one row. Milestones after
    the first pending event use only the final partner's events, which ignores dropped
    attempts, and each order weighs 1 in the averages.

    Plan: one pre-aggregate per (OrderID, PINCode, PartnerID) carries status counts,
    milestone times and each slice's latest assigned and delivered times. The final
    partner (latest delivered, else latest assigned, ties to the greatest ID), the order
    month and the final partner's milestones are windows over an order's few slices; the
    later per-order grouping keeps the window's partitioning, so raw events are shuffled
    never and slices once.
    """
    assigned = is_assigned() & F.col("Timestamp").isNotNull()
    slices = (
        ev.where(F.col("OrderID").isNotNull())
        .groupBy("OrderID", "PINCode", "PartnerID")
        .agg(
            *[count_status(s).alias(status_column(s)) for s in STATUSES],
            *milestone_aggs(),
            F.max(F.when(assigned & is_status("Delivered"), F.col("Timestamp"))).alias("_last_delivered"),
            F.max(F.when(assigned, F.col("Timestamp"))).alias("_last_assigned"),
            F.min("Timestamp").alias("_first"),
        )
    )
    w = Window.partitionBy("OrderID")

    def latest(c: str) -> F.Column:
        pick = F.struct(F.col(c).alias("ts"), F.col("PartnerID").alias("p"))
        return F.max(F.when(F.col(c).isNotNull(), pick)).over(w)["p"]

    pending = F.min("PendingAt").over(w)
    order_time = F.coalesce(pending, F.min("_first").over(w))
    keyed = slices.select(
        *[status_column(s) for s in STATUSES],
        "OrderID",
        "PINCode",
        "PartnerID",
        *[m for s, m in MILESTONES.items() if s != "PendingAssignment"],
        F.coalesce(latest("_last_delivered"), latest("_last_assigned"), F.lit("")).alias("_final"),
        pending.alias("_pending"),
        month_of(order_time).alias("MonthofOrder"),
        year_of(order_time).alias("YearofOrder"),
    )
    own = F.col("PartnerID") == F.col("_final")
    keyed = keyed.select(
        "*",
        *[
            F.min(F.when(own, F.col(m))).over(w).alias(f"_own_{m}")
            for s, m in MILESTONES.items()
            if s != "PendingAssignment"
        ],
    )
    # Order-level times are the same on every slice of the order; min() just carries them.
    per_order = keyed.groupBy(
        "OrderID", "PINCode", F.col("_final").alias("PartnerID"), "MonthofOrder", "YearofOrder"
    ).agg(
        *[F.sum(status_column(s)).alias(status_column(s)) for s in STATUSES],
        F.min("_pending").alias("PendingAt"),
        *[F.min(f"_own_{m}").alias(m) for s, m in MILESTONES.items() if s != "PendingAssignment"],
    )
    metrics = []
    for metric, (a, b) in TIME_METRIC_SPANS.items():
        d = minutes_between(a, b)
        metrics.append(rounded_mean(F.sum(d), F.count(d)).alias(metric))
    res = per_order.groupBy(*PARTNER_KEY).agg(
        F.count("OrderID").alias("TotalOrders"),
        *[F.sum(status_column(s)).alias(status_column(s)) for s in STATUSES],
        *metrics,
    )
    return to_delivery_table(res)


def partner_rank_in_pin(stats: DataFrame) -> DataFrame:
    """Ranks assigned partners within each PIN code and month by mean time to deliver."""
    rows = stats.where((F.col("PartnerID") != "") & F.col("TimetoDeliver").isNotNull())
    w = Window.partitionBy("PINCode", "MonthofOrder", "YearofOrder")
    return rows.select(
        *PARTNER_KEY,
        "TimetoDeliver",
        "TotalDelivered",
        F.rank().over(w.orderBy("TimetoDeliver")).cast("int").alias("Rank"),
        F.count(F.lit(1)).over(w).cast("int").alias("Partners"),
    )


# DuckDB reference SQL over a ``delivery_events`` view, used by the tests.

_PARTNER_GROUPS_SQL = f"""WITH {EVENTS_CTE},
  {MILESTONES_CTE},
  j AS (
    SELECT ev.*,
      {minutes("ms.PendingAt", "ms.AcceptedAt")} AS ta,
      {minutes("ms.AcceptedAt", "ms.PickedUpAt")} AS tp,
      {minutes("ms.PickedUpAt", "ms.DoorStepAt")} AS td,
      {minutes("ms.PendingAt", "ms.DeliveredAt")} AS tv
    FROM ev LEFT JOIN ms ON ev.OrderID = ms.OrderID),
  g AS (
    SELECT PINCode, PartnerID, CAST(month("Timestamp") AS INT) AS MonthofOrder,
      CAST(year("Timestamp") AS INT) AS YearofOrder,
      count(DISTINCT OrderID) AS orders, count(*) AS events,
      {status_counts()},
      sum(ta) AS sa, count(ta) AS na, sum(tp) AS sp, count(tp) AS np,
      sum(td) AS sd, count(td) AS nd, sum(tv) AS sv, count(tv) AS nv
    FROM j GROUP BY ALL)"""

_METRICS_SQL = f"""{mean_4_then_2("sa", "na")} AS TimetoAccept,
  {mean_4_then_2("sp", "np")} AS TimetoPickup,
  {mean_4_then_2("sd", "nd")} AS TimetoArriveatDoorStep,
  {mean_4_then_2("sv", "nv")} AS TimetoDeliver"""

_STORABLE_SQL = """PINCode IS NOT NULL AND PartnerID IS NOT NULL AND MonthofOrder IS NOT NULL
  AND YearofOrder IS NOT NULL AND length(PINCode) <= 10 AND length(PartnerID) <= 50"""

DELIVERY_STATISTICS_SQL = f"""{_PARTNER_GROUPS_SQL}
SELECT PINCode, PartnerID, MonthofOrder, YearofOrder, CAST(orders AS INT) AS TotalOrders,
  {", ".join(f"CAST(Total{s} AS INT) AS Total{s}" for s in STATUSES)},
  {_METRICS_SQL}
FROM g WHERE {_STORABLE_SQL}"""

PARTNER_STATUS_COUNTS_SQL = f"""{_PARTNER_GROUPS_SQL}
SELECT PINCode, PartnerID, MonthofOrder, YearofOrder, CAST(orders AS BIGINT) AS TotalOrders,
  CAST(events AS BIGINT) AS TotalEvents,
  {", ".join(f"Total{s}" for s in STATUSES)}
FROM g"""

PARTNER_TIME_METRICS_SQL = f"""{_PARTNER_GROUPS_SQL}
SELECT PINCode, PartnerID, MonthofOrder, YearofOrder,
  {_METRICS_SQL}
FROM g"""

DELIVERY_KEY_VIOLATIONS_SQL = f"""{_PARTNER_GROUPS_SQL}
SELECT PINCode, PartnerID, MonthofOrder, YearofOrder,
  CASE WHEN PINCode IS NULL OR PartnerID IS NULL OR MonthofOrder IS NULL OR YearofOrder IS NULL
    THEN 'null_key' ELSE 'too_long' END AS reason,
  CAST(events AS BIGINT) AS Events
FROM g WHERE NOT ({_STORABLE_SQL})"""

PARTNER_RANK_IN_PIN_SQL = f"""WITH s AS ({DELIVERY_STATISTICS_SQL.replace(chr(10), chr(10) + "  ")})
SELECT PINCode, PartnerID, MonthofOrder, YearofOrder, TimetoDeliver, TotalDelivered,
  CAST(rank() OVER (PARTITION BY PINCode, MonthofOrder, YearofOrder ORDER BY TimetoDeliver) AS INT) AS Rank,
  CAST(count(*) OVER (PARTITION BY PINCode, MonthofOrder, YearofOrder) AS INT) AS Partners
FROM s WHERE PartnerID <> '' AND TimetoDeliver IS NOT NULL"""

DELIVERY_STATISTICS_ROLLUP_SQL = f"""WITH {EVENTS_CTE},
  {MILESTONES_CTE},
  j AS (
    SELECT ev.*, CAST(month("Timestamp") AS INT) AS m, CAST(year("Timestamp") AS INT) AS y,
      {minutes("ms.PendingAt", "ms.DeliveredAt")} AS tv
    FROM ev LEFT JOIN ms ON ev.OrderID = ms.OrderID),
  r AS (
    SELECT 'pin_partner' AS Level, PINCode, PartnerID, m, y, count(DISTINCT OrderID) AS o, count(*) AS e,
      count(*) FILTER (WHERE Status = 'Delivered') AS d, count(*) FILTER (WHERE Status = 'Cancelled') AS c,
      sum(tv) AS s, count(tv) AS n FROM j GROUP BY PINCode, PartnerID, m, y
    UNION ALL
    SELECT 'pin', PINCode, NULL, m, y, count(DISTINCT OrderID), count(*),
      count(*) FILTER (WHERE Status = 'Delivered'), count(*) FILTER (WHERE Status = 'Cancelled'),
      sum(tv), count(tv) FROM j GROUP BY PINCode, m, y
    UNION ALL
    SELECT 'partner', NULL, PartnerID, m, y, count(DISTINCT OrderID), count(*),
      count(*) FILTER (WHERE Status = 'Delivered'), count(*) FILTER (WHERE Status = 'Cancelled'),
      sum(tv), count(tv) FROM j GROUP BY PartnerID, m, y
    UNION ALL
    SELECT 'all', NULL, NULL, m, y, count(DISTINCT OrderID), count(*),
      count(*) FILTER (WHERE Status = 'Delivered'), count(*) FILTER (WHERE Status = 'Cancelled'),
      sum(tv), count(tv) FROM j GROUP BY m, y)
SELECT Level, CAST(PINCode AS VARCHAR) AS PINCode, CAST(PartnerID AS VARCHAR) AS PartnerID,
  m AS MonthofOrder, y AS YearofOrder, CAST(o AS BIGINT) AS Orders, CAST(e AS BIGINT) AS Events,
  CAST(d AS BIGINT) AS Delivered, CAST(c AS BIGINT) AS Cancelled, {mean_4_then_2("s", "n")} AS TimetoDeliver
FROM r"""

_VALUES = [f.name for f in DELIVERY_STATISTICS_SCHEMA.fields if f.name not in PARTNER_KEY]

PUBLISHED_STATS_RECONCILIATION_SQL = f"""WITH recomputed AS ({DELIVERY_STATISTICS_SQL}),
  covered AS (
    SELECT MonthofOrder, YearofOrder FROM partner_stats_prior
    INTERSECT SELECT MonthofOrder, YearofOrder FROM recomputed),
  p AS (SELECT *, true AS here FROM partner_stats_prior SEMI JOIN covered USING (MonthofOrder, YearofOrder)),
  r AS (SELECT *, true AS here FROM recomputed SEMI JOIN covered USING (MonthofOrder, YearofOrder)),
  j AS (
    SELECT {", ".join(PARTNER_KEY)}, p.here AS old, r.here AS new, p.TotalOrders AS a, r.TotalOrders AS b,
      {" + ".join(f"CAST(p.{c} IS DISTINCT FROM r.{c} AS INT)" for c in _VALUES)} AS n
    FROM p FULL JOIN r USING ({", ".join(PARTNER_KEY)}))
SELECT {", ".join(PARTNER_KEY)},
  CASE WHEN new IS NULL THEN 'only_published' WHEN old IS NULL THEN 'only_recomputed'
    WHEN n = 0 THEN 'equal' ELSE 'different' END AS outcome,
  a AS PublishedOrders, b AS RecomputedOrders, CASE WHEN old AND new THEN n END AS DifferingColumns
FROM j"""
