"""Merchant trends over the monthly order counts: month-over-month change, churn, cohorts.

They start from ``requestor_order_counts`` (one row per merchant and order month), which is
small next to the log; windows run per merchant over its months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.plans.requestors import REQUESTOR_ORDER_COUNTS_SQL, requestor_order_counts


def _month_index(month="MonthofOrder", year="YearofOrder") -> F.Column:
    """Months since year 0, so consecutive calendar months differ by 1."""
    return F.col(year) * 12 + F.col(month) - 1


def _keyed_counts(ev: DataFrame) -> DataFrame:
    counts = requestor_order_counts(ev)
    return counts.where(
        F.col("OrderRequestorID").isNotNull()
        & F.col("MonthofOrder").isNotNull()
        & F.col("YearofOrder").isNotNull()
    ).withColumn("_mi", _month_index())


def requestor_month_over_month(ev: DataFrame) -> DataFrame:
    """Each merchant-month with last month's orders and the change of both rates."""
    c = _keyed_counts(ev)
    w = Window.partitionBy("OrderRequestorID").orderBy("_mi")
    prev_mi = F.lag("_mi").over(w)
    adjacent = prev_mi == F.col("_mi") - 1

    def prev(col: str) -> F.Column:
        return F.when(adjacent, F.lag(col).over(w))

    res = c.select(
        "OrderRequestorID",
        "MonthofOrder",
        "YearofOrder",
        F.col("TotalOrdersPlaced").alias("Orders"),
        prev("TotalOrdersPlaced").alias("PrevOrders"),
        (F.col("CancellationRate") - prev("CancellationRate")).cast("decimal(6,2)").alias(
            "CancellationRateChange"
        ),
        (F.col("FailureRate") - prev("FailureRate")).cast("decimal(6,2)").alias("FailureRateChange"),
    )
    return res


def _active(ev: DataFrame) -> DataFrame:
    return _keyed_counts(ev).where(F.col("TotalOrdersPlaced") > 0)


def requestor_churn_flags(ev: DataFrame) -> DataFrame:
    """Merchant-months with orders but none in the next calendar month, before the last month."""
    a = _active(ev)
    w = Window.partitionBy("OrderRequestorID").orderBy("_mi")
    nxt = F.lead("_mi").over(w)
    latest = a.agg(F.max("_mi")).scalar()
    flagged = a.select("*", nxt.alias("_next")).where(
        F.col("_next").isNull() | (F.col("_next") != F.col("_mi") + 1)
    )
    return flagged.where(F.col("_mi") < latest).select(
        "OrderRequestorID", "MonthofOrder", "YearofOrder", F.col("TotalOrdersPlaced").alias("Orders")
    )


def requestor_cohorts(ev: DataFrame) -> DataFrame:
    """Merchants per first-order month and how many are active k months later.

    Active merchant-months are one row per merchant and month, so the first month is a
    window over a merchant's few rows. A merchant is active at offset 0 exactly once, so a
    cohort's size is its offset-0 count, taken by a window over the small result.
    """
    a = _active(ev).select("OrderRequestorID", "_mi")
    tagged = a.select(F.min("_mi").over(Window.partitionBy("OrderRequestorID")).alias("_c"), "_mi")
    active = tagged.groupBy("_c", (F.col("_mi") - F.col("_c")).alias("MonthOffset")).agg(
        F.count(F.lit(1)).alias("Active")
    )
    size = F.max(F.when(F.col("MonthOffset") == 0, F.col("Active"))).over(Window.partitionBy("_c"))
    start = F.make_date((F.col("_c") / 12).cast("int"), (F.col("_c") % 12 + 1).cast("int"), F.lit(1))
    return active.select(
        start.alias("CohortStart"), F.col("MonthOffset").cast("int"), size.alias("CohortSize"), "Active"
    )


# DuckDB reference SQL over a ``delivery_events`` view, used by the tests.

_ACTIVE_SQL = f"""{REQUESTOR_ORDER_COUNTS_SQL.replace(chr(10), chr(10) + "  ")}"""

REQUESTOR_MONTH_OVER_MONTH_SQL = f"""WITH c AS ({_ACTIVE_SQL}),
  k AS (SELECT *, YearofOrder * 12 + MonthofOrder - 1 AS mi FROM c
        WHERE OrderRequestorID IS NOT NULL AND MonthofOrder IS NOT NULL AND YearofOrder IS NOT NULL)
SELECT a.OrderRequestorID, a.MonthofOrder, a.YearofOrder, a.TotalOrdersPlaced AS Orders,
  b.TotalOrdersPlaced AS PrevOrders,
  CAST(a.CancellationRate - b.CancellationRate AS DECIMAL(6,2)) AS CancellationRateChange,
  CAST(a.FailureRate - b.FailureRate AS DECIMAL(6,2)) AS FailureRateChange
FROM k a LEFT JOIN k b ON a.OrderRequestorID = b.OrderRequestorID AND b.mi = a.mi - 1"""

REQUESTOR_CHURN_FLAGS_SQL = f"""WITH c AS ({_ACTIVE_SQL}),
  k AS (SELECT *, YearofOrder * 12 + MonthofOrder - 1 AS mi FROM c
        WHERE OrderRequestorID IS NOT NULL AND MonthofOrder IS NOT NULL AND YearofOrder IS NOT NULL
          AND TotalOrdersPlaced > 0)
SELECT a.OrderRequestorID, a.MonthofOrder, a.YearofOrder, a.TotalOrdersPlaced AS Orders
FROM k a
WHERE a.mi < (SELECT max(mi) FROM k)
  AND NOT EXISTS (SELECT 1 FROM k b WHERE b.OrderRequestorID = a.OrderRequestorID AND b.mi = a.mi + 1)"""

REQUESTOR_COHORTS_SQL = f"""WITH c AS ({_ACTIVE_SQL}),
  k AS (SELECT DISTINCT OrderRequestorID, YearofOrder * 12 + MonthofOrder - 1 AS mi FROM c
        WHERE OrderRequestorID IS NOT NULL AND MonthofOrder IS NOT NULL AND YearofOrder IS NOT NULL
          AND TotalOrdersPlaced > 0),
  f AS (SELECT OrderRequestorID, min(mi) AS c0 FROM k GROUP BY ALL),
  s AS (SELECT c0, count(*) AS n FROM f GROUP BY ALL)
SELECT make_date(CAST(f.c0 // 12 AS INT), CAST(f.c0 % 12 + 1 AS INT), 1) AS CohortStart,
  CAST(k.mi - f.c0 AS INT) AS MonthOffset, CAST(s.n AS BIGINT) AS CohortSize, CAST(count(*) AS BIGINT) AS Active
FROM k JOIN f USING (OrderRequestorID) JOIN s USING (c0) GROUP BY f.c0, k.mi - f.c0, s.n"""
