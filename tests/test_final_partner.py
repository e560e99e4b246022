"""The final-partner partner table against a direct, join-based statement of its rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile import jobs
from lastmile.functions.columns import at_status, count_status, minutes_between, rounded_mean
from lastmile.operators.orders import final_partner, order_month_earliest
from lastmile.plans.partners import final_partner_statistics, to_delivery_table
from lastmile.schema import MILESTONES, PARTNER_KEY, STATUSES, TIME_METRIC_SPANS, status_column


def brute_force(ev: DataFrame) -> DataFrame:
    """Every event joined to its order's final partner and month, then aggregated."""
    fp = final_partner(ev).select("OrderID", "FinalPartnerID")
    om = order_month_earliest(ev).select("OrderID", "MonthofOrder", "YearofOrder")
    keyed = ev.where(F.col("OrderID").isNotNull()).join(fp.join(om, "OrderID"), "OrderID")
    own = F.col("PartnerID") == F.col("FinalPartnerID")
    per_order = keyed.groupBy(
        "OrderID", "PINCode", F.col("FinalPartnerID").alias("PartnerID"), "MonthofOrder", "YearofOrder"
    ).agg(
        *[count_status(s).alias(status_column(s)) for s in STATUSES],
        F.min(at_status("PendingAssignment")).alias("PendingAt"),
        *[
            F.min(F.when(own, at_status(s))).alias(m)
            for s, m in MILESTONES.items()
            if s != "PendingAssignment"
        ],
    )
    w = Window.partitionBy("OrderID")
    per_order = per_order.select(
        *[c for c in per_order.columns if c not in MILESTONES.values()],
        *[F.min(m).over(w).alias(m) for m in MILESTONES.values()],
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


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_final_partner_statistics_equals_brute_force(spark, data_root, sample):
    ev = jobs.events(spark, os.path.join(data_root, sample))
    got = final_partner_statistics(ev)
    want = brute_force(ev)
    assert got.schema == want.schema
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
    assert got.count() > 0
