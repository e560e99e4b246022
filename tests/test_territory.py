"""Speed factors of partners and dispatch zones, against direct solutions and their limits."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lastmile import jobs
from lastmile.plans import territory


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_speed_factors_solve_the_penalised_equations(spark, data_root, sample):
    ev = jobs.events(spark, f"{data_root}/{sample}")
    rows = territory.trips(ev).withColumn("Hour", F.hour("PickedUpAt")).collect()
    keys = [[("partner", r.PartnerID), ("pin", r.PINCode), ("hour", r.Hour)] for r in rows]
    at = {k: i for i, k in enumerate(sorted({k for ks in keys for k in ks}))}
    x = np.zeros((len(rows), len(at) + 1))
    x[:, -1] = 1
    for i, ks in enumerate(keys):
        x[i, [at[k] for k in ks]] = 1
    penalty = np.diag([territory.SHRINKAGE] * len(at) + [0.0])
    effects = np.linalg.solve(x.T @ x + penalty, x.T @ np.log([r.Minutes for r in rows]))
    got = {r.PartnerID: r for r in territory.partner_speed_factors(ev).collect()}
    assert set(got) == {k[1] for k in at if k[0] == "partner"}
    for partner, r in got.items():
        assert r.TimeFactor == pytest.approx(np.exp(effects[at["partner", partner]]), rel=1e-3)
        assert r.Trips == sum(t.PartnerID == partner for t in rows)


def test_no_trips_give_no_factors(spark, data_root):
    assert territory.partner_speed_factors(jobs.events(spark, f"{data_root}/sf0.001").limit(0)).isEmpty()


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_partners_rarely_leave_their_zone(spark, data_root, sample):
    ev = jobs.events(spark, f"{data_root}/{sample}")
    zones, shares = territory.dispatch_zones(ev)
    zone = {r.PINCode: r for r in zones.collect()}
    served = {(r.OrderID, r.PartnerID, r.PINCode) for r in territory.servings(ev).collect()}
    assert len(zone) == zones.count() and {p: r.Servings for p, r in zone.items()} == Counter(p for *_, p in served)
    by_partner = defaultdict(Counter)
    for _, partner, pin in served:
        by_partner[partner][zone[pin].Zone] += 1
    main = sum(max(c.values()) for c in by_partner.values()) / len(served)
    largest = max(sum(by_partner.values(), Counter()).values()) / len(served)
    assert shares == pytest.approx({"main_zone_share": main, "largest_zone_share": largest})
    assert main >= 0.85 and largest <= territory.LARGEST_ZONE


def test_zones_of_separate_partners_stay_apart(spark):
    """Made-up orders: six partners with three PIN codes each, and PIN codes that are none."""
    rows = [(f"O{i}", f"P{i % 6}", f" {i % 6}0000{i // 6 % 3} ", "Accepted") for i in range(180)]
    rows += [("X1", "P1", "12345", "Accepted"), ("X2", "P1", None, "Accepted"), ("X3", "", "100000", "Accepted"), (None, "P1", "100000", "Accepted")]
    ev = spark.createDataFrame(rows + rows[:50], "OrderID string, PartnerID string, PINCode string, Status string")
    zones, shares = territory.dispatch_zones(ev)
    got = {r.PINCode: r.Zone for r in zones.collect()}
    assert len(got) == 18 and shares["main_zone_share"] == 1
    assert len({(pin[0], zone) for pin, zone in got.items()}) == len(set(got.values())) == 6
    assert territory.dispatch_zones(ev.limit(0))[0].isEmpty()


def test_pulls_of_zones_need_no_join(spark):
    """A join would send all partners through the driver in each round."""
    served = spark.createDataFrame([("p", 1, 5), ("p", 2, 3), ("q", 2, 4), ("q", 1, 1)], "PartnerID string, Zone long, n long")
    pulls = territory._pulls(served)
    assert [tuple(r) for r in pulls.collect()] == [(1, 2, 4)]
    assert "Join" not in pulls._jdf.queryExecution().toString()


def test_speed_factors_need_few_passes_over_the_trips(spark):
    order, minutes = F.col("id").cast("string"), F.col("id") * 7919 % 53 + 5
    start = F.lit("2025-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("id") % 500)
    picked = F.struct(F.lit("PickedUp").alias("Status"), start.alias("Timestamp"))
    arrived = F.struct(F.lit("ArrivedatDoorStep").alias("Status"), (start + F.make_dt_interval(mins=minutes)).alias("Timestamp"))
    area = F.floor(F.col("id") / 100)
    ev = spark.range(3000).select(
        order.alias("OrderID"), F.concat(area, F.lit("-"), F.col("id") % 7).alias("PartnerID"),
        F.concat(area, F.lit("-"), F.col("id") % 3).alias("PINCode"), F.inline(F.array(picked, arrived)),
    )
    spark.sparkContext.setJobGroup("speed-factors", "speed factors")
    try:
        assert territory.partner_speed_factors(ev).count() == 210
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("speed-factors")) < 60
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
