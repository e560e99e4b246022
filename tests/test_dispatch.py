"""Partner suggestions and demand forecasts: their form, their quality, and what they may know."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from lastmile import jobs
from lastmile.plans import dispatch

SCHEMA = "OrderID string, OrderRequestorID string, PartnerID string, PINCode string, Status string, Timestamp string"


def new_path():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_suggestions_beat_the_most_frequent_partners(spark, data_root, sample):
    ev = jobs.events(spark, f"{data_root}/{sample}")
    suggested, shares = dispatch.dispatch_partner_suggestions(ev, new_path())
    assert shares["hit_share"] >= 1.5 * shares["frequent_share"] > 0
    created = ev.where("OrderID is not null and Status = 'PendingAssignment'").groupBy("OrderID").agg(F.min("Timestamp").alias("t"))
    wanted = {r.OrderID for r in created.where("t >= '2025-03-01' and t < '2025-04-01'").collect()}
    rows = suggested.collect()
    assert sorted((r.OrderID, r.Rank) for r in rows) == sorted((o, k) for o in wanted for k in (1, 2, 3))
    assert len({(r.OrderID, r.PartnerID) for r in rows}) == len(rows) and all(r.PartnerID for r in rows)


def test_suggestions_follow_pin_then_merchant(spark):
    """Made-up orders: P1 serves one PIN code, P2 one merchant, P3 and P4 all others."""
    rows = []
    for i in range(40):
        pin, merchant, partner = ("111111", "M1", "P1") if i % 4 == 0 else ("222222", "M2", "P2") if i % 4 == 1 else ("333333", "M3", f"P{3 + i % 2}")
        for status, minute in (("PendingAssignment", 0), ("Accepted", 5)):
            rows.append((f"O{i}", merchant, partner if minute else "", pin, status, f"2025-01-01 10:{minute:02}:00"))
    new = [("N1", "M9", "111111"), ("N2", "M2", "999999"), ("N3", None, None)]
    rows += [(o, m, "", pin, "PendingAssignment", "2025-03-02 10:00:00") for o, m, pin in new]
    ev = spark.createDataFrame(rows, SCHEMA).withColumn("Timestamp", F.col("Timestamp").cast("timestamp_ntz"))
    suggested, _ = dispatch.dispatch_partner_suggestions(ev, new_path())
    best = {r.OrderID: r.PartnerID for r in suggested.where("Rank = 1").collect()}
    assert (best["N1"], best["N2"]) == ("P1", "P2") and suggested.count() == 9


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_forecast_beats_last_week(spark, data_root, sample):
    ev = jobs.events(spark, f"{data_root}/{sample}")
    forecast, errors = dispatch.pin_demand_forecast(ev, new_path())
    assert errors["squared_error"] <= 0.6 * errors["last_week_squared_error"]
    rows = forecast.collect()
    pins = {r.PINCode for r in dispatch.daily_orders(ev.where("Timestamp < '2025-03-01'")).collect()}
    assert {r.PINCode for r in rows} == pins and len(rows) == 31 * len(pins) == len({(r.PINCode, r.ForecastDate) for r in rows})
    assert all(r.ExpectedOrders >= 0 for r in rows)
    # Nothing from the month itself is known to the model.
    earlier, _ = dispatch.pin_demand_forecast(ev.where("Timestamp < '2025-03-01'"), new_path())
    assert earlier.exceptAll(forecast).isEmpty()


def test_weekdays_of_one_pin(spark):
    """A PIN code with a hundred orders on Mondays and none otherwise is forecast that way."""
    daily = spark.sql("select '111111' PINCode, explode(sequence(date'2024-10-07', date'2025-02-24', interval 7 day)) Day, 100L Orders")
    found = {r.Weekday: r.ExpectedOrders for r in dispatch.fit_demand(daily, "2025-03-01").collect()}
    assert 95 < found[2] < 105 and all(found[d] < 1 for d in (1, 3, 4, 5, 6, 7))
