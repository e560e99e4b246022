"""Hand-written event log with fully worked expected KPI tables.

O1 is a clean delivery, O2 is dropped and reassigned, O3 crosses a month end and fails
twice, O4 has no pending event and crosses a year end, O5 is cancelled while unassigned,
O6 has a negative duration and ties with O5 on PIN, O7 is never assigned. The orders,
merchants, partners and PIN codes are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lastmile.operators.orders import final_partner, order_month_earliest
from lastmile.plans.partners import delivery_statistics, final_partner_statistics
from lastmile.schema import EVENT_SCHEMA, STATUSES
from lastmile.sources.events import conform_events

GOLDEN = """\
O1,R1,,500001,PendingAssignment,2024-01-10 10:00:00
O1,R1,P1,500001,Accepted,2024-01-10 10:02:30
O1,R1,P1,500001,HeadingforPickup,2024-01-10 10:03:00
O1,R1,P1,500001,ArrivedatPickup,2024-01-10 10:09:00
O1,R1,P1,500001,PickedUp,2024-01-10 10:12:00
O1,R1,P1,500001,OutforDelivery,2024-01-10 10:13:00
O1,R1,P1,500001,ArrivedatDoorStep,2024-01-10 10:30:00
O1,R1,P1,500001,Delivered,2024-01-10 10:32:00
O2,R1,,500001,PendingAssignment,2024-01-11 12:00:00
O2,R1,P2,500001,Accepted,2024-01-11 12:05:00
O2,R1,P2,500001,Dropped,2024-01-11 12:10:00
O2,R1,,500001,PendingAssignment,2024-01-11 12:10:30
O2,R1,P1,500001,Accepted,2024-01-11 12:15:00
O2,R1,P1,500001,PickedUp,2024-01-11 12:25:00
O2,R1,P1,500001,Delivered,2024-01-11 12:50:00
O3,R1,,500002,PendingAssignment,2024-01-31 23:50:00
O3,R1,P2,500002,Accepted,2024-02-01 00:01:00
O3,R1,P2,500002,HeadingforPickup,2024-02-01 00:02:00
O3,R1,P2,500002,ArrivedatPickup,2024-02-01 00:08:00
O3,R1,P2,500002,DelayedatPickup,2024-02-01 00:10:00
O3,R1,P2,500002,PickedUp,2024-02-01 00:20:00
O3,R1,P2,500002,DeliveryFailed,2024-02-01 00:40:00
O3,R1,P2,500002,DeliveryFailed,2024-02-01 00:45:00
O3,R1,P2,500002,ReturningtoStore,2024-02-01 00:46:00
O3,R1,P2,500002,Returned,2024-02-01 01:00:00
O4,R2,P3,500002,Accepted,2023-12-31 23:55:00
O4,R2,P3,500002,Cancelled,2024-01-01 00:05:00
O4,R2,P3,500002,Cancelled,2024-01-01 00:06:00
O5,R3,,500002,PendingAssignment,2024-02-05 09:00:00
O5,R3,,500002,Cancelled,2024-02-05 09:04:00
O6,R3,,500001,PendingAssignment,2024-02-06 09:01:30
O6,R3,P3,500001,Accepted,2024-02-06 09:00:00
O7,R4,,500001,PendingAssignment,2024-03-01 08:00:00
"""


def golden_rows():
    out = []
    for line in GOLDEN.splitlines():
        o, r, p, pin, s, t = line.split(",")
        out.append((o, r, p, pin, s, dt.datetime.fromisoformat(t)))
    return out


@pytest.fixture(scope="module")
def ev(spark):
    return conform_events(spark.createDataFrame(golden_rows(), EVENT_SCHEMA))


def _d(v):
    return None if v is None else Decimal(v)


# (PIN, partner, month, year, orders, status counts, accept, pickup, doorstep, deliver)
EXPECTED_DELIVERY = [
    ("500001", "", 1, 2024, 2, {"PendingAssignment": 3}, "4.00", "16.33", "18.00", "44.00"),
    ("500001", "P1", 1, 2024, 2, {"Accepted": 2, "HeadingforPickup": 1, "ArrivedatPickup": 1, "PickedUp": 2,
                                   "OutforDelivery": 1, "ArrivedatDoorStep": 1, "Delivered": 2},
     "2.90", "12.30", "18.00", "37.40"),
    ("500001", "P2", 1, 2024, 1, {"Accepted": 1, "Dropped": 1}, "5.00", "20.00", None, "50.00"),
    ("500001", "", 2, 2024, 1, {"PendingAssignment": 1}, "-1.00", None, None, None),
    ("500001", "P3", 2, 2024, 1, {"Accepted": 1}, "-1.00", None, None, None),
    ("500001", "", 3, 2024, 1, {"PendingAssignment": 1}, None, None, None, None),
    ("500002", "P3", 12, 2023, 1, {"Accepted": 1}, None, None, None, None),
    ("500002", "", 1, 2024, 1, {"PendingAssignment": 1}, "11.00", "19.00", None, None),
    ("500002", "P3", 1, 2024, 1, {"Cancelled": 2}, None, None, None, None),
    ("500002", "", 2, 2024, 1, {"PendingAssignment": 1, "Cancelled": 1}, None, None, None, None),
    ("500002", "P2", 2, 2024, 1, {"Accepted": 1, "HeadingforPickup": 1, "ArrivedatPickup": 1, "PickedUp": 1,
                                   "DelayedatPickup": 1, "DeliveryFailed": 2, "ReturningtoStore": 1, "Returned": 1},
     "11.00", "19.00", None, None),
]


def test_delivery_statistics_golden(ev):
    got = {tuple(r[:4]): r for r in delivery_statistics(ev).collect()}
    assert len(got) == len(EXPECTED_DELIVERY)
    for pin, partner, m, y, orders, counts, *metrics in EXPECTED_DELIVERY:
        r = got[(pin, partner, m, y)]
        assert r["TotalOrders"] == orders
        for s in STATUSES:
            assert r[f"Total{s}"] == counts.get(s, 0), (pin, partner, m, y, s)
        assert [r["TimetoAccept"], r["TimetoPickup"], r["TimetoArriveatDoorStep"], r["TimetoDeliver"]] == [
            _d(v) for v in metrics
        ], (pin, partner, m, y)


EXPECTED_REQUESTOR = [
    ("R1", 1, 2024, 3, 0, 1, "0.00", "33.33", "0.00", "500001", "P1"),
    ("R2", 12, 2023, 1, 0, 0, "0.00", "0.00", "0.00", "500002", "P3"),
    ("R2", 1, 2024, 1, 1, 0, "100.00", "0.00", "0.00", "500002", "P3"),
    ("R3", 2, 2024, 2, 1, 0, "50.00", "0.00", "0.00", "500001", "P3"),
    ("R4", 3, 2024, 1, 0, 0, "0.00", "0.00", "0.00", "500001", None),
]


def test_final_partner_golden(ev):
    got = {r["OrderID"]: r["FinalPartnerID"] for r in final_partner(ev).collect()}
    assert got == {"O1": "P1", "O2": "P1", "O3": "P2", "O4": "P3", "O5": "", "O6": "P3", "O7": ""}


def test_final_partner_statistics_golden(ev):
    rows = {tuple(r[:4]): r for r in final_partner_statistics(ev).collect()}
    r = rows[("500001", "P1", 1, 2024)]
    assert r["TotalOrders"] == 2
    assert [r["TimetoAccept"], r["TimetoPickup"], r["TimetoArriveatDoorStep"], r["TimetoDeliver"]] == [
        Decimal("8.50"), Decimal("9.50"), Decimal("18.00"), Decimal("41.00")
    ]
    assert ("500001", "P2", 1, 2024) not in rows


def test_order_month_earliest_golden(ev):
    got = {r["OrderID"]: (r["MonthofOrder"], r["YearofOrder"]) for r in order_month_earliest(ev).collect()}
    assert got["O3"] == (1, 2024)
    assert got["O4"] == (12, 2023)
