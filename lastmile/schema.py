"""Names, schemas and limits of the delivery event log and the two KPI tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 order statuses, in the column order of the partner KPI table.
STATUSES = (
    "PendingAssignment",
    "Accepted",
    "HeadingforPickup",
    "ArrivedatPickup",
    "PickedUp",
    "OutforDelivery",
    "ArrivedatDoorStep",
    "Delivered",
    "Dropped",
    "DelayedatPickup",
    "DeliveryFailed",
    "ReturningtoStore",
    "Returned",
    "Cancelled",
)

# Milestone statuses and the column names used for their first timestamps.
MILESTONES = {
    "PendingAssignment": "PendingAt",
    "Accepted": "AcceptedAt",
    "PickedUp": "PickedUpAt",
    "ArrivedatDoorStep": "DoorStepAt",
    "Delivered": "DeliveredAt",
}

# Statuses after which an order needs no further work.
TERMINAL_STATUSES = ("Delivered", "Returned", "Cancelled")

# The six columns of the event log.
EVENT_COLUMNS = ("OrderID", "OrderRequestorID", "PartnerID", "PINCode", "Status", "Timestamp")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("OrderID", T.StringType(), True),
        T.StructField("OrderRequestorID", T.StringType(), True),
        T.StructField("PartnerID", T.StringType(), True),
        T.StructField("PINCode", T.StringType(), True),
        T.StructField("Status", T.StringType(), True),
        T.StructField("Timestamp", T.TimestampNTZType(), True),
    ]
)

LATE_EVENT_SCHEMA = T.StructType(
    list(EVENT_SCHEMA.fields)
    + [
        T.StructField("ReceivedAt", T.TimestampNTZType(), True),
        T.StructField("BatchID", T.LongType(), True),
    ]
)

EVENT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("FileName", T.StringType(), True),
        T.StructField("LineNo", T.LongType(), True),
        T.StructField("Line", T.StringType(), True),
    ]
)

# Longest values the KPI tables can store (VARCHAR lengths of the targets).
MAX_PIN_LENGTH = 10
MAX_ID_LENGTH = 50

PARTNER_KEY = ("PINCode", "PartnerID", "MonthofOrder", "YearofOrder")
REQUESTOR_KEY = ("OrderRequestorID", "MonthofOrder", "YearofOrder")

TIME_METRICS = ("TimetoAccept", "TimetoPickup", "TimetoArriveatDoorStep", "TimetoDeliver")

# Milestone pairs whose whole-minute gap each time metric averages.
TIME_METRIC_SPANS = {
    "TimetoAccept": ("PendingAt", "AcceptedAt"),
    "TimetoPickup": ("AcceptedAt", "PickedUpAt"),
    "TimetoArriveatDoorStep": ("PickedUpAt", "DoorStepAt"),
    "TimetoDeliver": ("PendingAt", "DeliveredAt"),
}


def status_column(status: str) -> str:
    return f"Total{status}"


DELIVERY_STATISTICS_SCHEMA = T.StructType(
    [
        T.StructField("PINCode", T.StringType(), True),
        T.StructField("PartnerID", T.StringType(), True),
        T.StructField("MonthofOrder", T.IntegerType(), True),
        T.StructField("YearofOrder", T.IntegerType(), True),
        T.StructField("TotalOrders", T.IntegerType(), True),
    ]
    + [T.StructField(status_column(s), T.IntegerType(), True) for s in STATUSES]
    + [T.StructField(m, T.DecimalType(10, 2), True) for m in TIME_METRICS]
)

REQUESTOR_STATISTICS_SCHEMA = T.StructType(
    [
        T.StructField("OrderRequestorID", T.StringType(), True),
        T.StructField("MonthofOrder", T.IntegerType(), True),
        T.StructField("YearofOrder", T.IntegerType(), True),
        T.StructField("TotalOrdersPlaced", T.IntegerType(), True),
        T.StructField("TotalCancelled", T.IntegerType(), True),
        T.StructField("TotalDeliveryFailed", T.IntegerType(), True),
        T.StructField("CancellationRate", T.DecimalType(5, 2), True),
        T.StructField("FailureRate", T.DecimalType(5, 2), True),
        T.StructField("AvgTimeToDeliver", T.DecimalType(10, 2), True),
        T.StructField("MostUsedPIN", T.StringType(), True),
        T.StructField("MostFrequentPartnerID", T.StringType(), True),
    ]
)

# Defaults the merchant table gives columns that its refresh does not set.
REQUESTOR_DEFAULTS = {
    "TotalOrdersPlaced": 0,
    "TotalCancelled": 0,
    "TotalDeliveryFailed": 0,
    "CancellationRate": 0,
    "FailureRate": 0,
    "AvgTimeToDeliver": 0,
}

# Longest string each KPI table column may hold.
DELIVERY_LENGTHS = {"PINCode": MAX_PIN_LENGTH, "PartnerID": MAX_ID_LENGTH}
REQUESTOR_LENGTHS = {
    "OrderRequestorID": MAX_ID_LENGTH,
    "MostUsedPIN": MAX_PIN_LENGTH,
    "MostFrequentPartnerID": MAX_ID_LENGTH,
}
