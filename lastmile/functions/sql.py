"""Building blocks of the DuckDB reference SQL that the tests compare each job against.

The reference SQL is written independently of the Spark plans (milestones as joins, not
windows) and in exact integer arithmetic for every rounded value.
"""

from __future__ import annotations

from lastmile.schema import STATUSES

_CASES = "\n".join(f"        WHEN '{s.lower()}' THEN '{s}'" for s in STATUSES)

# The event log with statuses in their canonical spelling (case-insensitive match only).
EVENTS_CTE = f"""ev AS (
    SELECT OrderID, OrderRequestorID, PartnerID, PINCode,
      CASE lower(Status)
{_CASES}
        ELSE Status END AS Status,
      "Timestamp"
    FROM delivery_events)"""

# First time of each milestone per order, as five filtered minimums.
MILESTONES_CTE = """ms AS (
    SELECT OrderID,
      min("Timestamp") FILTER (WHERE Status = 'PendingAssignment') AS PendingAt,
      min("Timestamp") FILTER (WHERE Status = 'Accepted') AS AcceptedAt,
      min("Timestamp") FILTER (WHERE Status = 'PickedUp') AS PickedUpAt,
      min("Timestamp") FILTER (WHERE Status = 'ArrivedatDoorStep') AS DoorStepAt,
      min("Timestamp") FILTER (WHERE Status = 'Delivered') AS DeliveredAt
    FROM ev WHERE OrderID IS NOT NULL GROUP BY OrderID)"""

# Each event with the time that dates its order: the first pending time of the merchant's order,
# or the event's own time where the order never was pending.
DATED_CTE = """pending AS (
    SELECT OrderRequestorID AS merchant, OrderID AS number, min("Timestamp") AS pending_at
    FROM ev WHERE Status = 'PendingAssignment' GROUP BY ALL),
  dated AS (
    SELECT ev.*, CASE WHEN pending_at IS NULL THEN "Timestamp" ELSE pending_at END AS month_at
    FROM ev LEFT JOIN pending
      ON OrderRequestorID IS NOT DISTINCT FROM merchant AND OrderID IS NOT DISTINCT FROM number)"""


def minutes(a: str, b: str) -> str:
    """Whole minutes from a to b, truncated toward zero."""
    return f"date_sub('minute', {a}, {b})"


def mean_4_then_2(s: str, n: str, precision: int = 10) -> str:
    """Sum s over count n, rounded half away from zero to 4 and then 2 decimals."""
    return (
        f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * (((abs({s}) * 20000 + {n}) // (2 * {n}) + 50) // 100)"
        f" / 100.0 AS DECIMAL({precision},2)) END"
    )


def mean_2(s: str, n: str, precision: int = 12) -> str:
    """Sum s over count n, rounded once half away from zero to 2 decimals."""
    return (
        f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((abs({s}) * 200 + {n}) // (2 * {n}))"
        f" / 100.0 AS DECIMAL({precision},2)) END"
    )


def pct(c: str, n: str, precision: int = 5) -> str:
    """100 * c / n for non-negative c, rounded half away from zero to 2 decimals."""
    return f"CASE WHEN {n} > 0 THEN CAST((({c}) * 20000 + {n}) // (2 * {n}) / 100.0 AS DECIMAL({precision},2)) END"


def status_counts(cast: str = "BIGINT") -> str:
    """The 14 Total<Status> columns as filtered counts."""
    return ",\n      ".join(
        f"CAST(count(*) FILTER (WHERE Status = '{s}') AS {cast}) AS Total{s}" for s in STATUSES
    )
