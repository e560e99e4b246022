"""One clean event log from all sources, with a ledger of every row that went into it or did not."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions.columns import known_status
from lastmile.functions.sql import EVENTS_CTE
from lastmile.schema import EVENT_COLUMNS
from lastmile.sources.parts import Commit, PartedTables, part_of

WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
"""What counts as white space at both ends of a text, no-break and other Unicode spaces included."""


def clean_columns() -> dict[str, Column]:
    """Each log column in the one spelling that equal events share."""
    text = {c: F.btrim(c, F.lit(WHITE_SPACE)) for c in EVENT_COLUMNS if c != "Timestamp"}
    text |= {c: F.upper(text[c]) for c in ("OrderID", "OrderRequestorID", "PartnerID")}
    clean = {c: F.nullif(v, F.lit("")) for c, v in text.items()}
    clean["PartnerID"] = F.coalesce(clean["PartnerID"], F.lit(""))
    clean["Status"] = F.coalesce(known_status(text["Status"]), clean["Status"])
    clean["Timestamp"] = F.date_trunc("second", "Timestamp").cast("timestamp_ntz")
    return clean


def cleaned_events(sources: dict[str, DataFrame]) -> DataFrame:
    """All rows of the ``sources`` (by name) in clean spelling, with their source and ``Reason``:
    why a row can't be used ('no_order', 'no_time', 'unknown_status'), else NULL."""
    named = [df.select(*EVENT_COLUMNS, F.lit(name).alias("Source")) for name, df in sources.items()]
    rows = reduce(DataFrame.unionByName, named).withColumns(clean_columns())
    reason = (
        F.when(F.col("OrderID").isNull(), "no_order")
        .when(F.col("Timestamp").isNull(), "no_time")
        .when(known_status("Status").isNull(), "unknown_status")
    )
    return rows.withColumn("Reason", reason)


def clean_event_log(sources: dict[str, DataFrame], tables: PartedTables) -> DataFrame:
    """Stores and returns each distinct event of all ``sources`` once, with its number of ``Copies``.

    Rows that can't be used are stored as ``set_aside``, with source and reason. Both tables are
    replaced in one commit: ``Copies`` and the rows set aside add up to all source rows at any
    time, and running again adds nothing twice.
    """
    rows = cleaned_events(sources)
    # Copies meet in the tasks that read them before they are shuffled.
    events = rows.where("Reason IS NULL").groupBy(*EVENT_COLUMNS).agg(F.count("*").alias("Copies"))
    commit = Commit(tables)
    commit.replace("events", events, part_of(F.date_trunc("month", "Timestamp").cast("date")))
    commit.replace("set_aside", rows.where("Reason IS NOT NULL"), part_of("Source"))
    commit.save()
    return commit.read("events")


# DuckDB reference SQL over ``delivery_events`` and ``late_events``, used by the tests; events of
# export files are tested by themselves.

_SPACE = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]+"

CLEAN_EVENTS_SQL = f"""WITH every AS (
    SELECT {", ".join(EVENT_COLUMNS)} FROM delivery_events UNION ALL SELECT {", ".join(EVENT_COLUMNS)} FROM late_events),
  trimmed AS (
    SELECT {", ".join(f"nullif(regexp_replace({c}, '^{_SPACE}|{_SPACE}$', '', 'g'), '') AS {c}" for c in EVENT_COLUMNS if c != "Timestamp")},
      date_trunc('second', "Timestamp") AS "Timestamp" FROM every),
  {EVENTS_CTE.replace("delivery_events", "trimmed")}
SELECT upper(OrderID) AS OrderID, upper(OrderRequestorID) AS OrderRequestorID, coalesce(upper(PartnerID), '') AS PartnerID,
  PINCode, Status, "Timestamp", CAST(count(*) AS BIGINT) AS Copies
FROM ev WHERE OrderID IS NOT NULL AND "Timestamp" IS NOT NULL AND lower(Status) IN (
  'pendingassignment', 'accepted', 'headingforpickup', 'arrivedatpickup', 'pickedup', 'outfordelivery', 'arrivedatdoorstep',
  'delivered', 'dropped', 'delayedatpickup', 'deliveryfailed', 'returningtostore', 'returned', 'cancelled')
GROUP BY ALL"""
