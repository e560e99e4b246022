"""Data-quality reports over the raw event log, run before the KPI refresh.

These read raw values (``raw_events``): statuses are not canonicalised, so case variants and
unknown values can be reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.functions.columns import at_status, is_status, known_status
from lastmile.functions.sql import EVENTS_CTE
from lastmile.plans.requestors import MOST_FREQUENT_PARTNER_SQL, MOST_USED_PIN_SQL, REQUESTOR_ORDER_COUNTS_SQL
from lastmile.schema import EVENT_COLUMNS, MAX_ID_LENGTH, MAX_PIN_LENGTH, STATUSES

# Every check of the quality report, in report order.
QUALITY_CHECKS = (
    "rows",
    "repeated_rows",
    "null_OrderID",
    "null_OrderRequestorID",
    "null_PartnerID",
    "null_PINCode",
    "null_Status",
    "null_Timestamp",
    "status_case_variant",
    "unknown_status",
    "pin_not_six_digits",
    "id_too_long",
    "empty_partner_not_pending",
    "accepted_before_pending",
    "orders_without_pending",
)


def duplicate_events(raw: DataFrame) -> DataFrame:
    """Six-column tuples occurring more than once (NULL equal to NULL), with their copies.

    Hardly any event repeats, so counting before the shuffle would only hold each file's rows in
    memory. Rows are dealt out first, and each task counts its small share.
    """
    return (
        raw.repartition(*EVENT_COLUMNS)
        .groupBy(*EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("Copies"))
        .where(F.col("Copies") >= 2)
    )


def status_value_map(raw: DataFrame) -> DataFrame:
    """Every raw Status value with its canonical status (or NULL) and its row count."""
    counts = raw.groupBy(F.col("Status").alias("RawStatus")).agg(F.count(F.lit(1)).alias("Rows"))
    return counts.select("RawStatus", known_status("RawStatus").alias("CanonicalStatus"), "Rows")


def length_violations(raw: DataFrame) -> DataFrame:
    """Values longer than the KPI tables allow, per column and value, with their rows."""
    limits = {"PINCode": MAX_PIN_LENGTH, "PartnerID": MAX_ID_LENGTH, "OrderRequestorID": MAX_ID_LENGTH}
    # One pass: each row yields the over-long values of its three columns.
    entries = F.array(
        *[
            F.when(
                F.char_length(c) > n,
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")),
            )
            for c, n in limits.items()
        ]
    )
    long_values = raw.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
    return (
        long_values.groupBy("e.column_name", "e.value")
        .agg(F.count(F.lit(1)).alias("Rows"))
        .select("column_name", "value", F.char_length("value").cast("int").alias("length"), "Rows")
    )


def declared_length_violations(kpis: dict[str, tuple[DataFrame, dict[str, int]]]) -> DataFrame:
    """Text values of KPI tables that are longer than their columns are declared.

    ``kpis`` maps each table's name to its groups, rejected ones included, and its columns' lengths.
    One row per table, column and value, with its length and the number of KPI rows that hold it.
    """
    found = None
    for table, (rows, lengths) in kpis.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in lengths])
        limit = F.create_map(*[F.lit(x) for c, n in lengths.items() for x in (c, n)])
        cells = rows.select(F.lit(table).alias("table_name"), F.inline(cells))
        cells = cells.where(F.char_length("value") > limit[F.col("column_name")])
        found = cells if found is None else found.unionByName(cells)
    counts = found.groupBy("table_name", "column_name", "value").agg(F.count("*").alias("KpiRows"))
    return counts.select("table_name", "column_name", "value", F.char_length("value").cast("int").alias("length"), "KpiRows")


def canon_of(c: str) -> F.Column:
    """A merchant ID without surrounding Unicode white space (U+00A0 included), lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def requestor_id_variants(raw: DataFrame) -> DataFrame:
    """Raw merchant IDs that share a trimmed, lower-cased form with another raw ID."""
    per_value = (
        raw.where(F.col("OrderRequestorID").isNotNull())
        .groupBy(F.col("OrderRequestorID").alias("RawID"))
        .agg(F.count(F.lit(1)).alias("Rows"))
        .select(canon_of("RawID").alias("CanonicalID"), "RawID", "Rows")
    )
    shared = (
        per_value.groupBy("CanonicalID")
        .agg(F.count(F.lit(1)).alias("_variants"))
        .where(F.col("_variants") > 1)
        .select("CanonicalID")
    )
    return per_value.join(shared, "CanonicalID", "left_semi").select("CanonicalID", "RawID", "Rows")


def event_log_quality_report(raw: DataFrame) -> DataFrame:
    """One count per data-quality check of the raw log (15 rows, zero allowed).

    Row-level checks are one aggregation pass; the duplicate and order-level checks are two
    more aggregations, each with partial aggregation before its shuffle.
    """
    canon = known_status("Status")
    pin_ok = F.col("PINCode").rlike(r"^[0-9]{6}\z")
    row_checks = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in EVENT_COLUMNS],
        F.count_if(canon.isNotNull() & (canon != F.col("Status"))).alias("status_case_variant"),
        F.count_if(F.col("Status").isNotNull() & canon.isNull()).alias("unknown_status"),
        F.count_if(F.col("PINCode").isNotNull() & ~pin_ok).alias("pin_not_six_digits"),
        F.count_if(
            (F.char_length("PartnerID") > MAX_ID_LENGTH)
            | (F.char_length("OrderRequestorID") > MAX_ID_LENGTH)
        ).alias("id_too_long"),
        F.count_if(
            (F.col("PartnerID") == "")
            & ~F.coalesce(canon.isin("PendingAssignment", "Cancelled"), F.lit(False))
        ).alias("empty_partner_not_pending"),
    )
    # Each copy beyond the first of a six-column tuple is a repeated row.
    repeated = (
        raw.groupBy(*EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.sum(F.col("_n") - 1).alias("repeated_rows"))
    )
    st = raw.select("OrderID", "Timestamp", canon.alias("Status"))
    orders = (
        st.where(F.col("OrderID").isNotNull())
        .groupBy("OrderID")
        .agg(
            F.min(at_status("PendingAssignment")).alias("_p"),
            F.min(at_status("Accepted")).alias("_a"),
            F.max(is_status("PendingAssignment")).alias("_hasp"),
        )
        .agg(
            F.count_if(F.col("_a") < F.col("_p")).alias("accepted_before_pending"),
            F.count_if(~F.coalesce(F.col("_hasp"), F.lit(False))).alias("orders_without_pending"),
        )
    )
    parts = [_stack(p) for p in (row_checks, repeated, orders)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("check", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def _stack(one_row: DataFrame) -> DataFrame:
    """Turns a one-row frame of counts into (check, count) rows."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("count")) for c in one_row.columns]
    )
    return one_row.select(F.explode(pairs).alias("r")).select("r.check", "r.count")


# DuckDB reference SQL over a ``delivery_events`` view (raw values), used by the tests.

_NAMES = ", ".join(f"'{s.lower()}'" for s in STATUSES)

DUPLICATE_EVENTS_SQL = """SELECT OrderID, OrderRequestorID, PartnerID, PINCode, Status, "Timestamp",
  CAST(count(*) AS BIGINT) AS Copies
FROM delivery_events GROUP BY ALL HAVING count(*) >= 2"""

STATUS_VALUE_MAP_SQL = f"""WITH {EVENTS_CTE},
  raw AS (SELECT Status AS RawStatus, count(*) AS n FROM delivery_events GROUP BY ALL)
SELECT RawStatus,
  CASE WHEN lower(RawStatus) IN ({_NAMES}) THEN
    (SELECT DISTINCT e.Status FROM ev e WHERE lower(e.Status) = lower(raw.RawStatus) AND lower(e.Status) IN ({_NAMES}))
  END AS CanonicalStatus,
  CAST(n AS BIGINT) AS Rows
FROM raw"""

LENGTH_VIOLATIONS_SQL = """SELECT column_name, value, CAST(length(value) AS INT) AS length, CAST(count(*) AS BIGINT) AS Rows
FROM (
  SELECT 'PINCode' AS column_name, PINCode AS value FROM delivery_events WHERE length(PINCode) > 10
  UNION ALL SELECT 'PartnerID', PartnerID FROM delivery_events WHERE length(PartnerID) > 50
  UNION ALL SELECT 'OrderRequestorID', OrderRequestorID FROM delivery_events WHERE length(OrderRequestorID) > 50)
GROUP BY ALL"""

EVENT_LOG_QUALITY_REPORT_SQL = f"""WITH r AS (SELECT *, lower(Status) AS ls FROM delivery_events),
  orders AS (
    SELECT OrderID, min("Timestamp") FILTER (WHERE ls = 'pendingassignment') AS p,
      min("Timestamp") FILTER (WHERE ls = 'accepted') AS a,
      count(*) FILTER (WHERE ls = 'pendingassignment') AS np
    FROM r WHERE OrderID IS NOT NULL GROUP BY OrderID),
  c AS (
    SELECT count(*) AS "rows",
      count(*) - (SELECT count(*) FROM (SELECT DISTINCT OrderID, OrderRequestorID, PartnerID, PINCode, Status, "Timestamp" FROM delivery_events)) AS repeated_rows,
      count(*) FILTER (WHERE OrderID IS NULL) AS null_OrderID,
      count(*) FILTER (WHERE OrderRequestorID IS NULL) AS null_OrderRequestorID,
      count(*) FILTER (WHERE PartnerID IS NULL) AS null_PartnerID,
      count(*) FILTER (WHERE PINCode IS NULL) AS null_PINCode,
      count(*) FILTER (WHERE Status IS NULL) AS null_Status,
      count(*) FILTER (WHERE "Timestamp" IS NULL) AS null_Timestamp,
      count(*) FILTER (WHERE ls IN ({_NAMES}) AND Status NOT IN ({", ".join(f"'{s}'" for s in STATUSES)})) AS status_case_variant,
      count(*) FILTER (WHERE Status IS NOT NULL AND ls NOT IN ({_NAMES})) AS unknown_status,
      count(*) FILTER (WHERE PINCode IS NOT NULL AND NOT regexp_full_match(PINCode, '[0-9]{{6}}')) AS pin_not_six_digits,
      count(*) FILTER (WHERE length(PartnerID) > 50 OR length(OrderRequestorID) > 50) AS id_too_long,
      count(*) FILTER (WHERE PartnerID = '' AND NOT coalesce(ls IN ('pendingassignment', 'cancelled'), false)) AS empty_partner_not_pending,
      (SELECT count(*) FROM orders WHERE a < p) AS accepted_before_pending,
      (SELECT count(*) FROM orders WHERE np = 0) AS orders_without_pending
    FROM r)
SELECT "check", CAST("count" AS BIGINT) AS "count" FROM (UNPIVOT c ON COLUMNS(*) INTO NAME "check" VALUE "count")"""

REQUESTOR_ID_VARIANTS_SQL = r"""WITH v AS (
    SELECT OrderRequestorID AS RawID,
      lower(regexp_replace(OrderRequestorID, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g')) AS CanonicalID,
      count(*) AS n
    FROM delivery_events WHERE OrderRequestorID IS NOT NULL GROUP BY ALL)
SELECT CanonicalID, RawID, CAST(n AS BIGINT) AS Rows FROM v
WHERE CanonicalID IN (SELECT CanonicalID FROM v GROUP BY CanonicalID HAVING count(*) > 1)"""

_LENGTHS = "(VALUES ('deliverystatistics', 'PINCode', 10), ('deliverystatistics', 'PartnerID', 50), ('requestorstatistics', 'OrderRequestorID', 50), ('requestorstatistics', 'MostUsedPIN', 10), ('requestorstatistics', 'MostFrequentPartnerID', 50))"

DECLARED_LENGTH_VIOLATIONS_SQL = f"""WITH partner AS (
    SELECT DISTINCT PINCode, PartnerID, month("Timestamp") AS m, year("Timestamp") AS y FROM delivery_events
    WHERE PINCode IS NOT NULL AND PartnerID IS NOT NULL AND "Timestamp" IS NOT NULL),
  merchant AS (
    SELECT c.OrderRequestorID, MostUsedPIN, MostFrequentPartnerID FROM ({REQUESTOR_ORDER_COUNTS_SQL}) c
    LEFT JOIN ({MOST_USED_PIN_SQL}) p ON p.OrderRequestorID = c.OrderRequestorID AND p.EventMonth = MonthofOrder AND p.EventYear = YearofOrder
    LEFT JOIN ({MOST_FREQUENT_PARTNER_SQL}) f ON f.OrderRequestorID = c.OrderRequestorID AND f.EventMonth = MonthofOrder AND f.EventYear = YearofOrder
    WHERE c.OrderRequestorID IS NOT NULL AND MonthofOrder IS NOT NULL),
  cells AS (
    SELECT 'deliverystatistics' AS t, 'PINCode' AS c, PINCode AS v FROM partner
    UNION ALL SELECT 'deliverystatistics', 'PartnerID', PartnerID FROM partner
    UNION ALL SELECT 'requestorstatistics', 'OrderRequestorID', OrderRequestorID FROM merchant
    UNION ALL SELECT 'requestorstatistics', 'MostUsedPIN', MostUsedPIN FROM merchant
    UNION ALL SELECT 'requestorstatistics', 'MostFrequentPartnerID', MostFrequentPartnerID FROM merchant)
SELECT t AS table_name, c AS column_name, v AS value, CAST(length(v) AS INT) AS length, CAST(count(*) AS BIGINT) AS KpiRows
FROM cells JOIN {_LENGTHS} l(lt, lc, n) ON lt = t AND lc = c AND length(v) > n GROUP BY ALL"""
