"""Nightly refresh of both KPI tables from one read of the event log.

Both tables derive from one pre-aggregate per (OrderID, OrderRequestorID, PINCode, PartnerID,
event month): its events, 14 status counts and earliest milestone times. That frame, a few
rows per order, is checkpointed to the cluster's shared folder, so the log is scanned once
and a lost executor never forces a rescan. Each table's KPI groups are checkpointed in turn,
and the key check, the table and its rejects all read them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile import session
from lastmile.functions.columns import count_status, month_of, year_of
from lastmile.operators.orders import milestone_aggs
from lastmile.plans import partners, requestors
from lastmile.schema import (
    DELIVERY_LENGTHS,
    MILESTONES,
    PARTNER_KEY,
    REQUESTOR_KEY,
    REQUESTOR_LENGTHS,
    STATUSES,
    status_column,
)
from lastmile.sources.tables import full_refresh

log = logging.getLogger(__name__)

DELIVERY_TABLE = "deliverystatistics"
REQUESTOR_TABLE = "requestorstatistics"


def shared_slices(ev: DataFrame) -> DataFrame:
    """Per (OrderID, OrderRequestorID, PINCode, PartnerID, event month): counts and milestones."""
    return ev.groupBy(
        "OrderID",
        "OrderRequestorID",
        "PINCode",
        "PartnerID",
        month_of().alias("MonthofOrder"),
        year_of().alias("YearofOrder"),
    ).agg(
        F.count(F.lit(1)).alias("Events"),
        *[count_status(s).alias(status_column(s)) for s in STATUSES],
        *milestone_aggs(),
    )


def order_slices_from(shared: DataFrame) -> DataFrame:
    """The partner plan's slices (merchant summed away)."""
    return shared.groupBy("OrderID", "PINCode", "PartnerID", "MonthofOrder", "YearofOrder").agg(
        F.sum("Events").alias("Events"),
        *[F.sum(status_column(s)).alias(status_column(s)) for s in STATUSES],
        *[F.min(m).alias(m) for m in MILESTONES.values()],
    )


def requestor_slices_from(shared: DataFrame) -> DataFrame:
    """The merchant plan's slices: same grain, outcome flags and first pending time."""
    return shared.select(
        "OrderRequestorID",
        "OrderID",
        F.col("MonthofOrder").alias("EventMonth"),
        F.col("YearofOrder").alias("EventYear"),
        "PINCode",
        "PartnerID",
        "Events",
        (F.col(status_column("Cancelled")) > 0).alias("_can"),
        (F.col(status_column("DeliveryFailed")) > 0).alias("_fail"),
        F.col("PendingAt").alias("_p"),
    )


def _replace(table: DataFrame, rejects: DataFrame, root: str, keys, lengths: dict) -> int:
    """Commits a table and its rejected groups (``<table>_rejects``); returns the table's rows."""
    refused = full_refresh(rejects, f"{root}_rejects", None)
    rows = full_refresh(table, root, keys, lengths)
    log.info("%s: %d rows written, %d groups rejected", root, rows, refused)
    return rows


def _replace_delivery(kpis: DataFrame, warehouse: str) -> int:
    reason = partners.partner_key_problem().alias("reason")
    rejects = kpis.select(*PARTNER_KEY, reason, F.col("TotalEvents").alias("Events")).where("reason is not null")
    return _replace(partners.to_delivery_table(kpis), rejects, f"{warehouse}/{DELIVERY_TABLE}", PARTNER_KEY, DELIVERY_LENGTHS)


def _replace_requestor(kpis: DataFrame, warehouse: str) -> int:
    reason = requestors.requestor_key_problem().alias("reason")
    rejects = kpis.select(*REQUESTOR_KEY, reason, "Events", F.col("TotalOrdersPlaced").alias("Orders"))
    return _replace(
        requestors.to_requestor_table(kpis),
        rejects.where("reason is not null"),
        f"{warehouse}/{REQUESTOR_TABLE}",
        REQUESTOR_KEY,
        REQUESTOR_LENGTHS,
    )


def refresh_delivery_statistics(ev: DataFrame, warehouse: str) -> int:
    """Replaces the stored partner table and its rejects, and nothing else; returns its rows."""
    session.ensure_checkpoint_dir(ev.sparkSession)
    return _replace_delivery(partners.partner_kpis(ev).checkpoint(eager=True), warehouse)


def refresh_requestor_statistics(ev: DataFrame, warehouse: str) -> int:
    """Replaces the stored merchant table and its rejects, and nothing else; returns its rows."""
    session.ensure_checkpoint_dir(ev.sparkSession)
    return _replace_requestor(requestors.requestor_kpis(ev).checkpoint(eager=True), warehouse)


def row_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """(table_name, row_count) of refreshed tables."""
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def refresh_statistics_tables(ev: DataFrame, warehouse: str) -> DataFrame:
    """Rebuilds both KPI tables under ``warehouse`` and returns (table_name, row_count).

    Rejected groups of each table are committed next to it (``<table>_rejects``). A rerun on
    unchanged input commits the same rows again, so a stopped run is finished by rerunning.
    """
    spark = ev.sparkSession
    session.ensure_checkpoint_dir(spark)
    shared = shared_slices(ev).checkpoint(eager=True)
    # Each KPI frame feeds a key check, its table and its rejects: checkpointed once (far
    # smaller than the slices), so none of the three recomputes the window and aggregates.
    delivery = partners.partner_kpis_from_slices(order_slices_from(shared)).checkpoint(eager=True)
    requestor = requestors.requestor_kpis_from_slices(requestor_slices_from(shared)).checkpoint(eager=True)
    return row_counts(
        spark,
        {DELIVERY_TABLE: _replace_delivery(delivery, warehouse), REQUESTOR_TABLE: _replace_requestor(requestor, warehouse)},
    )
