"""Runnable jobs: each takes a Spark session and the folder holding the Parquet tables
(``delivery_events``, ``late_events``, ``event_lines``, ``partner_stats_prior``) and returns
the job's result as a DataFrame.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile import session
from lastmile.operators import orders as order_ops
from lastmile.operators import graph, sampling, sequences
from lastmile.plans import cleaning, dispatch, late, models, partners, quality, refresh, reports, requestors, spans, territory, trends, workload
from lastmile.schema import DELIVERY_LENGTHS, EVENT_COLUMNS, PARTNER_KEY, REQUESTOR_KEY, REQUESTOR_LENGTHS, TIME_METRICS
from lastmile.sources import exports, tables
from lastmile.sources.events import conform_events, raw_late_events, scan_events, scan_late_events, scan_raw_events
from lastmile.sources.parts import Commit, PartedTables, part_of, replaced, replaced_in
from lastmile.streaming import pipelines
from lastmile.streaming.state import KpiStore, apply_late_batches

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A glob naming the table's Parquet file, which a file stream source accepts."""
    return f"{data_dir.rstrip('/')}/{name}.{{parquet}}"


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log of ``data_dir``, conformed (canonical statuses)."""
    session.prepare(spark)
    session.size_shuffles(spark, table_path(data_dir, "delivery_events"))
    return scan_events(spark, table_path(data_dir, "delivery_events"))


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return scan_raw_events(spark, table_path(data_dir, "delivery_events"))


# Reading and the two KPI tables.


def scan_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir)


def delivery_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes the stored partner table and returns its rows."""
    refresh_delivery_statistics(spark, data_dir)
    return tables.read_current(spark, f"{warehouse(spark, data_dir)}/{refresh.DELIVERY_TABLE}")


def requestor_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes the stored merchant table and returns its rows."""
    refresh_requestor_statistics(spark, data_dir)
    return tables.read_current(spark, f"{warehouse(spark, data_dir)}/{refresh.REQUESTOR_TABLE}")


def refresh_delivery_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = refresh.refresh_delivery_statistics(events(spark, data_dir), warehouse(spark, data_dir))
    return refresh.row_counts(spark, {refresh.DELIVERY_TABLE: rows})


def refresh_requestor_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = refresh.refresh_requestor_statistics(events(spark, data_dir), warehouse(spark, data_dir))
    return refresh.row_counts(spark, {refresh.REQUESTOR_TABLE: rows})


def partner_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return partners.partner_status_counts(events(spark, data_dir))


def partner_time_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return partners.partner_time_metrics(events(spark, data_dir))


def delivery_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return partners.delivery_key_violations(events(spark, data_dir))


def delivery_statistics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return partners.delivery_statistics_rollup(events(spark, data_dir))


def final_partner_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return partners.final_partner_statistics(events(spark, data_dir))


def partner_rank_in_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    return partners.partner_rank_in_pin(partners.delivery_statistics(events(spark, data_dir)))


def requestor_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return requestors.requestor_order_counts(events(spark, data_dir))


def requestor_pin_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return requestors.requestor_pin_frequencies(events(spark, data_dir))


def most_used_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    return requestors.most_used_pin(events(spark, data_dir))


def most_frequent_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    return requestors.most_frequent_partner(events(spark, data_dir))


def requestor_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return requestors.requestor_key_violations(events(spark, data_dir))


def requestor_time_to_deliver(spark: SparkSession, data_dir: str) -> DataFrame:
    return requestors.requestor_time_to_deliver(events(spark, data_dir))


def requestor_partner_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return requestors.requestor_partner_affinity(events(spark, data_dir))


def top_partners_per_requestor(spark: SparkSession, data_dir: str) -> DataFrame:
    return requestors.top_partners_per_requestor(events(spark, data_dir))


def requestor_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.requestor_month_over_month(events(spark, data_dir))


def requestor_churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.requestor_churn_flags(events(spark, data_dir))


def requestor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.requestor_cohorts(events(spark, data_dir))


# Order-level views.


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.order_milestones(events(spark, data_dir))


def order_month_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.order_month_tags(events(spark, data_dir))


def order_month_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.order_month_earliest(events(spark, data_dir))


def final_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.final_partner(events(spark, data_dir))


def order_lifecycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.order_lifecycle_summary(events(spark, data_dir))


def orders_without_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orders_without_pending(events(spark, data_dir))


def cross_month_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cross_month_orders(events(spark, data_dir))


def negative_duration_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.negative_duration_orders(events(spark, data_dir))


def slow_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slow_deliveries(events(spark, data_dir), threshold_minutes=60)


def open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.open_orders(events(spark, data_dir))


def reassigned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reassigned_orders(events(spark, data_dir))


# Monthly, daily and hourly summaries.


def pin_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pin_month_summary(events(spark, data_dir))


def partner_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.partner_month_summary(events(spark, data_dir))


def delivery_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delivery_funnel(events(spark, data_dir))


def pin_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pin_failure_rates(events(spark, data_dir))


def hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_status_counts(events(spark, data_dir))


def daily_partner_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_partner_activity(events(spark, data_dir))


def time_to_accept_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.time_to_accept_histogram(events(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_demand_profile(events(spark, data_dir))


def rolling_7day_orders_per_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rolling_7day_orders_per_pin(events(spark, data_dir))


def sliding_order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sliding_order_intake(events(spark, data_dir))


# Data quality of the raw log.


def event_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the report of this run, warns of checks with findings and returns it."""
    report = _stored(spark, data_dir, "event_log_quality_report", quality.event_log_quality_report(raw(spark, data_dir)))
    for check, count in report.where("check <> 'rows' and count > 0").collect():
        log.warning("event log of %s: %s in %d cases", data_dir, check, count)
    return report


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_events(raw(spark, data_dir))


def status_value_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_value_map(raw(spark, data_dir))


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.length_violations(raw(spark, data_dir))


def declared_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = events(spark, data_dir)
    partner = ev.select("PINCode", "PartnerID", F.month("Timestamp").alias("m"), F.year("Timestamp").alias("y")).dropna().distinct()
    merchant = requestors.requestor_kpis(ev).dropna(subset=list(REQUESTOR_KEY))
    return quality.declared_length_violations(
        {refresh.DELIVERY_TABLE: (partner, DELIVERY_LENGTHS), refresh.REQUESTOR_TABLE: (merchant, REQUESTOR_LENGTHS)}
    )


def requestor_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.requestor_id_variants(raw(spark, data_dir))


# Hub export files.


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    from lastmile.schema import EVENT_LINE_SCHEMA

    df = spark.read.parquet(table_path(data_dir, "event_lines"))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in EVENT_LINE_SCHEMA.fields])


def load_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the events of all export files, and the lines that are none, and returns the events."""
    event_file_rejects(spark, data_dir)
    return _stored(spark, data_dir, "export_events", exports.load_event_files(event_lines(spark, data_dir)))


def event_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "export_rejects", exports.event_file_rejects(event_lines(spark, data_dir)))


def events_with_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log together with the stored events of the hub export files."""
    exported = load_event_files(spark, data_dir).select(*EVENT_COLUMNS)
    return events(spark, data_dir).unionByName(conform_events(exported))


def clean_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores and returns one clean log from the event log, the late feed and the export files."""
    sources = {
        "delivery_events": raw(spark, data_dir),
        "late_events": raw_late_events(spark.read.parquet(table_path(data_dir, "late_events"))),
        "event_lines": exports.load_event_files(event_lines(spark, data_dir)),
    }
    return cleaning.clean_event_log(sources, PartedTables(spark, f"{warehouse(spark, data_dir)}/clean_event_log"))


def delivery_statistics_with_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes the partner table that includes the export files and returns its rows."""
    root = f"{warehouse(spark, data_dir)}/with_exports"
    refresh.refresh_delivery_statistics(events_with_exports(spark, data_dir), root)
    return tables.read_current(spark, f"{root}/{refresh.DELIVERY_TABLE}")


def requestor_statistics_with_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes the merchant table that includes the export files and returns its rows."""
    root = f"{warehouse(spark, data_dir)}/with_exports"
    refresh.refresh_requestor_statistics(events_with_exports(spark, data_dir), root)
    return tables.read_current(spark, f"{root}/{refresh.REQUESTOR_TABLE}")


# Event sequences.


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.step_durations(events(spark, data_dir))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.status_transition_counts(sequences.step_durations(events(spark, data_dir)))


def partner_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.partner_shifts(events(spark, data_dir), idle_minutes=30)


def lifecycle_state_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.lifecycle_state_validation(events(spark, data_dir))


def partner_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.partner_peak_load(events(spark, data_dir))


def order_path_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.order_path_frequencies(events(spark, data_dir), late_events(spark, data_dir))


def hourly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.hourly_backlog(events(spark, data_dir))


# Graphs, samples and approximate statistics.


def partner_handoff_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.partner_handoff_components(events(spark, data_dir))


def order_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = events(spark, data_dir)
    return sampling.order_audit_sample(ev, order_ops.order_month_earliest(ev), k=200)


def approx_orders_per_pin_month(spark: SparkSession, data_dir: str) -> DataFrame:
    from lastmile.functions.columns import month_of, year_of

    ev = events(spark, data_dir).select(
        "PINCode", month_of().alias("MonthofOrder"), year_of().alias("YearofOrder"), "OrderID"
    )
    return sampling.approx_distinct_orders(ev, ["PINCode", "MonthofOrder", "YearofOrder"])


def delivery_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = events(spark, data_dir)
    return reports.delivery_time_values_quantiles(ev)


def pin_statistics_any_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores monthly summaries of the log and answers every span of months from them."""
    summaries = PartedTables(spark, f"{warehouse(spark, data_dir)}/pin_month_summaries")
    spans.store_summaries(events(spark, data_dir), summaries)
    return spans.pin_statistics(summaries)


# The late feed.


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return scan_late_events(spark, table_path(data_dir, "late_events"))


def arrival_delay_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return late.arrival_delay_by_batch(late_events(spark, data_dir))


def late_completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return late.late_completed_orders(events(spark, data_dir), late_events(spark, data_dir))


def late_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return late.late_event_impact(events(spark, data_dir), late_events(spark, data_dir))


# Stored tables: refresh, merge, incremental and streaming maintenance.


def _slug(data_dir: str) -> str:
    """A folder name of its own for every data folder."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()


def warehouse(spark: SparkSession, data_dir: str) -> str:
    """Where the stored tables built from ``data_dir`` live, below the shared folder."""
    return f"{session.shared_dir(spark)}/lastmile/warehouse/{_slug(data_dir)}"


def _stored(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Replaces the stored table ``name`` by ``df`` and returns it as read back."""
    root = f"{warehouse(spark, data_dir)}/{name}"
    tables.full_refresh(df, root, None)
    return tables.read_current(spark, root)


def _state_dir(spark: SparkSession, data_dir: str, job: str, log_is_fed: bool = False) -> str:
    """Where a job that resumes keeps its state: the same folder until its sources are rewritten.

    Feeds only gain files, so they are told by their oldest one; of the event log all files
    count, unless it is a feed too.
    """
    versions = [_version(spark, data_dir, t, fed) for t, fed in (("delivery_events", log_is_fed), ("late_events", True))]
    return f"{warehouse(spark, data_dir)}/{job}/{'-'.join(versions)}"


def _version(spark: SparkSession, data_dir: str, table: str, fed: bool = False) -> str:
    """Changes when the table's files do, or of a feed its oldest one."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, table))
    version = F.xxhash64("path", "length", "modificationTime")
    version = F.min_by(version, F.struct("modificationTime", "path")) if fed else F.bit_xor(version)
    return files.agg(F.hex(version)).first()[0]


def refresh_statistics_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.refresh_statistics_tables(events(spark, data_dir), warehouse(spark, data_dir))


def published_stats_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return partners.published_stats_reconciliation(
        partner_stats_prior(spark, data_dir), partners.delivery_statistics(events(spark, data_dir))
    )


def partner_stats_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    from lastmile.schema import DELIVERY_STATISTICS_SCHEMA

    prior = spark.read.parquet(table_path(data_dir, "partner_stats_prior"))
    return tables.conform_schema(prior, DELIVERY_STATISTICS_SCHEMA)


def _merge_into_published(spark: SparkSession, data_dir: str, table: str, **how) -> DataFrame:
    """Merges this run's partner KPIs into a stored copy of the published table and returns it.

    The copy starts as ``partner_stats_prior``. Only its parts that hold changed rows are
    written again, and a run that fails leaves the table as it was.
    """
    version = _version(spark, data_dir, "partner_stats_prior")
    commit = Commit(PartedTables(spark, f"{warehouse(spark, data_dir)}/{table}/{version}"))
    part = part_of("YearofOrder", "MonthofOrder", spread="PINCode")
    if commit.record is None:
        commit.append(table, partner_stats_prior(spark, data_dir), part)
    recomputed = partners.delivery_statistics(events(spark, data_dir))
    changed = commit.merge(table, recomputed, PARTNER_KEY, part, **how)
    commit.save()
    log.info("%s of %s: %d rows changed", table, data_dir, changed)
    return commit.read(table)


def upsert_partner_stats_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published partner table with this run's rows in place of those that have their keys."""
    return _merge_into_published(spark, data_dir, "partner_stats_kept", value=replaced)


def correct_published_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published partner table with its four mean times corrected by key, and nothing else."""
    return _merge_into_published(spark, data_dir, "partner_stats_corrected", value=replaced_in(*TIME_METRICS), insert=False)


def incremental_store(spark: SparkSession, data_dir: str) -> KpiStore:
    """Both KPI tables with every late batch applied, continuing after the last commit."""
    store = KpiStore(spark, _state_dir(spark, data_dir, "incremental_kpis"))
    if store.current() is None:
        store.apply(events(spark, data_dir), last_batch=None)
    return apply_late_batches(store, late_events(spark, data_dir))


def incremental_delivery_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_store(spark, data_dir).delivery_statistics()


def incremental_requestor_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_store(spark, data_dir).requestor_statistics()


def _streamed_store(spark: SparkSession, data_dir: str) -> KpiStore:
    session.prepare(spark)
    root = _state_dir(spark, data_dir, "streaming_kpis", log_is_fed=True)
    store = KpiStore(spark, f"{root}/store")
    log = pipelines.read_log_stream(spark, stream_path(data_dir, "delivery_events"))
    pipelines.stream_into_store(log, store, "event_log", f"{root}/checkpoints/event_log")
    late = pipelines.read_late_stream(spark, stream_path(data_dir, "late_events"))
    pipelines.stream_into_store(late, store, "late_feed", f"{root}/checkpoints/late_feed")
    return store


def streaming_delivery_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_store(spark, data_dir).delivery_statistics()


def streaming_requestor_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_store(spark, data_dir).requestor_statistics()


def append_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    root = _state_dir(spark, data_dir, "append_late_events")
    late = pipelines.read_late_stream(spark, stream_path(data_dir, "late_events"))
    pipelines.append_new_events(late, raw(spark, data_dir), f"{root}/appended", f"{root}/checkpoint")
    return PartedTables(spark, f"{root}/appended").read("events")


def stalled_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the event log and returns all alerts raised so far."""
    session.prepare(spark)
    session.size_shuffles(spark, table_path(data_dir, "delivery_events"))
    root = f"{warehouse(spark, data_dir)}/stalled_orders/{_version(spark, data_dir, 'delivery_events', fed=True)}"
    log_stream = pipelines.read_log_stream(spark, stream_path(data_dir, "delivery_events"))
    pipelines.alert_stalled_orders(log_stream, f"{root}/alerts", f"{root}/checkpoint")
    return PartedTables(spark, f"{root}/alerts").read("alerts")


def streaming_hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    root = _state_dir(spark, data_dir, "hourly_status_counts")
    late = pipelines.read_late_stream(spark, stream_path(data_dir, "late_events"))
    pipelines.hourly_counts_with_watermark(late, f"{root}/counts", f"{root}/checkpoint", delay_hours=6)
    return tables.read_current(spark, f"{root}/counts")


# Prediction models.


def _model_dir(spark: SparkSession, name: str) -> str:
    return session.run_dir(spark, f"models/{name}")


def _save_metrics(spark: SparkSession, path: str, metrics: dict) -> None:
    rows = [(k, float(v)) for k, v in metrics.items()]
    spark.createDataFrame(rows, "metric string, value double").coalesce(1).write.parquet(f"{path}/metrics")


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _model_dir(spark, "failure_risk")
    scores, auc = models.risk_model(events(spark, data_dir), "DeliveryFailed", f"{path}/model")
    _save_metrics(spark, path, {"auc": auc})
    return scores.select("OrderID", F.col("p").alias("FailureProbability"))


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _model_dir(spark, "cancellation_risk")
    scores, auc = models.risk_model(events(spark, data_dir), "Cancelled", f"{path}/model")
    _save_metrics(spark, path, {"auc": auc})
    return scores.select("OrderID", F.col("p").alias("CancelProbability"))


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _model_dir(spark, "delivery_time")
    pred, mae, baseline = models.delivery_time_model(events(spark, data_dir), f"{path}/model")
    _save_metrics(spark, path, {"mae": mae, "median_baseline_mae": baseline})
    return pred


def pin_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _model_dir(spark, "pin_demand_clusters")
    return models.pin_demand_clusters(events(spark, data_dir), model_path=f"{path}/model")


def dispatch_partner_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _model_dir(spark, "dispatch_partner_suggestions")
    suggested, shares = dispatch.dispatch_partner_suggestions(events(spark, data_dir), f"{path}/model")
    _save_metrics(spark, path, shares)
    log.info("partner suggestions for %s: %s", data_dir, shares)
    return suggested


def pin_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _model_dir(spark, "pin_demand_forecast")
    forecast, errors = dispatch.pin_demand_forecast(events(spark, data_dir), f"{path}/model")
    _save_metrics(spark, path, errors)
    log.info("demand forecast for %s: %s", data_dir, errors)
    return forecast


def partner_speed_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return territory.partner_speed_factors(events(spark, data_dir))


def dispatch_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    zones, shares = territory.dispatch_zones(events(spark, data_dir))
    _save_metrics(spark, _model_dir(spark, "dispatch_zones"), shares)
    log.info("dispatch zones for %s: %s", data_dir, shares)
    return zones
