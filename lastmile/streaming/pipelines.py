"""Structured Streaming jobs over the event log and the late feed.

Every stream is consumed with ``foreachBatch`` into committed, versioned tables (see
``lastmile.sources.tables`` and ``lastmile.streaming.state``). Spark's checkpoint under the
job's folder records the consumed input, and each commit records the stream name and epoch,
so a micro-batch replayed after a restart is recognised and skipped: output is exactly once.
A micro-batch may hold several BatchIDs; they are applied in ascending order with the same
result as one commit per BatchID.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastmile.functions.columns import null_safe_key_equal
from lastmile.schema import EVENT_COLUMNS, EVENT_SCHEMA, LATE_EVENT_SCHEMA
from lastmile.sources import tables
from lastmile.sources.events import conform_events, conform_late_events, raw_late_events
from lastmile.sources.parts import Commit, PartedTables, part_of
from lastmile.streaming.alerts import raise_alerts
from lastmile.streaming.state import KpiStore


def read_log_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The event log (Parquet files at ``path``) as a stream."""
    r = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(path)


def read_late_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The late feed (Parquet files at ``path``, one or more hourly batches each) as a stream."""
    r = spark.readStream.schema(LATE_EVENT_SCHEMA)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Runs ``stream`` over all available input, micro-batch by micro-batch, then returns."""

    def adaptive(batch: DataFrame, epoch: int) -> None:
        # Streams turn adaptive execution off for operators with state, which these have not.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        handler(batch, epoch)

    q = (
        stream.writeStream.foreachBatch(adaptive)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_into_store(stream: DataFrame, store: KpiStore, name: str, checkpoint: str) -> None:
    """Keeps both KPI tables of ``store`` current while ``stream`` (log or late feed) runs."""
    late = "BatchID" in stream.columns

    def handle(batch: DataFrame, epoch: int) -> None:
        if store.has_epoch(name, epoch):
            return
        rows = conform_late_events(batch) if late else conform_events(batch)
        last = rows.agg(F.max("BatchID")).first()[0] if late else None
        store.apply(rows.select(*EVENT_COLUMNS), last_batch=last, stream=name, epoch=epoch)

    _run(stream, handle, checkpoint, name)


def append_new_events(
    stream: DataFrame, log: DataFrame, target: str, checkpoint: str, name: str = "append_late_events"
) -> None:
    """Appends to ``target`` every late event that neither the log nor an earlier append holds.

    ``log`` is the raw log (``raw_events``). An event is the six-column tuple compared
    exactly, text byte for byte and NULL equal to NULL. Within a micro-batch, repeats
    collapse to the row with the earliest ReceivedAt. The log is compared only on the batch's
    orders and time range, which Parquet statistics prune, and earlier appends only on its days.
    """
    appended, day = PartedTables(stream.sparkSession, target), part_of(F.to_date("Timestamp"))

    def handle(batch: DataFrame, epoch: int) -> None:
        if appended.has_epoch(name, epoch):
            return
        rows = raw_late_events(batch)
        first = rows.groupBy(*EVENT_COLUMNS).agg(
            F.min(F.struct("ReceivedAt", "BatchID")).alias("_r")
        )
        new = first.select(*EVENT_COLUMNS, F.col("_r.ReceivedAt").alias("ReceivedAt"), F.col("_r.BatchID").alias("BatchID"))
        # As text, since a Python datetime would be shifted by the zone of the session's machine.
        span = new.agg(*[f("Timestamp").cast("string").alias(n) for n, f in (("lo", F.min), ("hi", F.max))]).first()
        in_span = F.col("Timestamp").isNull()
        if span["lo"] is not None:
            in_span = in_span | F.col("Timestamp").between(*[F.lit(span[n]).cast("timestamp_ntz") for n in ("lo", "hi")])
        ids = new.select("OrderID").distinct()
        held = log.where(in_span).join(ids, null_safe_key_equal(log, ids, ["OrderID"]), "left_semi")
        held = held.select(*EVENT_COLUMNS)
        commit = Commit(appended)
        earlier = commit.read("events", [d for (d,) in new.select(day).distinct().collect()])
        if earlier is not None:
            held = held.unionByName(earlier.select(*EVENT_COLUMNS))
        fresh = new.join(held, null_safe_key_equal(new, held, EVENT_COLUMNS), "left_anti")
        commit.append("events", fresh, day)
        commit.save(rows.agg(F.max("BatchID")).first()[0], name, epoch)

    _run(stream, handle, checkpoint, name)


def alert_stalled_orders(stream: DataFrame, target: str, checkpoint: str, minutes: int = 120, name: str = "stalled_orders") -> None:
    """Raises an alert whenever an unfinished order makes no step for ``minutes``.

    Micro-batches must come in order of time; within one, events may come in any order. A stream
    that was stopped goes on after its last commit and raises no alert twice.
    """
    tables = PartedTables(stream.sparkSession, target)

    def handle(batch: DataFrame, epoch: int) -> None:
        if not tables.has_epoch(name, epoch):
            raise_alerts(batch, tables, name, epoch, minutes)

    _run(stream, handle, checkpoint, name)


def hourly_counts_with_watermark(
    stream: DataFrame, target: str, checkpoint: str, delay_hours: int = 6, name: str = "hourly_status_counts"
) -> None:
    """Hourly status counts of the late feed, dropping rows at or before the watermark.

    The watermark before each BatchID is the greatest Timestamp of all earlier BatchIDs
    minus ``delay_hours``; it is carried between micro-batches in the commit record, and
    within a micro-batch it is a running maximum over its BatchIDs in ascending order. The
    committed table holds the counts; its record also holds the rows dropped so far.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, epoch: int) -> None:
        c = tables.current_commit(spark, target)
        meta = dict((c["meta"] or {}) if c is not None else {})
        if meta.get(f"epoch:{name}") == str(epoch):
            return
        rows = conform_late_events(batch)
        seen = meta.get("max_ts")
        per_batch = rows.groupBy("BatchID").agg(F.max("Timestamp").alias("_mx"))
        earlier = Window.orderBy("BatchID").rowsBetween(Window.unboundedPreceding, -1)
        carried = F.lit(seen).cast("timestamp_ntz")
        high = F.greatest(F.max("_mx").over(earlier), carried)
        # One row per BatchID of the micro-batch: its watermark, from earlier batches only.
        marks = per_batch.select(
            "BatchID", (high - F.expr(f"INTERVAL {int(delay_hours)} HOURS")).alias("_wm"), "_mx"
        )
        j = rows.join(marks, "BatchID")
        keep = F.col("Timestamp").isNotNull() & (F.col("_wm").isNull() | (F.col("Timestamp") > F.col("_wm")))
        kept = j.where(keep)
        dropped = j.where(~keep).count()
        counts = kept.groupBy(
            F.date_trunc("hour", "Timestamp").cast("timestamp_ntz").alias("EventHour"), "Status"
        ).agg(F.count(F.lit(1)).alias("Events"))
        if c is not None:
            counts = (
                spark.read.parquet(c["path"])
                .unionByName(counts)
                .groupBy("EventHour", "Status")
                .agg(F.sum("Events").alias("Events"))
            )
        mx = per_batch.agg(F.max("_mx")).first()[0]
        if seen is not None:
            prior = datetime.datetime.fromisoformat(seen)
            mx = prior if mx is None or mx < prior else mx
        meta["max_ts"] = None if mx is None else mx.isoformat(sep=" ")
        meta["dropped"] = str(int(meta.get("dropped", "0")) + dropped)
        meta[f"epoch:{name}"] = str(epoch)
        last = rows.agg(F.max("BatchID")).first()[0]
        tables.commit_version(counts, target, last_batch=last, meta=meta)

    _run(stream, handle, checkpoint, name)
