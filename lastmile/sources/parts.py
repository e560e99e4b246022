"""Keyed tables stored in parts, so that a change rewrites only the parts it touches.

Every row of a table belongs to one part, told by its key (say, its month and a hash of its PIN
code). A commit record names the folder of every part of all tables below one root. A change writes
the parts that hold changed rows to fresh folders and then one record that names these and, for all
other parts, the folders they already have. Readers only follow the newest record: several tables
change at once, and a run that fails part way changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastmile.functions.columns import null_safe_key_equal
from lastmile.session import stage
from lastmile.sources.tables import _now, commit_path

PART = "_part"
RECORD = (
    "version long, committed_at timestamp_ntz, last_batch long, stream string, epoch long, "
    "tables map<string, struct<schema: string, folders: array<struct<part: string, path: string>>>>"
)


def part_of(*labels: str | Column, spread: str | None = None, over: int = 4) -> Column:
    """A part for each combination of ``labels``, divided ``over`` ways by a hash of ``spread``."""
    columns = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("none")) for c in labels]
    if spread:
        columns.append(F.pmod(F.xxhash64(spread), F.lit(over)).cast("string"))
    return F.concat_ws("-", *columns) if columns else F.lit("all")


class PartedTables:
    """The tables below ``root``, as of the newest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(RECORD).option("recursiveFileLookup", "true").parquet(f"{self.root}/commits")
        except AnalysisException:
            return None

    def current(self):
        """The newest commit record, or None before the first."""
        found = self.commits()
        return None if found is None else found.orderBy(F.desc("version")).first()

    def has_epoch(self, stream: str, epoch: int) -> bool:
        """Whether a micro-batch of a stream was already committed (a replay after a restart)."""
        found = self.commits()
        return found is not None and not found.where((F.col("stream") == stream) & (F.col("epoch") == epoch)).isEmpty()

    def read(self, name: str) -> DataFrame | None:
        """All rows of a table, or None if it was never written."""
        return Commit(self).read(name)


class Commit:
    """Changes of one or more tables; ``save`` makes all of them visible together."""

    def __init__(self, tables: PartedTables):
        self.spark, self.tables, self.record = tables.spark, tables, tables.current()
        self.version = 1 if self.record is None else self.record["version"] + 1
        known = {} if self.record is None else self.record["tables"]
        self.schemas = {name: t["schema"] for name, t in known.items()}
        self.folders = {name: [tuple(f) for f in t["folders"]] for name, t in known.items()}

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The rows of a table, or of some of its parts, with this commit's own changes."""
        if name not in self.schemas:
            return None
        schema = T.StructType.fromJson(json.loads(self.schemas[name]))
        wanted = None if parts is None else set(parts)
        paths = [path for part, path in self.folders[name] if wanted is None or part in wanted]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def append(self, name: str, rows: DataFrame, part: Column) -> DataFrame:
        """Add rows in folders of their own and return them as read back.

        Nothing that is stored is read or written again.
        """
        self.schemas.setdefault(name, rows.schema.json())
        path = f"{self.tables.root}/{name}/v={self.version}-{uuid.uuid4().hex}"
        rows.withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).parquet(path)
        schema = f"{PART} string, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        written = self.spark.read.schema(schema).parquet(path)
        parts = written.select(PART).distinct().collect()
        self.folders.setdefault(name, []).extend((p, f"{path}/{PART}={p}") for (p,) in parts)
        return written.drop(PART)

    def replace(self, name: str, rows: DataFrame, part: Column) -> None:
        """Store ``rows`` in place of all that the table holds."""
        self.schemas[name], self.folders[name] = rows.schema.json(), []
        self.append(name, rows, part)

    def merge(
        self, name: str, updates: DataFrame, keys: Iterable[str], part: Column,
        value: Callable[[str, Column, Column, Column], Column], insert: bool = True, keep: Column | None = None,
    ) -> int:
        """Change rows by key and return how many were changed, added or removed.

        ``value(column, old, new, matched)`` gives a column's value from the stored and the new one;
        ``matched`` tells whether ``updates``, which has each key once at most, holds the row's key.
        Keys compare exactly, NULL equal to NULL. ``insert`` adds keys that are not stored yet, and
        rows that fail ``keep`` go. Only parts that hold a change are written again.
        """
        keys = list(keys)
        updates = stage(updates.withColumn(PART, part), "merge-updates")
        touched = {p for (p,) in updates.select(PART).distinct().collect()}
        stored = self.read(name, touched)
        if stored is None:
            self.schemas[name], self.folders[name] = updates.drop(PART).schema.json(), []
            stored = self.read(name)
        old = stored.withColumns({PART: part, "_stored": F.lit(True)}).alias("old")
        new = updates.withColumn("_matched", F.lit(True)).alias("new")
        same = null_safe_key_equal(*({k: F.col(f"{side}.{k}") for k in [PART, *keys]} for side in ("old", "new")), [PART, *keys])
        was, matched = F.col("_stored").isNotNull(), F.col("_matched").isNotNull()
        columns = {k: F.when(was, F.col(f"old.{k}")).otherwise(F.col(f"new.{k}")) for k in [PART, *keys]}
        for c in stored.columns:
            if c not in keys:
                given = F.col(f"new.{c}") if c in updates.columns else F.lit(None)
                columns[c] = value(c, F.col(f"old.{c}"), given, matched).cast(stored.schema[c].dataType)
        before = F.struct(*[F.col(f"old.{c}") for c in stored.columns])
        joined = old.join(new, same, "full" if insert else "left").select(
            *[c.alias(n) for n, c in columns.items()], was.alias("_was"), F.when(was, before).alias("_before")
        )
        stays = F.coalesce(keep, F.lit(False)) if keep is not None else F.lit(True)
        differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_before.{c}")) for c in stored.columns])
        changed = F.when(stays, ~F.col("_was") | differs).otherwise(F.col("_was"))
        merged = stage(joined.select(PART, *stored.columns, stays.alias("_stays"), changed.alias("_changed")), "merged-parts")
        counts = dict(merged.where("_changed").groupBy(PART).count().collect())
        if counts:
            self.folders[name] = [(p, path) for p, path in self.folders[name] if p not in counts]
            rows = merged.where(F.col("_stays") & F.col(PART).isin(list(counts)))
            self.append(name, rows.select(*stored.columns), part)
        return sum(counts.values())

    def save(self, last_batch: int | None = None, stream: str | None = None, epoch: int | None = None) -> int:
        """Write the commit record and return its version; a second writer of the same version fails."""
        if last_batch is None and self.record is not None:
            last_batch = self.record["last_batch"]
        tables = {name: (schema, self.folders[name]) for name, schema in self.schemas.items()}
        record = self.spark.createDataFrame([(self.version, _now(), last_batch, stream, epoch, tables)], RECORD)
        record.coalesce(1).write.mode("errorifexists").parquet(commit_path(self.tables.root, self.version))
        return self.version


def replaced(column: str, old: Column, new: Column, matched: Column) -> Column:
    """Whole rows are replaced, even where the new value is NULL."""
    return F.when(matched, new).otherwise(old)


def replaced_in(*columns: str) -> Callable[[str, Column, Column, Column], Column]:
    """Only ``columns`` take new values, NULL included; all others stay as they are."""
    return lambda column, old, new, matched: F.when(matched, new).otherwise(old) if column in columns else old


def added(column: str, old: Column, new: Column, matched: Column) -> Column:
    """Numbers are added to the stored ones."""
    return F.coalesce(old, F.lit(0)) + F.coalesce(new, F.lit(0))
