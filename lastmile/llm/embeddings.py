"""Near-duplicate vectors: cosine comparison in tiles, leading principal directions first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.operators.graph import connected_components
from lastmile.session import stage

LINK = "kind long, other long, links long"


def near_vectors(
    vectors: DataFrame,
    cosine: float = 0.93,
    tile: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """How many vectors of its label each vector is close to, and its group.

    Vectors of equal, non-null label and equal length are linked when their cosine in double
    precision is at least ``cosine``. Vectors that are null, zero or hold null or non-finite
    components have no links. Returns for every row the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (least id reachable by links) and ``kept`` (whether that is its
    own). Rows that repeat an id count as vectors of their own. Other columns are ignored.

    Equal vectors are compared once. A label's vectors are dealt to blocks of about ``tile``,
    and every pair of blocks is one small task, so a frequent label spreads over many tasks.
    """
    full = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).cast("array<double>").alias("v"),
    )
    rows = rows.withColumn("use", F.coalesce(full & F.col("label").isNotNull() & F.exists("v", lambda x: x != 0), F.lit(False)))
    values = F.transform("v", lambda x: x + F.lit(0.0))  # one zero, not two
    rows = rows.withColumn("h1", F.xxhash64("label", values)).withColumn("h2", F.xxhash64(F.lit("second"), values, "label"))
    kinds = (
        rows.where("use")
        .groupBy("label", "h1", "h2")
        .agg(F.min("id").alias("kind"), F.count("*").alias("copies"), F.first("v").alias("v"))
        .withColumn("size", F.size("v"))
    )
    kinds = stage(kinds, "llm/vector-kinds")
    axes = {size: _directions(kinds.where(F.col("size") == size), size) for (size,) in kinds.select("size").distinct().collect()}
    blocks = kinds.groupBy("label", "size").agg(F.ceil(F.count("*") / tile).cast("int").alias("blocks"))
    dealt = kinds.join(blocks, ["label", "size"]).withColumn("own", F.pmod("h2", "blocks").cast("int"))
    dealt = dealt.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "size", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"), "own", "kind", "copies", "v"
    )
    compared = dealt.groupBy("label", "size", "i", "j").applyInPandas(lambda pdf: _compare_tile(pdf, axes, cosine), LINK)
    compared = stage(compared, "llm/vector-links")
    counts = compared.where("links is not null").groupBy("kind").agg(F.sum("links").alias("near"))
    edges = compared.where("other is not null").select(F.col("kind").alias("src"), F.col("other").alias("dst"))
    groups = connected_components(kinds.select(F.col("kind").alias("id")).distinct(), edges)
    groups = groups.select(F.col("id").alias("kind"), F.col("label").alias("component"))
    found = kinds.select("kind", "h1", "h2", "copies").join(groups, "kind").join(counts, "kind", "left")
    found = stage(found.drop("kind").withColumn("use", F.lit(True)), "llm/vector-groups")
    out = rows.select("id", "use", "h1", "h2").join(found, ["use", "h1", "h2"], "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("copies") - 1 + F.coalesce("near", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _directions(kinds: DataFrame, size: int) -> np.ndarray:
    """Principal directions of the unit vectors, the strongest first, from sums made by tasks."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for pdf in batches:
            if len(pdf):
                unit = unit_rows(pdf["v"])
                total += unit.T @ unit
        yield pd.DataFrame({"place": np.arange(size), "sums": list(total)})

    sums = kinds.select("v").mapInPandas(moments, "place int, sums array<double>")
    rows = (
        sums.select("place", F.posexplode("sums").alias("other", "x")).groupBy("place", "other").agg(F.sum("x")).collect()
    )  # size x size values
    square = np.zeros((size, size))
    for place, other, value in rows:
        square[place, other] = value
    return np.linalg.eigh(square)[1][:, ::-1]


def unit_rows(vectors) -> np.ndarray:
    """Vectors as rows of length one; scaling by the largest component first avoids overflow."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, cosine: float, step: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors with at least this cosine.

    Products are summed over the principal directions, ``step`` at a time. The rest of a product
    is at most the product of the lengths of the rests; a pair that cannot reach the threshold
    with it is given up. What remains is confirmed on the given vectors.
    """
    pa, pb = a @ axes, b @ axes
    slack = 1e-9
    rest_a = np.sqrt(np.maximum(np.cumsum((pa * pa)[:, ::-1], axis=1)[:, ::-1], 0))
    rest_b = np.sqrt(np.maximum(np.cumsum((pb * pb)[:, ::-1], axis=1)[:, ::-1], 0))
    size = a.shape[1]
    done = min(step, size)
    sums = pa[:, :done] @ pb[:, :done].T
    bound = sums + np.outer(rest_a[:, done], rest_b[:, done]) if done < size else sums
    i, j = np.nonzero(bound >= cosine - slack)
    sums = sums[i, j]
    while done < size and len(i):
        more = min(done + step, size)
        sums = sums + np.einsum("ij,ij->i", pa[i, done:more], pb[j, done:more])
        done = more
        bound = sums + rest_a[i, done] * rest_b[j, done] if done < size else sums
        alive = bound >= cosine - slack
        i, j, sums = i[alive], j[alive], sums[alive]
    sure = np.einsum("ij,ij->i", a[i], b[j]) >= cosine
    return i[sure], j[sure]


def _compare_tile(pdf: pd.DataFrame, axes: dict[int, np.ndarray], cosine: float) -> pd.DataFrame:
    """Link counts of a tile's vectors, and just enough links to join its groups."""
    i, j = int(pdf["i"].iloc[0]), int(pdf["j"].iloc[0])
    ids, copies, unit = pdf["kind"].to_numpy(), pdf["copies"].to_numpy(), unit_rows(pdf["v"])
    size = unit.shape[1]
    left = np.flatnonzero(pdf["own"].to_numpy() == i)
    right = left if i == j else np.flatnonzero(pdf["own"].to_numpy() == j)
    a, b = close_pairs(unit[left], unit[right], axes[size], cosine)
    a, b = left[a], right[b]
    if i == j:
        a, b = a[a != b], b[a != b]
    else:
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
    near = np.zeros(len(ids), np.int64)
    np.add.at(near, a, copies[b])
    root = np.arange(len(ids))
    while True:  # least index reachable inside the tile
        least = root.copy()
        np.minimum.at(least, a, root[b])
        least = least[least]
        if (least == root).all():
            break
        root = least
    some, joined = np.flatnonzero(near), np.flatnonzero(root != np.arange(len(ids)))
    return pd.DataFrame(
        {
            "kind": np.concatenate([ids[some], ids[joined]]),
            "other": pd.array([*([None] * len(some)), *ids[root[joined]]], "Int64"),
            "links": pd.array([*near[some], *([None] * len(joined))], "Int64"),
        }
    )
