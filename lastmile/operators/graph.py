"""Connected components, and the pools of the partner hand-off graph.

Two partners are linked when they handled the same order. Instead of emitting every pair
of an order's partners, each partner is linked to the order's smallest partner (a star per
order), which connects exactly the same sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile import session
from lastmile.functions.columns import is_assigned


def handoff_edges(ev: DataFrame) -> DataFrame:
    """Undirected partner links (src, dst), both directions, from orders they shared."""
    pairs = (
        ev.where(F.col("OrderID").isNotNull() & is_assigned())
        .groupBy("OrderID", "PartnerID")
        .agg(F.lit(1).alias("_one"))
        .select("OrderID", "PartnerID")
    )
    hub = pairs.groupBy("OrderID").agg(F.min("PartnerID").alias("_hub"))
    star = pairs.join(hub, "OrderID").where(F.col("PartnerID") != F.col("_hub"))
    one_way = star.select(F.col("PartnerID").alias("src"), F.col("_hub").alias("dst")).distinct()
    return one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label) where label is the smallest vertex ID of the vertex's component.

    ``vertices`` has one column ``id``; ``edges`` has ``src`` and ``dst``, in one or both
    directions. Alternates two steps until no edge changes: every vertex hands its larger
    neighbours to its smallest one, then its smaller neighbours. Chains are halved, so the
    number of rounds grows with the logarithm of the longest path, and each step has at most
    as many edges as the one before.
    """
    links = edges.where("src <> dst").select(F.greatest("src", "dst").alias("v"), F.least("src", "dst").alias("u"))
    links, before = session.stage(links.distinct(), "components"), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = _hang_on_least(both, "v > u", with_self=False)
        links = _hang_on_least(links.select(F.col("v").alias("u"), F.col("u").alias("v")), "true", with_self=True)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    labels = links.select(F.col("v").alias("id"), F.col("u").alias("label"))
    return vertices.join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def _hang_on_least(links: DataFrame, which: str, with_self: bool) -> DataFrame:
    """Link the neighbours ``v`` of every ``u`` that pass ``which`` to the least of them and ``u``."""
    least = session.stage(links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "components")
    moved = links.join(least, "u").where(which).select("v", F.col("m").alias("u"))
    if with_self:
        moved = moved.unionByName(least.select(F.col("u").alias("v"), F.col("m").alias("u")))
    return session.stage(moved.where("v <> u").distinct(), "components")


def partner_handoff_components(ev: DataFrame) -> DataFrame:
    """Each assigned partner with the smallest partner ID of its pool and the pool's size."""
    vertices = ev.where(is_assigned()).select(F.col("PartnerID").alias("id")).distinct()
    labels = connected_components(vertices, handoff_edges(ev))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ComponentSize"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("PartnerID"), F.col("label").alias("ComponentID"), "ComponentSize"
    )
