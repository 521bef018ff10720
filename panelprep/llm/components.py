"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprep.session import cut_lineage


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links the neighbours ``b`` of each ``a`` to the smallest one (or to ``a``)."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    near = edges.join(least, "a")
    if larger_only:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes in ``links``
    (``a``, ``b``, both non-null numbers).

    Alternates two steps that only need minima and joins: link every larger
    neighbour of a node to its smallest one, then do the same among the smaller
    ones. Chains shrink by half or better each time, until only stars are left."""
    edges = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, larger_only=True).where("a != b").distinct()
        edges = cut_lineage(_to_smallest(large, larger_only=False).where("a != b").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
