"""Connected components of an edge table, by alternating star contractions.

Every node is pointed at the smallest neighbour it knows, first among larger
nodes, then among smaller ones, until each component is a star around its
smallest node. Each contraction is a pre-aggregated minimum per node and one
join, so a node with very many neighbours is no special case, and no component
is ever gathered. The edges of every round are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.workspace import work_root


def _point_at_smallest(arrows: DataFrame) -> DataFrame:
    """(u, v, m): every arrow u -> v with m, the smallest of u and its targets."""
    smallest = arrows.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return arrows.join(smallest, "u")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node reachable from every node that has an edge.

    Edges may be repeated, in either direction, or join a node with itself;
    edges with a null end are left out. An empty table has no components.
    """
    work_root(edges.sparkSession)
    now = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))
    )
    now = now.distinct().checkpoint()
    state = None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _point_at_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smaller = _point_at_smallest(larger)
        now = (
            smaller.select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
            .select(F.col("e.u").alias("u"), F.col("e.m").alias("v"))
            .where("u != v")
            .distinct()
            .checkpoint()
        )
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = now.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
