"""Connected groups of a graph that is stored as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.session import stored


def shared_value_edges(rows: DataFrame, node: str, value: str) -> DataFrame:
    """Edges ``(a, b)`` that connect all nodes with the same value.

    Each node is linked to the smallest one with its value, so a value that very many
    share costs one edge per node, not one per pair.
    """
    least = rows.groupBy(value).agg(F.min(node).alias("b"), F.max(node).alias("_most")).where("b < _most")
    return rows.join(least, value).where(F.col(node) > F.col("b")).select(F.col(node).alias("a"), "b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """One row ``(node, component)`` per node of the edges ``(a, b)``, where ``a > b``.

    The component is the smallest node reachable.  Alternates the large-star and small-star steps
    until the edges no longer change.  Each step is a grouped minimum and a join, so no
    component is held in one place.
    """
    edges, before = stored(edges, "edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")), "least")
        # Large star: the larger neighbours of a node are linked to the smallest node around it.
        far = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct(), "far")
        # Small star: so are a node and its other smaller neighbours.
        least = stored(far.groupBy("a").agg(F.min("b").alias("m")), "least")
        near = far.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(near.union(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = after
