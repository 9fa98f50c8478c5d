"""Trees stored as rows that name their parent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.session import shared_root


def levels(nodes: DataFrame, node: str, parent: str) -> list[DataFrame]:
    """The nodes reached from a root (a node without a parent), one DataFrame per level, roots first.

    Nodes under unknown parents and in cycles are never reached.  Each level is checkpointed.
    """
    shared_root(nodes.sparkSession)
    found = [nodes.where(F.col(parent).isNull()).checkpoint()]
    while not found[-1].isEmpty():
        above = found[-1].select(F.col(node).alias("_above"))
        found.append(nodes.join(above, nodes[parent] == above["_above"], "left_semi").checkpoint())
    return found[:-1] or found


def sums_below(tree: list[DataFrame], node: str, parent: str, values: dict[str, Column],
               only_children: tuple[str, ...] = ()) -> DataFrame:
    """Sums of ``values`` over all nodes below each node that has any, from the leaves upwards.

    Each level adds its own values to the sums that came up to it and hands both to its parents,
    so every node is added once, however deep the tree is.  Values named in ``only_children`` are
    summed over direct children alone.  Also returns ``levels_below``.
    """
    parts, below = [], None
    for level in reversed(tree):
        own = level.select(F.col(node).alias("_node"), F.col(parent).alias("_parent"), *(c.alias(name) for name, c in values.items()))
        if below is not None:
            parts.append(below)
            sums = below.select(F.col(node).alias("_node"), *(F.col(c).alias(f"_{c}") for c in (*values, "levels_below")))
            own = own.join(sums, "_node", "left").select(
                "_node", "_parent", *(F.col(c) if c in only_children else (F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in values),
                F.coalesce("_levels_below", F.lit(0)).alias("_deep"))
        else:
            own = own.withColumn("_deep", F.lit(0))
        below = own.where(F.col("_parent").isNotNull()).groupBy(F.col("_parent").alias(node)).agg(
            *(F.sum(c).alias(c) for c in values), (F.max("_deep") + 1).alias("levels_below")).checkpoint()
    return reduce(DataFrame.unionByName, parts) if parts else below
