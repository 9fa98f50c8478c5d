"""Helpers that several operators share: stored intermediates and connected components."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.session import scratch_path


#: Makes Spark delete a query's shuffle files when the query ends, not when the driver collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Cuts lineage with a copy that outlives any executor, and gives later joins plain
    scans below their exchanges, so adaptive execution can split a hot key.  The shuffle
    files behind it are deleted at once.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, name), spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of undirected edges ``(a, b)``: one row ``(node, component)``.

    ``component`` is the smallest node reachable.  Alternates the large-star and
    small-star steps until the edge set is unchanged; every step is a grouped minimum
    and a join, so no component is ever held in one place.  Edges with a NULL end or
    equal ends are ignored.
    """
    tree = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "edges")
    before = None
    while True:
        both = tree.union(tree.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")), "least")
        large = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("m", "a").alias("b"))
                       .distinct(), "large-star")
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        moved = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        tree = stored(moved.union(least.select("a", F.col("m").alias("b"))).distinct(), "small-star")
        after = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return tree.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                tree.select("b", "b").distinct())
        before = after


def slices(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items whose sizes sum to about ``most``; an item is never cut."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)
