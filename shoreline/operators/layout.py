"""File layouts that make later reads cheaper: range parts, compaction, z-order, statistics.

All rewrites write to a new folder; none overwrites the folder being read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def range_partition_no(col: Column, bounds: list) -> Column:
    """RANGE LEFT: n bounds give parts 1..n+1; a value equal to a bound is in the lower part."""
    below = [F.when(col > (b if isinstance(b, Column) else F.lit(b)), F.lit(1)).otherwise(F.lit(0)) for b in bounds]
    return (F.lit(1) + sum(below)).cast("int")


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files under ``path`` (file lengths only, contents not read)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True) \
        .option("pathGlobFilter", "*.parquet").load(path)
    return int(files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def compact(spark: SparkSession, src: str, dst: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> int:
    """Rewrite the Parquet folder ``src`` as files near ``target_bytes`` in ``dst``; returns the file count.

    Fewer files than read partitions: ``coalesce`` merges neighbouring partitions with
    no shuffle.  More (a few huge files): ``repartition`` spreads the rows.
    """
    n = max(1, math.ceil(folder_bytes(spark, src) / target_bytes))
    df = spark.read.parquet(src)
    out = df.coalesce(n) if n <= df.rdd.getNumPartitions() else df.repartition(n)
    out.write.mode("errorifexists").parquet(dst)
    return n


def file_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows and min/max of ``cols`` per data file, from the file-path metadata column."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(*aggs)


def _count_below(c: Column, cuts: list[float]) -> Column:
    """Number of cuts strictly below ``c`` (cuts sorted), by binary search: log2(n) comparisons."""
    def tree(lo, hi):
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(c > F.lit(cuts[mid]), tree(mid + 1, hi)).otherwise(tree(lo, mid))
    return tree(0, len(cuts))


def _quantile_bucket(df: DataFrame, col: str, buckets: int) -> Column:
    """Bucket 0..buckets-1 of ``col`` by approximate quantiles (skewed columns still spread)."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(v for v in df.approxQuantile(col, probs, 0.001) if v is not None))
    return _count_below(F.col(col).cast("double"), cuts)


def zorder(df: DataFrame, cols: list[str], files: int, bits: int = 8) -> DataFrame:
    """Cluster rows on several columns together: range-partition and sort by the z-value,
    the interleaved bits of each column's quantile bucket (a Morton order)."""
    names = [f"_zb{j}" for j in range(len(cols))]
    b = df.withColumns({n: _quantile_bucket(df, c, 1 << bits).cast("long") for n, c in zip(names, cols)})
    z = F.lit(0).cast("long")
    for bit in range(bits):
        for j, n in enumerate(names):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(F.col(n), bit).bitwiseAND(F.lit(1)), bit * len(cols) + j))
    b = b.withColumn("_z", z).drop(*names)
    return b.repartitionByRange(files, "_z").sortWithinPartitions("_z").drop("_z")
