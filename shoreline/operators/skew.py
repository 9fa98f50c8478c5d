"""Hot-key handling: profiling keys, salted aggregation and salted joins.

Salts come from a hash of a row identifier, not from ``rand()``, so a retried
task puts every row in the same salt again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_profile(df: DataFrame, key: str, hot_factor: float = 5.0) -> DataFrame:
    """Rows per key, share of all rows, and whether rows exceed ``hot_factor`` x the lower median."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    median = counts.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY rows)")).scalar()
    return counts.select(key, "rows", (F.col("rows") / total).cast("double").alias("share"),
                         (F.col("rows") > median * F.lit(hot_factor)).alias("is_hot"))


def salt_of(row_id: str, salts: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(row_id)), F.lit(salts)).cast("int")


def salted_agg(df: DataFrame, key: str, row_id: str, aggs: dict[str, tuple[str, str]], salts: int = 4) -> DataFrame:
    """Two-stage aggregation: per (key, salt), then per key.

    ``aggs`` maps output name to (function, column) with function in count/sum/min/max;
    each combines exactly across salts (counts are summed).
    """
    first = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}
    second = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
    stage1 = df.groupBy(key, salt_of(row_id, salts).alias("_salt")).agg(
        *[first[fn](F.lit(1) if c == "*" else F.col(c)).alias(name) for name, (fn, c) in aggs.items()])
    return stage1.groupBy(key).agg(*[second[fn](name).alias(name) for name, (fn, _) in aggs.items()])


def salted_join(big: DataFrame, small: DataFrame, key: str, row_id: str, how: str = "left",
                salts: int = 20) -> DataFrame:
    """Equi-join with the big side's keys spread over ``salts``; the small side is copied to
    every salt, so the result equals the plain join (inner or left)."""
    if how not in ("inner", "left"):
        raise ValueError("salted joins keep the plain join's result only for inner and left")
    b = big.withColumn("_salt", salt_of(row_id, salts))
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return b.join(s, [key, "_salt"], how).drop("_salt")
