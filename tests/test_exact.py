"""Exact half-up rounding of ratios against Python's Decimal."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from shoreline.functions.exact import ratio_half_up


def test_ratio_half_up_matches_decimal(spark):
    rnd = random.Random(3)
    rows = [(Decimal(rnd.randint(-10 ** 9, 10 ** 9)) / 100, rnd.randint(1, 999)) for _ in range(400)]
    rows += [(Decimal("2.5"), 2), (Decimal("-2.5"), 2), (Decimal("0.05"), 10), (Decimal("1.0049999"), 1)]
    df = spark.createDataFrame([(str(a), b) for a, b in rows], "a string, b long").select(
        F.col("a").cast("decimal(20,7)").alias("a"), "b")
    got = df.select("a", "b", ratio_half_up(F.col("a"), F.col("b"), 7, 2).alias("r")).collect()
    for r in got:
        exact = (Decimal(r["a"]) / Decimal(r["b"])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r["r"] == exact, (r["a"], r["b"], r["r"], exact)


def test_ratio_half_up_zero_denominator_is_null(spark):
    df = spark.createDataFrame([("1.00", 0)], "a string, b long")
    assert df.select(ratio_half_up(F.col("a").cast("decimal(10,2)"), F.col("b"), 2)).first()[0] is None
