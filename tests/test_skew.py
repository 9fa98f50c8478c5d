"""Salted aggregation and joins equal their plain forms on a skewed table."""

from pyspark.sql import functions as F

from shoreline.operators.skew import key_profile, salted_agg, salted_join


def _skewed(spark):
    big = spark.range(0, 20000).select(F.col("id").alias("row_id"),
                                       F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 50).alias("k"),
                                       (F.col("id") % 7).alias("q"))
    small = spark.range(0, 40).select(F.col("id").alias("k"), F.concat(F.lit("n"), F.col("id")).alias("name"))
    return big, small


def test_salted_agg_equals_plain(spark):
    big, _ = _skewed(spark)
    for salts in (1, 4, 13):
        got = salted_agg(big, "k", "row_id", {"n": ("count", "*"), "s": ("sum", "q")}, salts)
        exp = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.sum("q").alias("s"))
        assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_salted_join_equals_plain_left_join(spark):
    big, small = _skewed(spark)
    for salts in (1, 20):
        got = salted_join(big, small, "k", "row_id", "left", salts).select("row_id", "k", "q", "name")
        exp = big.join(small, "k", "left").select("row_id", "k", "q", "name")
        assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_key_profile_flags_the_hot_key(spark):
    big, _ = _skewed(spark)
    hot = [r["k"] for r in key_profile(big, "k").filter("is_hot").collect()]
    assert hot == [1]
