"""Missing-value operators and catalog table operations on small rows."""

import math

from pyspark.sql import functions as F

from shoreline.operators import missing as M
from shoreline.operators import tables as T

ROWS = [(1, "a", None, 10.0), (2, None, None, None), (3, "c", 3.0, float("nan")), (4, None, 4.0, 40.0)]
SCHEMA = "id int, city string, bonus double, salary double"


def test_drop_fill_replace(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert M.drop_incomplete(df).count() == 0  # NaN counts as missing here, as NULL does
    assert M.drop_incomplete(df, how="all", subset=["city", "bonus"]).count() == 3
    assert M.drop_incomplete(df, thresh=3).count() == 3
    filled = M.fill_defaults(df, {"city": "Unknown", "bonus": 0.0}).orderBy("id").collect()
    assert [r["city"] for r in filled] == ["a", "Unknown", "c", "Unknown"] and filled[0]["bonus"] == 0.0
    rep = M.replace_values(df, {"a": "A"}, ["city"]).orderBy("id").first()
    assert rep["city"] == "A"


def test_nan_is_not_null_until_converted(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert df.filter(F.col("salary").isNull()).count() == 1
    assert df.filter(F.isnan("salary")).count() == 1
    assert M.nan_to_null(df, ["salary"]).filter(F.col("salary").isNull()).count() == 2


def test_impute_and_forward_fill(spark):
    df = spark.createDataFrame([(1, 1, 10.0), (1, 2, None), (1, 3, 12.0), (2, 1, None), (2, 2, 5.0)],
                               "k int, t int, v double")
    ff = {(r["k"], r["t"]): r["v"] for r in M.forward_fill(df, ["v"], ["t"], ["k"]).collect()}
    assert ff[(1, 2)] == 10.0 and ff[(2, 1)] is None
    dec = spark.createDataFrame([(1, "1.00"), (2, None), (3, "2.00")], "id int, x string").select(
        "id", F.col("x").cast("decimal(10,2)").alias("x"))
    out = {r["id"]: r["x"] for r in M.impute(dec, ["x"]).collect()}
    assert str(out[2]) == "1.50"
    med = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0), (4, 10.0)], "id int, v double")
    assert {r["id"]: r["v"] for r in M.impute(med, ["v"], "median").collect()}[2] == 3.0
    assert not math.isnan(3.0)


def test_table_lifecycle(spark, tmp_dir):
    spark.sql("CREATE SCHEMA IF NOT EXISTS lifecycle")
    df = spark.range(10).select(F.col("id"), (F.col("id") % 3).alias("g"))
    T.create_table_as(spark, "lifecycle.t_managed", df)
    ext = f"{tmp_dir}/ext"
    df.write.parquet(ext)
    T.register_files(spark, "lifecycle.t_external", ext)
    detail = {r["table_name"]: r for r in T.table_detail(spark, ["lifecycle.t_managed", "lifecycle.t_external"]).collect()}
    assert detail["lifecycle.t_managed"]["table_type"] == "MANAGED" and detail["lifecycle.t_external"]["table_type"] == "EXTERNAL"
    assert all(r["num_rows"] == 10 and r["num_files"] >= 1 for r in detail.values())
    spark.sql("DROP TABLE lifecycle.t_external")
    assert spark.read.parquet(ext).count() == 10
    out = T.add_column(spark, "lifecycle.t_managed", "h", F.col("g") * 2, after="id")
    assert out.columns == ["id", "h", "g"] and spark.table("lifecycle.t_managed").columns == ["id", "g"]
    assert T.rows_where(spark, "lifecycle.t_managed_next", "g", 1).count() == 3
