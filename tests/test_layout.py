"""Layout rewrites keep rows; statistics bound each file; bucketed joins need no exchange."""

import datetime as dt

from pyspark.sql import functions as F

from shoreline.operators import layout as lay
from shoreline.plans import layout as jobs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_range_partition_bounds_go_to_lower_part(spark):
    bounds = [dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1)]
    df = spark.createDataFrame([(dt.datetime(2021, 5, 1),), (dt.datetime(2022, 1, 1),), (dt.datetime(2022, 1, 1, 0, 0, 1),),
                                (dt.datetime(2023, 1, 1),), (dt.datetime(2024, 1, 1),)], "d timestamp_ntz")
    parts = [r[0] for r in df.select(lay.range_partition_no(F.col("d"), [F.lit(b).cast("timestamp_ntz") for b in bounds])).collect()]
    assert parts == [1, 1, 2, 2, 3]


def test_compaction_and_zorder_keep_rows(spark, small):
    lines = spark.read.parquet(f"{small}/order_lines.parquet")
    assert _same(jobs.layout_compact(spark, small, target_bytes=1 << 20), lines)
    assert _same(jobs.layout_zorder(spark, small), lines)
    assert _same(jobs.layout_bloom(spark, small), lines)


def test_file_stats_bound_each_file(spark, small):
    stats = jobs.layout_file_stats(spark, small, files=5)
    total = spark.read.parquet(f"{small}/order_lines.parquet").count()
    assert stats.agg(F.sum("rows")).first()[0] == total
    assert stats.filter(F.col("min_order_id") > F.col("max_order_id")).count() == 0


def test_bucketed_join_has_no_exchange(spark, small):
    df = jobs.bucketed_order_join(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan, plan
    lines = spark.read.parquet(f"{small}/order_lines.parquet")
    orders = spark.read.parquet(f"{small}/shop_orders.parquet")
    assert df.count() == lines.join(orders, "order_id").count()


def test_zorder_narrows_file_ranges_on_both_columns(spark, data_root, tmp_dir):
    path = f"{data_root}/sf0.01"
    lines = spark.read.parquet(f"{path}/order_lines.parquet")
    lines.repartition(16).write.parquet(f"{tmp_dir}/random")
    lay.zorder(lines, ["order_id", "product_id"], 16).write.parquet(f"{tmp_dir}/z")

    def spans(folder):
        st = lay.file_stats(spark.read.parquet(folder), ["order_id", "product_id"])
        return st.agg(F.avg(F.col("max_order_id") - F.col("min_order_id")).alias("o"),
                      F.avg(F.col("max_product_id") - F.col("min_product_id")).alias("p")).first()

    rnd, z = spans(f"{tmp_dir}/random"), spans(f"{tmp_dir}/z")
    assert z["o"] < 0.75 * rnd["o"] and z["p"] < 0.75 * rnd["p"]
