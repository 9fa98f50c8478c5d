"""Plan checks: filters reach the Parquet scan, unused columns are pruned, partitions are pruned."""

import pytest
from pyspark.sql import functions as F

from shoreline.plans import layers, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_is_pushed_to_the_scan(spark, small):
    plan = _plan(reports.report_order_aging(spark, small))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date," in plan, plan


def test_unused_columns_are_not_read(spark, small):
    plan = _plan(reports.report_top_customers(spark, small))
    line_scan = [ln for ln in plan.split("\n") if "order_lines" in ln and "ReadSchema" in ln][0]
    assert "product_id" not in line_scan.split("ReadSchema")[1]
    order_scan = [ln for ln in plan.split("\n") if "shop_orders" in ln and "ReadSchema" in ln][0]
    assert "shipping_city" not in order_scan.split("ReadSchema")[1]


def test_lines_shuffle_once_for_dedupe_join_and_order_totals(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = reports.report_order_revenue(spark, small)
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [ln for ln in plan.split("\n") if "Exchange hashpartitioning" in ln]
    on_lines = [ln for ln in exchanges if "REPARTITION_BY_COL" in ln]
    assert len(on_lines) == 1, plan
    assert not any("order_item_id" in ln for ln in exchanges), plan
    assert len(exchanges) == 2, plan


@pytest.mark.parametrize("job", [reports.report_order_detail, layers.silver_customer_orders_frame])
def test_hot_customer_is_split_in_the_join(spark, data_root, tmp_dir, job):
    for table in ("shop_orders", "shop_customers", "order_lines", "products", "staff"):
        df = spark.read.parquet(f"{data_root}/sf0.01/{table}.parquet")
        if table == "shop_orders":
            df = df.withColumn("customer_id", F.when(F.col("order_id") % 2 == 0, 1).otherwise(F.col("customer_id")))
        elif table == "shop_customers":
            df = df.withColumn("is_active", F.lit(True))
        df.write.parquet(f"{tmp_dir}/{table}.parquet")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = job(spark, tmp_dir)
        df.collect()
        plan = _plan(df)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true) [customer_id" in plan, plan
