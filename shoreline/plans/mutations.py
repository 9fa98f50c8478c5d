"""Updates and deletes of the shop tables, each returning the table's next state.

A job reads the current files and writes (or returns) a new state; it never
overwrites the files it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions.retail import status_is
from shoreline.operators.mutate import delete, update
from shoreline.session import scratch_path
from shoreline.sources.tables import read_table


def loyalty_upgrade(spark: SparkSession, data_dir: str, min_delivered: int = 3) -> DataFrame:
    """UPDATE customers SET tier = 'Gold' WHERE tier is Silver AND id IN (customers with
    at least ``min_delivered`` delivered orders) -- the IN-subquery as a join to the qualifying ids."""
    orders = read_table(spark, data_dir, "shop_orders")
    qualifying = (orders.filter(status_is(F.col("status"), "delivered")).groupBy("customer_id")
                  .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_delivered)
                  .select("customer_id", F.lit(True).alias("_q")))
    c = read_table(spark, data_dir, "shop_customers").join(qualifying, "customer_id", "left")
    cond = F.col("_q").isNotNull() & (F.lower(F.trim(F.col("loyalty_tier"))) == "silver")
    out = update(c, cond, {"loyalty_tier": F.lit("Gold")})
    return out.select("customer_id", "first_name", "last_name", "loyalty_tier", "is_active")


def ship_processing_orders(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01 00:00:00",
                           min_age_days: int = 3) -> DataFrame:
    """Mark Processing orders older than ``min_age_days`` as Shipped, stamping ship_date = as_of."""
    at = F.lit(as_of).cast("timestamp_ntz")
    o = read_table(spark, data_dir, "shop_orders")
    cond = status_is(F.col("status"), "processing") & (
        F.col("order_date") <= F.timestamp_add("DAY", F.lit(-min_age_days), at))
    out = update(o, cond, {"status": F.lit("Shipped"), "ship_date": at})
    return out.select("order_id", "status", "ship_date")


def delete_discontinued_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """DELETE discontinued products with no stock left."""
    p = read_table(spark, data_dir, "products")
    out = delete(p, F.col("is_discontinued") & (F.col("stock_qty") == 0))
    return out.select("product_id", "product_name", "stock_qty", "is_discontinued")


def purge_cancelled_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete cancelled orders and their lines; both new states are written under one folder.

    Returns the new order lines (repeats and lines of unknown orders stay).
    """
    orders = read_table(spark, data_dir, "shop_orders")
    lines = read_table(spark, data_dir, "order_lines")
    cancelled = status_is(F.col("status"), "cancelled")
    gone = orders.filter(cancelled).select("order_id")
    new_orders = delete(orders, cancelled)
    new_lines = lines.join(gone, "order_id", "left_anti").select(*lines.columns)
    root = out_dir or scratch_path(spark, "purge_cancelled")
    new_orders.write.mode("errorifexists").parquet(f"{root}/shop_orders")
    new_lines.write.mode("errorifexists").parquet(f"{root}/order_lines")
    return spark.read.parquet(f"{root}/order_lines")
