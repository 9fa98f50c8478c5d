"""Bronze, silver and gold tables of the lakehouse flow.

Silver joins active customers to their order lines; gold summarises completed
orders per customer from silver.  Both are managed tables in a schema per layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions.exact import ratio_half_up
from shoreline.functions.retail import distinct_customers, distinct_lines, from_x100, full_name, net_x100, status_is
from shoreline.session import scratch_path
from shoreline.sources.tables import read_table


def ensure_layer(spark: SparkSession, layer: str) -> None:
    """Create the layer's schema when the catalog lacks it, at a fresh folder under the shared
    root (an existing schema, as in a shared metastore, is used as it is)."""
    if not spark.catalog.databaseExists(layer):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION '{scratch_path(spark, layer + '.db')}'")


def _save(df: DataFrame, spark: SparkSession, layer: str, name: str) -> DataFrame:
    ensure_layer(spark, layer)
    df.write.mode("overwrite").format("parquet").saveAsTable(f"{layer}.{name}")
    return spark.table(f"{layer}.{name}")


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    c = read_table(spark, data_dir, "shop_customers").filter(F.col("is_active"))
    return distinct_customers(c, "customer_id", "first_name", "last_name", "email", "phone", "country", "created_at")


def active_customer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers, one row each, all columns as stored."""
    return active_customers(spark, data_dir)


def silver_customer_orders_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    c = active_customers(spark, data_dir).select(
        "customer_id", full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"), "country")
    o = read_table(spark, data_dir, "shop_orders").select("order_id", "customer_id", "order_date", "status",
                                                           "discount")
    li = distinct_lines(read_table(spark, data_dir, "order_lines"))
    j = li.join(o, "order_id").join(c, "customer_id")
    amount = F.round(from_x100(net_x100(F.col("quantity"), F.col("unit_price"), F.col("discount"))), 2)
    return j.select("customer_id", "customer_name", "country", "order_id", "order_date", "order_item_id",
                    "product_id", "quantity", amount.cast("decimal(18,2)").alias("line_amount"), "status")


def silver_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver layer: active customers joined to their orders' lines, saved as silver.customer_orders;
    the active-customer extract is saved alongside as silver.active_customers."""
    _save(active_customers(spark, data_dir), spark, "silver", "active_customers")
    return _save(silver_customer_orders_frame(spark, data_dir), spark, "silver", "customer_orders")


def gold_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold layer: per customer over completed (delivered) orders -- orders, revenue, mean value, last date."""
    silver = silver_customer_orders(spark, data_dir)
    done = silver.filter(status_is(F.col("status"), "delivered"))
    g = done.groupBy("customer_id", "customer_name", "country").agg(
        F.count_distinct("order_id").alias("total_orders"), F.sum("line_amount").alias("t"),
        F.max("order_date").alias("last_order_date"))
    out = g.select("customer_id", "customer_name", "country", "total_orders",
                   F.coalesce(F.col("t"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
                   ratio_half_up(F.coalesce(F.col("t"), F.lit(0)), F.col("total_orders"), 2, 2, 20).alias("avg_order_value"),
                   "last_order_date")
    return _save(out, spark, "gold", "customer_revenue")


def lakehouse_table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver and gold tables, then describe each: format, location, files, bytes, rows."""
    from shoreline.operators.tables import table_detail

    gold_customer_revenue(spark, data_dir)
    return table_detail(spark, ["silver.active_customers", "silver.customer_orders", "gold.customer_revenue"])
