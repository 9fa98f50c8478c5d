"""Layout and skew jobs over the order tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.operators import layout as lay
from shoreline.operators import skew
from shoreline.session import scratch_path
from shoreline.sources.tables import read_table

ORDER_DATE_BOUNDS = ("2022-01-01 00:00:00", "2023-01-01 00:00:00", "2024-01-01 00:00:00")


def layout_range_partition(spark: SparkSession, data_dir: str, bounds: tuple[str, ...] = ORDER_DATE_BOUNDS,
                           out_dir: str | None = None) -> DataFrame:
    """Assign orders to range parts on order_date (bounds belong to the lower part); one folder per part."""
    o = read_table(spark, data_dir, "shop_orders").select("order_id", "order_date")
    ts = [F.lit(b).cast("timestamp_ntz") for b in bounds]
    parts = o.withColumn("partition_no", lay.range_partition_no(F.col("order_date"), ts))
    target = out_dir or scratch_path(spark, "orders_by_range")
    parts.write.mode("errorifexists").partitionBy("partition_no").parquet(target)
    return spark.read.parquet(target).select("order_id", "order_date", F.col("partition_no").cast("int"))


def layout_compact(spark: SparkSession, data_dir: str, target_bytes: int = lay.DEFAULT_TARGET_BYTES,
                   small_files: int = 64) -> DataFrame:
    """Copy order_lines as many small files, compact them into files near ``target_bytes``, read back."""
    root = scratch_path(spark, "compact")
    lines = read_table(spark, data_dir, "order_lines")
    lines.repartition(small_files).write.mode("errorifexists").parquet(f"{root}/small")
    lay.compact(spark, f"{root}/small", f"{root}/compacted", target_bytes)
    return spark.read.parquet(f"{root}/compacted")


def layout_file_stats(spark: SparkSession, data_dir: str, files: int = 16) -> DataFrame:
    """Per data file of order_lines written as Parquet: rows and min/max of order_id and product_id."""
    root = scratch_path(spark, "file_stats")
    read_table(spark, data_dir, "order_lines").repartition(files).write.mode("errorifexists").parquet(root)
    return lay.file_stats(spark.read.parquet(root), ["order_id", "product_id"])


def layout_zorder(spark: SparkSession, data_dir: str, cols: tuple[str, ...] = ("order_id", "product_id"),
                  files: int = 16) -> DataFrame:
    """Rewrite order_lines clustered on several columns at once; per-file ranges show the skipping."""
    root = scratch_path(spark, "zorder")
    lines = read_table(spark, data_dir, "order_lines")
    lay.zorder(lines, list(cols), files).write.mode("errorifexists").parquet(root)
    return spark.read.parquet(root)


def layout_bloom(spark: SparkSession, data_dir: str, expected_ndv: int | None = None, fpp: float = 0.01) -> DataFrame:
    """Write order_lines with a Parquet bloom filter on order_id, sorted by it, and read back."""
    root = scratch_path(spark, "bloom")
    lines = read_table(spark, data_dir, "order_lines")
    ndv = expected_ndv or max(1, lines.select("order_id").distinct().count())
    (lines.repartitionByRange("order_id").sortWithinPartitions("order_id").write
     .option("parquet.bloom.filter.enabled#order_id", "true")
     .option("parquet.bloom.filter.expected.ndv#order_id", str(ndv))
     .option("parquet.bloom.filter.fpp#order_id", str(fpp))
     .mode("errorifexists").parquet(root))
    return spark.read.parquet(root)


def bucketed_order_join(spark: SparkSession, data_dir: str, buckets: int = 8) -> DataFrame:
    """Join orders to lines from tables bucketed and sorted on order_id: no exchange on either side."""
    root = scratch_path(spark, "bucketed")
    suffix = uuid.uuid4().hex[:8]
    spark.sql("CREATE SCHEMA IF NOT EXISTS layout")
    o_name, l_name = f"layout.orders_b{suffix}", f"layout.order_lines_b{suffix}"
    (read_table(spark, data_dir, "shop_orders").write.bucketBy(buckets, "order_id").sortBy("order_id")
     .option("path", f"{root}/orders").mode("errorifexists").saveAsTable(o_name))
    (read_table(spark, data_dir, "order_lines").write.bucketBy(buckets, "order_id").sortBy("order_id")
     .option("path", f"{root}/lines").mode("errorifexists").saveAsTable(l_name))
    o, li = spark.table(o_name), spark.table(l_name)
    # The merge hint keeps the bucket-aligned sort-merge join even where a broadcast
    # would be chosen for a small side (a broadcast is an exchange of its own).
    return li.join(o.hint("merge"), "order_id").select("order_item_id", "order_id", "customer_id", "order_date",
                                         "product_id", "quantity")


def skew_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per product in the order lines, share of all lines, and hot keys."""
    return skew.key_profile(read_table(spark, data_dir, "order_lines"), "product_id")


def skew_salted_agg(spark: SparkSession, data_dir: str, salts: int = 4) -> DataFrame:
    """Line count and units per product, combined from ``salts`` partial groups per product."""
    lines = read_table(spark, data_dir, "order_lines")
    out = skew.salted_agg(lines, "product_id", "order_item_id",
                          {"line_count": ("count", "*"), "units": ("sum", "quantity")}, salts)
    return out.select("product_id", F.col("line_count").cast("long"), F.col("units").cast("long"))


def skew_salted_join(spark: SparkSession, data_dir: str, salts: int = 20) -> DataFrame:
    """Left join of order lines to products with each product spread over ``salts``."""
    lines = read_table(spark, data_dir, "order_lines").select("order_item_id", "product_id", "quantity")
    products = read_table(spark, data_dir, "products").select("product_id", "product_name", "category")
    out = skew.salted_join(lines, products, "product_id", "order_item_id", "left", salts)
    return out.select("order_item_id", "product_id", "quantity", "product_name", "category")
