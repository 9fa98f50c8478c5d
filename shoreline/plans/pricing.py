"""Prices over time: what the catalog asked when an order came in, and each product's lows and highs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions.retail import distinct_lines
from shoreline.operators.asof import as_of_join
from shoreline.operators.history import STATE_TYPES, order_key
from shoreline.operators.windows import ordered_sequence
from shoreline.sources.tables import read_table


def catalog_prices(lines: DataFrame, orders: DataFrame, history: DataFrame, buckets: int | None = None) -> DataFrame:
    """Each order line of a known order with the catalog price in force when it was ordered."""
    sold = distinct_lines(lines.select("order_item_id", "order_id", "product_id", "unit_price")).join(
        orders.select("order_id", "order_date"), "order_id")
    changes = history.where(F.col("change_type").isin(*STATE_TYPES))
    listed = F.col("change_type") != "delete"
    state = {"catalog_price": F.when(listed, F.col("unit_price")), "catalog_version": F.when(listed, F.col("commit_version"))}
    found = as_of_join(sold, changes, "product_id", "order_date", "commit_timestamp", order_key(),
                       state, "order_item_id", buckets)
    return found.select("order_item_id", "order_id", "product_id", "order_date", "unit_price", "catalog_price", "catalog_version",
                        (F.col("unit_price") - F.col("catalog_price")).cast("decimal(11,2)").alias("price_gap"))


def order_line_catalog_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line's price beside the catalog price at the time of the order, to find lines sold off-list.

    A product that was not in the catalog then has no catalog price.  Later changes of the
    catalog never alter a row.
    """
    return catalog_prices(*(read_table(spark, data_dir, t) for t in ("order_lines", "shop_orders", "product_history")))


def price_lows(history: DataFrame, buckets: int | None = None) -> DataFrame:
    """Price changes of each product with its lowest and highest price so far."""
    prices = history.where(F.col("change_type").isin("insert", "update_postimage")).select(
        "product_id", "commit_version", "change_type", "commit_timestamp", "unit_price").distinct()
    # The first of the lowest prices so far: a price that equals an earlier low is no new one.
    low = F.struct("unit_price", "commit_version", "change_type")
    seen = ordered_sequence(prices.withColumn("_low", low), ["commit_version", "change_type"], ("product_id",),
                            lag_col="unit_price", lags=1, running={"low": ("min", "_low"), "high": ("max", "unit_price")},
                            prefix="p", buckets=buckets)
    first = F.col("p_pos") == 1
    return seen.where(first | (F.col("unit_price") != F.col("p_lag1"))).select(
        "product_id", "commit_version", "change_type", "commit_timestamp", F.col("p_lag1").alias("old_price"), "unit_price",
        F.col("p_low.unit_price").alias("lowest_price"), F.col("p_high").alias("highest_price"),
        (~first & (F.col("p_low") == F.col("_low"))).alias("is_new_low"))


def product_price_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price changes of every catalog product with its lowest and highest price so far, to back
    claims such as 'lowest price ever'.  A product that was delisted goes on with its history."""
    return price_lows(read_table(spark, data_dir, "product_history"))
