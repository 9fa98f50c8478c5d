"""What customers buy: products together, changes between baskets, cohorts, units by country, and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions.exact import ratio_half_up
from shoreline.functions.retail import distinct_lines, not_cancelled
from shoreline.operators.windows import ordered_sequence
from shoreline.session import scratch_path
from shoreline.sources.tables import read_table

#: Products of one order that a task pairs with all others of that order at a time.
PAIRED_PRODUCTS = 200


def frequent_pairs(lines: DataFrame, min_orders: int = 2, block: int = PAIRED_PRODUCTS) -> DataFrame:
    """Pairs of products that are together in at least ``min_orders`` orders, with their lift.

    Products in fewer orders can be in no such pair and are dropped before pairing.  The
    products of a very large order are dealt into blocks, each paired with the whole
    order by a task of its own.
    """
    spark = lines.sparkSession
    items = lines.select("order_id", "product_id").repartition("order_id").distinct()
    path = scratch_path(spark, "order_products")
    items.write.parquet(path)
    items = spark.read.schema(items.schema).parquet(path)
    n = items.select(F.count_distinct("order_id")).scalar()
    frequent = items.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    items = items.join(frequent, "product_id")
    blocks = items.groupBy("order_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("size"))
    items = items.join(blocks.where("size > 1").drop("size"), "order_id")
    one = items.select("order_id", F.expr("cast(pmod(xxhash64(product_id), blocks) as int)").alias("block"),
                       F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    other = items.select("order_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                         F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    pairs = one.join(other, ["order_id", "block"]).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b", "orders_a", "orders_b").agg(F.count("*").alias("orders_together"))
    lift = F.col("orders_together").cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.where(F.col("orders_together") >= min_orders).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    """Pairs of products that customers buy in the same order, with how much more often than chance."""
    return frequent_pairs(read_table(spark, data_dir, "order_lines"), min_orders)


def changed_baskets(orders: DataFrame, lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """Per order with lines, the products bought again, added and left out since the customer's previous order."""
    products = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    baskets = orders.select("order_id", "customer_id", "order_date").join(products, "order_id")
    baskets = baskets.withColumn("basket", F.struct("order_id", "products"))
    seen = ordered_sequence(baskets, ["order_date", "order_id"], ("customer_id",), lag_col="basket", lags=1, prefix="b", buckets=buckets)
    now, before = F.col("products"), F.coalesce(F.col("b_lag1.products"), F.array().cast("array<bigint>"))
    return seen.select("order_id", "customer_id", F.col("b_lag1.order_id").alias("prev_order_id"),
                       F.sort_array(F.array_intersect(now, before)).alias("bought_again"),
                       F.sort_array(F.array_except(now, before)).alias("added"),
                       F.sort_array(F.array_except(before, now)).alias("left_out"))


def basket_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, which products the customer bought again, added or left out since their previous one."""
    return changed_baskets(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_lines"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of the first order and month since, how many of the cohort ordered.

    A customer's months are collected as bits of an array of 32-month words, which merge in any
    order.  So the orders of a busy customer are reduced before the only shuffle by customer,
    and a customer costs a few numbers whatever they order.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    dated = orders.select("customer_id", month.alias("m"))
    last = dated.agg(F.max("m")).scalar()
    words = dated.groupBy("customer_id", F.floor(F.col("m") / 32).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(m % 32 as int)))").alias("bits"))
    months = F.filter(F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: F.when(
        F.getbit("bits", i) == 1, (F.col("word") * 32 + i).cast("int"))), lambda m: m.isNotNull())
    customers = words.groupBy("customer_id").agg(F.flatten(F.collect_list(months)).alias("months"))
    active = customers.select(F.array_min("months").alias("cohort"), F.explode("months").alias("m"))
    counts = active.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since")).agg(F.count("*").alias("active_customers"))
    sizes = counts.where("months_since = 0").select("cohort", F.col("active_customers").alias("cohort_size"))
    grid = sizes.select("cohort", "cohort_size", F.explode(F.sequence(F.lit(0), last - F.col("cohort"))).alias("months_since"))
    found = grid.join(counts, ["cohort", "months_since"], "left").fillna(0, ["active_customers"])
    name = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return found.select(name.alias("cohort_month"), F.col("months_since").cast("int").alias("months_since"), "cohort_size", "active_customers",
                        ratio_half_up(F.col("active_customers") * 100, F.col("cohort_size"), 0, 2, 5).alias("retention_pct"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of each customer's first order, the share of these customers ordering again in each later month."""
    return cohort_retention(read_table(spark, data_dir, "shop_orders"))


def category_columns(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per shipping country, one column per category of the catalog.

    Countries and categories are compared trimmed and in any case.  Products without a category and
    lines of unknown products count as ``Uncategorised``.  Units are summed per country and category
    first; the categories found then become the columns.
    """
    def tidy(column: str):
        return F.initcap(F.trim(F.regexp_replace(column, r"\s+", " ")))

    named = products.select("product_id", tidy("category").alias("category"))
    units = distinct_lines(lines).join(orders.select("order_id", tidy("shipping_country").alias("shipping_country")), "order_id").groupBy(
        "shipping_country", "product_id").agg(F.sum("quantity").alias("units"))
    units = units.join(named, "product_id", "left").groupBy("shipping_country", F.coalesce("category", F.lit("Uncategorised")).alias("category")).agg(
        F.sum("units").alias("units")).checkpoint()
    every = named.where("category is not null").select("category").union(units.select("category")).distinct()
    categories = sorted(r["category"] for r in every.collect())  # a catalog's categories are few: they are columns
    return units.groupBy("shipping_country").pivot("category", categories).agg(F.sum("units")).fillna(0).orderBy("shipping_country")


def country_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per shipping country, with one column for each product category found in the catalog."""
    return category_columns(*(read_table(spark, data_dir, t) for t in ("shop_orders", "order_lines", "products")))


def forecast_units(products: DataFrame, orders: DataFrame, lines: DataFrame, month: str) -> DataFrame:
    """Units that each product on sale is expected to sell in ``month`` ('yyyy-MM'), from earlier orders alone.

    A single product sells too little for its own seasons to show.  So its mean month of the
    last year is scaled by the season of the whole shop: what all products sold in the same month a year
    earlier, relative to their mean month of that year.
    """
    start = F.lit(f"{month}-01").cast("date")
    ago = F.months_between(start, F.trunc("order_date", "month")).cast("int")
    known = orders.where(not_cancelled(F.col("status")) & (F.col("order_date") < start.cast("timestamp_ntz"))).select("order_id", ago.alias("ago"))
    sold = distinct_lines(lines).join(known.where(F.col("ago") <= 18), "order_id").groupBy("product_id", "ago").agg(F.sum("quantity").alias("units")).checkpoint()
    # The twelve months around the same month a year earlier.
    around = sold.agg(F.sum(F.when(F.col("ago") == 12, F.col("units"))).alias("same"), (F.sum(F.when(F.col("ago") > 6, F.col("units"))) / 12).alias("mean"))
    season = around.select(F.when(F.col("mean") > 0, F.coalesce(F.col("same"), F.lit(0)) / F.col("mean")).otherwise(1.0)).scalar()
    level = sold.where(F.col("ago") <= 12).groupBy("product_id").agg((F.sum("units") / 12).alias("level"))
    return products.where(~F.col("is_discontinued")).select("product_id").join(level, "product_id", "left").select(
        "product_id", F.greatest(F.coalesce(F.col("level") * season, F.lit(0.0)), F.lit(0.0)).alias("expected_units"))


def product_demand_forecast(spark: SparkSession, data_dir: str, month: str = "2024-06") -> DataFrame:
    """Forecast each product's sales for a coming month, seasons included, so that stock can be reordered in time."""
    return forecast_units(*(read_table(spark, data_dir, t) for t in ("products", "shop_orders", "order_lines")), month)
