"""Product catalog history: time travel, restore, retention, change feed and merges.

The change log (product_history) plays the role of a versioned table's log:
state at a version or instant, restore as a new version, pruning of superseded
rows, and merges of the latest catalog into the products table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.operators import history as hist
from shoreline.operators.mutate import merge
from shoreline.session import scratch_path
from shoreline.sources.tables import read_table

KEY = "product_id"
PAYLOAD = ["product_name", "category", "unit_price", "stock_qty"]


def _history(spark, data_dir) -> DataFrame:
    # Identical repeated change rows count once.
    return read_table(spark, data_dir, "product_history").distinct()


def product_as_of_version(spark: SparkSession, data_dir: str, version: int = 120) -> DataFrame:
    """The catalog as it stood at ``version`` of its change log."""
    return hist.state_as_of(_history(spark, data_dir), KEY, PAYLOAD, version=version)


def product_as_of_timestamp(spark: SparkSession, data_dir: str, at: str = "2023-03-01 00:00:00") -> DataFrame:
    """The catalog as it stood at instant ``at``."""
    return hist.state_as_of(_history(spark, data_dir), KEY, PAYLOAD, timestamp=at)


def product_changes_since(spark: SparkSession, data_dir: str, start_version: int = 200) -> DataFrame:
    """The change feed from ``start_version`` onward."""
    h = read_table(spark, data_dir, "product_history")
    return h.filter(F.col("commit_version") >= start_version).distinct().select(
        KEY, *PAYLOAD, "change_type", "commit_version", "commit_timestamp")


def product_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per version with its time and change counts."""
    return hist.summary(read_table(spark, data_dir, "product_history"))


def product_history_retention(spark: SparkSession, data_dir: str, cutoff: str | None = None,
                              retain_hours: int = 168) -> DataFrame:
    """Prune rows superseded before ``cutoff`` (default: latest commit minus 168 hours)."""
    h = read_table(spark, data_dir, "product_history")
    if cutoff is None:
        latest = h.agg(F.max("commit_timestamp")).scalar()
        cut = F.timestamp_add("HOUR", F.lit(-retain_hours), latest)
    else:
        cut = F.lit(cutoff).cast("timestamp_ntz")
    return hist.prune(h, KEY, PAYLOAD, cut).select(KEY, *PAYLOAD, "change_type", "commit_version",
                                                   "commit_timestamp")


def product_restore_version(spark: SparkSession, data_dir: str, version: int = 60,
                            log_dir: str | None = None) -> DataFrame:
    """Make the catalog of ``version`` current again, as change rows of a new version.

    The new rows are appended to ``log_dir`` (default: a fresh folder under the shared
    checkpoint root) and returned.
    """
    h = _history(spark, data_dir)
    top = h.agg(F.max("commit_version")).scalar()
    old = hist.state_as_of(h, KEY, PAYLOAD, version=version)
    current = hist.state_as_of(h, KEY, PAYLOAD, version=top)
    rows = hist.changes_between(current, old, KEY, PAYLOAD, PAYLOAD)
    rows = rows.select(KEY, *PAYLOAD, "change_type", (top + F.lit(1)).cast("bigint").alias("commit_version"))
    target = log_dir or scratch_path(spark, "product_history_restore")
    (rows.withColumn("commit_timestamp", F.localtimestamp())
     .write.mode("append").parquet(target))
    return spark.read.parquet(target).filter(F.col("commit_version") == top + 1).select(
        KEY, *PAYLOAD, "change_type", "commit_version")


def _latest_source(h: DataFrame) -> DataFrame:
    """Per product, its row of the highest version (insert or post-image first); deletes dropped."""
    return hist.state_as_of(h, KEY, PAYLOAD, keep_meta=True)


def merge_product_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """MERGE the latest catalog changes into products: update price and stock, insert new ids.

    Raises when several source rows match one product.  The new state is written to
    ``out_dir`` (default: a fresh shared folder) and read back.
    """
    products = read_table(spark, data_dir, "products")
    src = _latest_source(_history(spark, data_dir))
    new = merge(products, src, [KEY], update_set={"unit_price": "unit_price", "stock_qty": "stock_qty"},
                insert_values={"product_name": "product_name", "category": "category",
                               "unit_price": "unit_price", "stock_qty": "stock_qty",
                               "reorder_level": F.lit(10), "is_discontinued": F.lit(False),
                               "created_at": "commit_timestamp"})
    target = out_dir or scratch_path(spark, "products_merged")
    new.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def stock_feed_merge(spark: SparkSession, data_dir: str, from_version: int = 200,
                     to_version: int = 239) -> DataFrame:
    """Apply a stock feed keyed by product name; delete discontinued products it does not mention."""
    h = read_table(spark, data_dir, "product_history")
    feed = (h.filter(F.col("change_type").isin("insert", "update_postimage")
                     & F.col("commit_version").between(from_version, to_version))
            .groupBy("product_name")
            .agg(F.max_by("stock_qty", F.struct("commit_version", "stock_qty")).alias("stock_qty")))
    products = read_table(spark, data_dir, "products").select(KEY, "product_name", "stock_qty", "is_discontinued")
    return merge(products, feed, ["product_name"], update_set={"stock_qty": "stock_qty"},
                 insert_values=None, delete_not_matched_by_source=F.col("is_discontinued"),
                 check_unique=False).select(KEY, "product_name", "stock_qty", "is_discontinued")


def stock_by_day(history: DataFrame) -> DataFrame:
    """Products, units and value in stock at the end of every day, per category.

    Only the last change of a product on a day counts.  It adds the product to its category from
    that day on and takes it off when the next change comes; summing these changes over the
    calendar gives each day's stock without writing the catalog out per day.
    """
    day = F.to_date("commit_timestamp")
    cols = ["category", "stock_qty", "unit_price", "change_type"]
    last = history.where(F.col("change_type").isin(*hist.STATE_TYPES)).groupBy(KEY, day.alias("day")).agg(
        F.max_by(F.struct(*cols), hist.order_key()).alias("r"))
    # A product has at most one row per calendar day.
    listed = last.withColumn("until", F.lead("day").over(Window.partitionBy(KEY).orderBy("day"))).where("r.change_type <> 'delete'")
    units = F.col("r.stock_qty").cast("long")
    held = listed.select("day", "until", "r.category", F.lit(1).cast("long").alias("products"), units.alias("units"),
                         (units * F.col("r.unit_price")).cast("decimal(24,2)").alias("value"))
    sums = ["products", "units", "value"]
    changes = held.select("category", "day", *sums).union(held.where("until is not null").select("category", "until", *(-F.col(c) for c in sums)))
    changes = changes.groupBy("category", "day").agg(*(F.sum(c).alias(c) for c in sums))
    first = changes.groupBy("category").agg(F.min("day").alias("a"))
    last_day = history.select(F.max(day)).scalar()
    grid = first.select("category", F.explode(F.sequence(F.col("a"), last_day)).alias("day"))
    so_far = Window.partitionBy("category").orderBy("day")
    every = grid.join(changes, ["category", "day"], "left").select("day", "category", *(F.sum(c).over(so_far).alias(c) for c in sums))
    return every.where("products > 0").select(F.col("day").alias("stock_day"), "category", "products", "units",
                                              F.col("value").cast("decimal(24,2)").alias("stock_value"))


def inventory_value_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, units and value of the stock at the end of every day, per category."""
    return stock_by_day(_history(spark, data_dir))
