"""Data-quality checks over the landed shop tables.

Each job stacks the results of the generic checks in ``operators.quality`` for
the tables and columns the shop cares about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions.retail import LOYALTY_TIERS, ORDER_STATUSES
from shoreline.operators import quality as q
from shoreline.sources.tables import SHOP_TABLES, read_table


def dq_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per table, for reconciling loads."""
    return q.stack([q.row_count(read_table(spark, data_dir, t), t) for t in SHOP_TABLES])


def dq_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and percent for every column of every table."""
    return q.stack([q.null_profile(read_table(spark, data_dir, t), t) for t in SHOP_TABLES])


def dq_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored type of each column of each table, in column order."""
    return q.type_report(spark, {t: read_table(spark, data_dir, t) for t in SHOP_TABLES})


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values occurring more than once in tables meant to hold one row per key."""
    checks = [("shop_customers", "customer_id"), ("order_lines", "order_item_id"),
              ("sales_feed", "sales_id"), ("api_pages_raw", "response_id")]
    return q.stack([q.duplicate_keys(read_table(spark, data_dir, t), k, t) for t, k in checks])


def dq_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds, span and non-NULL count of the key date columns."""
    checks = [("shop_customers", "created_at"), ("shop_orders", "order_date"),
              ("staff", "hire_date"), ("sales_feed", "loaded_at")]
    return q.stack([q.date_range(read_table(spark, data_dir, t), c, t) for t, c in checks])


def dq_email_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid (contains '@'), invalid and missing emails per table."""
    tables = ["shop_customers", "staff", "customer_stage"]
    return q.stack([q.format_report(read_table(spark, data_dir, t), "email", t, F.col("email").contains("@"))
                    for t in tables])


def dq_bucket_skew(spark: SparkSession, data_dir: str, buckets: int = 60) -> DataFrame:
    """Rows and share per customer_id mod 60, as a hash-distributed warehouse would spread them."""
    return q.stack([q.bucket_skew(read_table(spark, data_dir, t), "customer_id", buckets, t)
                    for t in ("shop_customers", "shop_orders")])


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness and completeness of customers and staff."""
    return q.stack([
        q.scorecard(read_table(spark, data_dir, "shop_customers"), "customer_id",
                    ["customer_id", "first_name", "last_name", "created_at"], "shop_customers"),
        q.scorecard(read_table(spark, data_dir, "staff"), "employee_id",
                    ["employee_id", "first_name", "last_name", "hire_date"], "staff")])


def dq_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day of the sales landing: rows, distinct sale ids, files, first and last load."""
    s = read_table(spark, data_dir, "sales_feed")
    return s.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("sales_id").alias("distinct_sales_ids"),
        F.count_distinct("source_file").alias("files"), F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))


def _in_set(col, values) -> "F.Column":
    """Set membership ignoring case and trailing spaces (not leading ones)."""
    return F.upper(F.rtrim(col)).isin([v.upper() for v in values])


def dq_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the shop tables breaking the source database's NOT NULL, CHECK and length rules."""
    c = read_table(spark, data_dir, "shop_customers")
    p = read_table(spark, data_dir, "products")
    o = read_table(spark, data_dir, "shop_orders")
    li = read_table(spark, data_dir, "order_lines")
    return q.stack([
        q.rule_violations(c, "customer_id", {
            "email_not_null": F.col("email").isNotNull(),
            "tier_valid": _in_set(F.col("loyalty_tier"), LOYALTY_TIERS),
            "email_length": F.length("email") <= 150}, "shop_customers"),
        q.rule_violations(p, "product_id", {
            "price_nonneg": F.col("unit_price") >= 0, "stock_nonneg": F.col("stock_qty") >= 0,
            "category_not_null": F.col("category").isNotNull()}, "products"),
        q.rule_violations(o, "order_id", {
            "status_valid": _in_set(F.col("status"), ORDER_STATUSES),
            "discount_range": F.col("discount").between(0, 100)}, "shop_orders"),
        q.rule_violations(li, "order_item_id", {
            "quantity_positive": F.col("quantity") > 0, "price_not_null": F.col("unit_price").isNotNull(),
            "price_nonneg": F.col("unit_price") >= 0}, "order_lines"),
    ])


def dq_key_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary, unique and foreign key violations across the shop tables."""
    c = read_table(spark, data_dir, "shop_customers")
    s = read_table(spark, data_dir, "staff")
    d = read_table(spark, data_dir, "departments")
    p = read_table(spark, data_dir, "products")
    o = read_table(spark, data_dir, "shop_orders")
    li = read_table(spark, data_dir, "order_lines")

    def email_key(col):
        return F.upper(F.rtrim(col))

    return q.stack([
        q.repeated_values(c, F.col("customer_id"), "pk_customer"),
        q.repeated_values(li, F.col("order_item_id"), "pk_line"),
        q.repeated_values(c, email_key(F.col("email")), "uq_customer_email"),
        q.repeated_values(s, email_key(F.col("email")), "uq_staff_email"),
        q.orphans(o, "customer_id", c, "customer_id", "fk_order_customer"),
        q.orphans(o, "employee_id", s, "employee_id", "fk_order_employee"),
        q.orphans(li, "order_id", o, "order_id", "fk_line_order"),
        q.orphans(li, "product_id", p, "product_id", "fk_line_product"),
        q.orphans(s, "manager_id", s, "employee_id", "fk_staff_manager"),
        q.orphans(s, "department_id", d, "department_id", "fk_staff_department"),
    ])


# Landed sources and the column that stamps each row's arrival.
FRESHNESS_COLUMNS = (("sales_feed", "loaded_at"), ("customer_stage", "loaded_at"), ("api_pages_raw", "fetched_at"),
                     ("landing_lines", "modified_at"), ("product_history", "commit_timestamp"))


def dq_freshness(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01 00:00:00",
                 stale_hours: int = 48) -> DataFrame:
    """Per landed source: newest arrival, hours between it and ``as_of``, rows that arrived in
    the 24 hours before ``as_of``, and whether the source is stale (no arrival for
    ``stale_hours``)."""
    at = F.lit(as_of).cast("timestamp_ntz")
    parts = []
    for table, col in FRESHNESS_COLUMNS:
        t = read_table(spark, data_dir, table)
        c = F.col(col)
        agg = t.agg(F.max(c).alias("newest"),
                    F.count_if((c > F.timestamp_add("HOUR", F.lit(-24), at)) & (c <= at)).alias("rows_last_day"))
        # Microseconds between two time-zone-free timestamps (no session time zone involved).
        secs = F.timestamp_diff("MICROSECOND", F.col("newest"), at)
        parts.append(agg.select(
            F.lit(table).alias("source"), F.lit(col).alias("column_name"), "newest",
            F.round(secs / F.lit(3_600_000_000), 2).cast("double").alias("hours_since"), "rows_last_day",
            (secs > F.lit(stale_hours * 3_600_000_000)).alias("is_stale")))
    return q.stack(parts)
