"""Customer master-data cleaning: one clean row per customer, accounts of one person, and a comparison of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions.retail import distinct_customers
from shoreline.functions.text import clean_email, clean_name, clean_tier, nfc
from shoreline.operators.graph import components, shared_value_edges
from shoreline.session import stored
from shoreline.sources.tables import read_table


def clean_customers(customers: DataFrame) -> DataFrame:
    c = distinct_customers(customers, "customer_id", "first_name", "last_name", "email", "city", "country",
                           "loyalty_tier")
    return c.select("customer_id", *[clean_name(F.col(x)).alias(x) for x in ("first_name", "last_name")],
                    clean_email(F.col("email")).alias("email"),
                    *[clean_name(F.col(x)).alias(x) for x in ("city", "country")],
                    clean_tier(F.col("loyalty_tier")).alias("loyalty_tier"))


def customer_dedupe_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per customer: trimmed NFC names, normalised email and tier."""
    return clean_customers(read_table(spark, data_dir, "shop_customers"))


def duplicate_email_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised emails held by two or more distinct customers, with their sorted ids.

    Pairs (email, customer) are de-duplicated first (partial aggregation), so
    repeated rows never count as a duplicate.
    """
    c = read_table(spark, data_dir, "shop_customers").select(
        "customer_id", clean_email(F.col("email")).alias("email")).filter(F.col("email").isNotNull())
    pairs = c.dropDuplicates(["email", "customer_id"])
    g = pairs.groupBy("email").agg(F.count(F.lit(1)).alias("customer_count"),
                                   F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
    return g.filter(F.col("customer_count") >= 2).select("email", "customer_ids", "customer_count")


def reconcile(shop: DataFrame, stage: DataFrame) -> DataFrame:
    """Customers that only one of the two sources has, or whose name, email or country differ.

    Of the warehouse's snapshots the latest counts.  Case, surrounding spaces and the Unicode form of
    accents don't matter, and a missing value equals an empty one.
    """
    def same_form(column):
        return nfc(F.lower(F.trim(F.coalesce(column, F.lit("")))))

    name = F.concat_ws(" ", F.trim("first_name"), F.trim("last_name"))
    ours = shop.select("customer_id", same_form(name).alias("name"), same_form(F.col("email")).alias("email"),
                       same_form(F.col("country")).alias("country")).distinct()
    last = stage.select(F.max("load_date")).scalar()
    latest = stage.where(F.col("load_date") == last).groupBy("customer_id").agg(
        F.max_by(F.struct("customer_name", "email", "country"), "loaded_at").alias("r"))
    theirs = latest.select("customer_id", *(same_form(F.col(f"r.{c}")).alias(f"their_{n}") for c, n in (
        ("customer_name", "name"), ("email", "email"), ("country", "country"))))
    both = ours.withColumn("ours", F.lit(True)).join(theirs.withColumn("theirs", F.lit(True)), "customer_id", "full")
    differs = {c: F.col(c) != F.col(f"their_{c}") for c in ("name", "email", "country")}
    finding = F.when(F.col("theirs").isNull(), "missing_in_warehouse").when(F.col("ours").isNull(), "missing_in_shop").when(
        differs["name"] | differs["email"] | differs["country"], "different")
    return both.select("customer_id", finding.alias("finding"), *(test.alias(f"{c}_differs") for c, test in differs.items())).where("finding is not null")


def customer_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is missing in the shop or in the warehouse's latest snapshot, and whose data differ."""
    return reconcile(read_table(spark, data_dir, "shop_customers"), read_table(spark, data_dir, "customer_stage"))


def identity_groups(shop: DataFrame, stage: DataFrame) -> DataFrame:
    """Accounts of one person: linked by a shared email or phone, directly or through other accounts."""
    accounts = shop.select("customer_id").distinct()
    staged = stage.select("customer_id", "email").join(accounts, "customer_id", "left_semi")
    emails = shop.select("customer_id", "email").union(staged).distinct().select("customer_id", clean_email(F.col("email")).alias("value"))
    phones = shop.select("customer_id", F.concat(F.lit("tel "), F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit(""))).alias("value"))
    shared = stored(emails.union(phones).where("value is not null").distinct(), "contacts")
    found = stored(components(shared_value_edges(shared, "customer_id", "value")), "persons")
    sizes = found.groupBy("component").agg(F.count("*").alias("group_size"))
    return found.join(sizes, "component").select(F.col("node").alias("customer_id"), F.col("component").alias("person_id"), "group_size")


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer accounts that belong to one person."""
    return identity_groups(read_table(spark, data_dir, "shop_customers"), read_table(spark, data_dir, "customer_stage"))
