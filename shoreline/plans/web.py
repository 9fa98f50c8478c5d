"""Records from landed answers of other web services: paged reviews, parcel tracking and partners' files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.plans.landing import CUSTOMER_COLUMNS, customer_records
from shoreline.session import scratch_path, stored
from shoreline.sources.tables import read_table

REVIEW = "struct<id:bigint, productId:bigint, customerId:bigint, rating:int, title:string, createdAt:string>"
SCAN = "struct<state:string, place:string, at:string>"
#: One record of a CSV text: anything up to a line break outside quotes.
CSV_RECORD = r'(?s)((?:[^"\\\n]++|\\.|"(?:[^"\\]++|\\.)*+"?)++)'


def utc_time(text):
    return F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")


def _answers(responses: DataFrame, endpoint: str, latest: bool) -> DataFrame:
    """Per address its last HTTP status, and the first (or ``latest``) body of a successful answer, if any."""
    good = F.when(F.col("http_status") == 200, F.struct("fetched_at", "response_id"))
    return responses.where(F.col("endpoint") == endpoint).groupBy("request_url").agg(
        F.max_by("http_status", F.struct("fetched_at", "response_id")).alias("status"),
        (F.max_by if latest else F.min_by)("body", good).alias("body"))


def followed_pages(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """All pages that are reached from each seed by following links: ``(seed, url, page_index)``.

    ``links`` has ``(url, next)``.  A round doubles the distance covered, by joining the pages found with
    links that jump as far as these pages reach; jumps are then joined to themselves.  So a feed
    of n pages takes about log2(n) rounds.  A page that a feed leads back to counts at its first place.
    """
    jumps = stored(links.where("next is not null").select("url", "next"), "links")
    found = stored(seeds.select(F.col("url").alias("seed"), "url", F.lit(0).alias("page_index")), "pages")
    reach, size = 1, found.count()
    while True:
        further = found.join(jumps, "url").select("seed", F.col("next").alias("url"), (F.col("page_index") + reach).alias("page_index"))
        found = stored(found.union(further).groupBy("seed", "url").agg(F.min("page_index").alias("page_index")), "pages")
        before, size = size, found.count()
        if size == before:
            return found
        jumps = stored(jumps.join(jumps.select(F.col("url").alias("next"), F.col("next").alias("beyond")), "next").select(
            "url", F.col("beyond").alias("next")), "links")
        reach *= 2


def follow_reviews(responses: DataFrame) -> DataFrame:
    """Reviews of every feed in the order of its pages, and where a feed broke off.

    A feed starts at an address with ``?feed=`` and goes on at each body's ``next``.  A page that
    failed or cannot be read gives one row with its outcome and no review.  A review repeated on a later page of
    its feed counts once.
    """
    pages = _answers(responses, "reviews", latest=False)
    body = F.from_json("body", f"results array<{REVIEW}>, next string, _damaged string", {"columnNameOfCorruptRecord": "_damaged"})
    pages = stored(pages.withColumn("b", body).select(
        F.col("request_url").alias("url"), F.when(F.col("body").isNull(), F.concat(F.lit("failed with "), "status")).when(
            F.col("b._damaged").isNotNull() | F.col("b.results").isNull(), "unreadable").otherwise("ok").alias("outcome"), "b.results", "b.next"), "answers")
    found = followed_pages(pages.select("url", F.when(F.col("outcome") == "ok", F.col("next")).alias("next")), pages.where("url like '%?feed=%'"))
    read = found.join(pages, "url", "left").withColumn("outcome", F.coalesce("outcome", F.lit("never answered")))
    rows = read.where("outcome = 'ok'").select("seed", "page_index", "url", "outcome", F.posexplode("results").alias("record_index", "r"))
    once = rows.groupBy("seed", F.coalesce(F.col("r.id").cast("string"), F.concat_ws(" ", "url", "record_index")).alias("k")).agg(
        F.min(F.struct("page_index", "record_index", "url", "outcome", "r")).alias("first")).select("seed", "first.*")
    broken = read.where("outcome <> 'ok'").select("seed", "page_index", "url", "outcome")
    return once.unionByName(broken, allowMissingColumns=True).select(
        F.col("seed").alias("feed_url"), "page_index", F.col("url").alias("page_url"), "outcome", "record_index", F.col("r.id").alias("review_id"),
        F.col("r.productId").alias("product_id"), F.col("r.customerId").alias("customer_id"), "r.rating", "r.title", utc_time(F.col("r.createdAt")).alias("created_at"))


def review_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow every cursor-paginated review feed from its first page and unwrap the reviews."""
    return follow_reviews(read_table(spark, data_dir, "web_responses"))


def track_orders(responses: DataFrame, orders: DataFrame) -> DataFrame:
    """Scans of each known order's parcel, from the latest answer of its tracking address."""
    answers = _answers(responses, "tracking", latest=True).where("body is not null")
    order = F.regexp_extract("request_url", r"/(\d+)$", 1).try_cast("bigint")
    scans = answers.select(order.alias("order_id"), F.posexplode(F.from_json("body", f"array<{SCAN}>")).alias("scan_index", "s"))
    return scans.join(orders.select("order_id"), "order_id", "left_semi").select("order_id", "scan_index", "s.state", "s.place", utc_time(F.col("s.at")).alias("scanned_at"))


def order_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcel scans of every order; an order whose request failed has none."""
    return track_orders(read_table(spark, data_dir, "web_responses"), read_table(spark, data_dir, "shop_orders"))


def copy_partner_customers(responses: DataFrame, out_dir: str) -> DataFrame:
    """Partners' customer files as JSON Lines under ``out_dir``, one record per row that fits its header.

    Columns are matched by name, so their order and further ones don't matter.  Line breaks inside
    quotes belong to their field.
    """
    files = _answers(responses, "files", latest=True).where("body is not null")
    lines = files.select(F.col("request_url").alias("file_path"), F.posexplode(F.regexp_extract_all("body", F.lit(CSV_RECORD), 1)).alias("at", "line"))
    lines = lines.select("file_path", F.lit(0).cast("long").alias("file_bytes"), F.lit(None).cast("timestamp_ntz").alias("modified_at"),
                         (F.col("at") + 1).alias("line_no"), "line")
    rows = customer_records(lines).select(F.col("file_path").alias("url"), "line_no", *CUSTOMER_COLUMNS)
    rows.write.option("ignoreNullFields", True).json(out_dir)
    return responses.sparkSession.read.schema(rows.schema).json(out_dir)


def partner_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy the customer files that partners offer at web addresses to JSON Lines."""
    return copy_partner_customers(read_table(spark, data_dir, "web_responses"), out_dir or scratch_path(spark, "partner_customers"))
