"""Jobs over landed API responses: flattening, upserts, watermarks and the paged reader."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.operators.mutate import upsert_all
from shoreline.session import path_exists, scratch_path
from shoreline.sources import api as A
from shoreline.sources import http as H
from shoreline.sources.tables import read_table


def _raw(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "api_pages_raw")


# -- countries ----------------------------------------------------------------------

def normalized_countries(raw: DataFrame) -> DataFrame:
    """One flat row per country (latest landing per common name), defaults for missing fields."""
    recs = A.landed_records(raw, "countries")
    p = F.from_json(F.col("rec"), A.COUNTRY_SCHEMA)
    common = F.coalesce(p["name"]["common"], F.lit(""))
    latest = A.latest_per(recs, common, p)
    r, rec = F.col("r.p"), F.col("r.rec")

    def text(field):
        return F.when(A.present(rec, field), r[field]).otherwise(F.lit(""))

    return latest.select(
        F.col("_key").alias("common_name"),
        F.coalesce(r["name"]["official"], F.lit("")).alias("official_name"),
        F.get(r["capital"], 0).alias("capital"),
        text("region").alias("region"), text("subregion").alias("subregion"),
        F.coalesce(r["population"], F.lit(0)).cast("bigint").alias("population"),
        F.coalesce(r["area"], F.lit(0.0)).cast("double").alias("area"),
        F.coalesce(F.array_join(F.map_values(r["languages"]), ", "), F.lit("")).alias("languages"),
        F.coalesce(F.array_join(F.map_keys(r["currencies"]), ", "), F.lit("")).alias("currencies"),
        F.col("r.p.languages").alias("_languages"))


def api_normalize_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed country records, one row each, with defaults for missing fields."""
    return normalized_countries(_raw(spark, data_dir)).drop("_languages")


def country_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country and spoken language."""
    c = normalized_countries(_raw(spark, data_dir))
    return c.select("common_name", F.explode("_languages").alias("language_code", "language"))


def report_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: countries, population in millions (1 place) and mean area (0 places)."""
    c = api_normalize_countries(spark, data_dir)
    return c.groupBy("region").agg(
        F.count(F.lit(1)).alias("country_count"),
        F.round(F.sum("population").cast("decimal(38,0)") / F.lit(1000000), 1).cast("double").alias("total_population_m"),
        F.round(F.avg("area"), 0).alias("avg_area_km2"))


def top_populous_countries(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most populous countries, population with thousands separators."""
    c = api_normalize_countries(spark, data_dir).filter(F.col("population") > 0)
    top = c.orderBy(F.col("population").desc(), F.col("common_name").asc()).limit(n)
    w = Window.orderBy(F.col("population").desc(), F.col("common_name").asc())
    return top.select(F.row_number().over(w).alias("rank"), "common_name", "region",
                      F.format_number("population", 0).alias("population_text"), "capital")


# -- users and posts --------------------------------------------------------------------

def api_users_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed user records, address included; one row per user id."""
    recs = A.landed_records(_raw(spark, data_dir), "users")
    p = F.from_json(F.col("rec"), A.USER_SCHEMA)
    latest = A.latest_per(recs.filter(p["id"].isNotNull()), p["id"], p)
    r = F.col("r.p")
    return latest.select(F.col("_key").alias("id"), *[r[c].alias(c) for c in
                                                      ("name", "username", "email", "phone", "website")],
                         *[r["address"][c].alias(c) for c in ("street", "suite", "city", "zipcode")])


def _post_records(raw: DataFrame) -> DataFrame:
    recs = A.landed_records(raw, "posts")
    p = F.from_json(F.col("rec"), A.POST_SCHEMA)
    return recs.select("response_id", "record_index", "fetched_at", p.alias("p")).filter(F.col("p.id").isNotNull()) \
        .select("response_id", "record_index", "fetched_at", F.col("p.id").alias("id"),
                F.col("p.userId").alias("user_id"), F.col("p.title").alias("title"), F.col("p.body").alias("body"),
                F.to_timestamp_ntz(F.regexp_replace(F.col("p.updatedAt"), "Z$", "")).alias("updated_at"))


def latest_posts(raw: DataFrame) -> DataFrame:
    """Per post id, the record from the latest response."""
    r = _post_records(raw)
    g = r.groupBy("id").agg(F.max_by(F.struct("user_id", "title", "body", "updated_at", "fetched_at"),
                                     F.struct("fetched_at", "response_id", "record_index")).alias("r"))
    return g.select("id", "r.user_id", "r.title", "r.body", "r.updated_at", "r.fetched_at")


def api_posts_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None, runs: int = 2) -> DataFrame:
    """Upsert landed posts into a posts table by id (whole record); re-running changes nothing.

    The first run creates the table; each run writes the merged state to a new
    version folder and reads it back.
    """
    root = table_dir or scratch_path(spark, "posts")
    source = latest_posts(_raw(spark, data_dir))
    current = None
    for run in range(runs):
        merged = upsert_all(current, source, ["id"])
        merged.write.mode("errorifexists").parquet(f"{root}/v{run}")
        current = spark.read.parquet(f"{root}/v{run}")
    return current


def api_incremental_watermark(spark: SparkSession, data_dir: str,
                              run_cutoffs: tuple[str, ...] = ("2024-11-05", "2024-11-12"),
                              state_dir: str | None = None) -> DataFrame:
    """Fetch post records updated since the stored mark, append them, then advance the mark.

    Run i sees the responses fetched before ``run_cutoffs[i]``.  The mark (epoch when
    absent) is written only after a successful append; a run with nothing new skips
    the write.
    """
    root = state_dir or scratch_path(spark, "posts_increment")
    posts = _post_records(_raw(spark, data_dir))
    for run_no, cutoff in enumerate(run_cutoffs, start=1):
        mark = _read_mark(spark, f"{root}/mark") or "1970-01-01 00:00:00"
        seen = posts.filter(F.col("fetched_at") < F.lit(cutoff).cast("timestamp_ntz"))
        new = seen.filter(F.col("updated_at") > F.lit(mark).cast("timestamp_ntz"))
        one = new.groupBy("id").agg(F.max_by(F.struct("title", "updated_at"),
                                             F.struct("updated_at", "fetched_at")).alias("r"))
        batch = one.select(F.lit(run_no).alias("run_no"), "id", "r.title", "r.updated_at").checkpoint(eager=True)
        if batch.isEmpty():
            continue
        batch.write.mode("append").parquet(f"{root}/posts")
        hi = batch.agg(F.max("updated_at")).first()[0]
        spark.createDataFrame([(hi,)], "mark timestamp_ntz").write.mode("append").parquet(f"{root}/mark")
    if path_exists(spark, f"{root}/posts"):
        return spark.read.parquet(f"{root}/posts")
    return spark.createDataFrame([], "run_no int, id bigint, title string, updated_at timestamp_ntz")


def _read_mark(spark, path):
    if not path_exists(spark, path):
        return None
    hi = spark.read.parquet(path).agg(F.max("mark")).first()[0]
    # Marks are appended, never rewritten; the newest is the largest.
    return hi.isoformat(sep=" ") if hi is not None else None


# -- paged reading -------------------------------------------------------------------------

def page_answers(raw: DataFrame, max_retries: int = 3) -> DataFrame:
    """Per requested page: the body a reader gets when replaying its landed responses.

    A URL's responses answer successive attempts in fetched_at order (the last one
    repeating).  429 and 5xx are retried up to ``max_retries`` times; another non-200
    status stops the page.  NULL body: the page failed.
    """
    w = Window.partitionBy("request_url").orderBy("fetched_at", "response_id")
    r = raw.withColumn("attempt", F.row_number().over(w))
    retryable = F.col("http_status").isin(*sorted(H.RETRY_STATUSES))
    g = r.filter(F.col("attempt") <= max_retries + 1).groupBy("endpoint", "feed", "page_no", "request_url").agg(
        F.min(F.when(F.col("http_status") == 200, F.col("attempt"))).alias("ok_at"),
        F.min(F.when((F.col("http_status") != 200) & ~retryable, F.col("attempt"))).alias("stop_at"),
        F.min_by(F.col("body"), F.when(F.col("http_status") == 200, F.col("attempt"))).alias("ok_body"))
    used = F.col("ok_at").isNotNull() & (F.col("stop_at").isNull() | (F.col("ok_at") < F.col("stop_at")))
    return g.select("endpoint", "feed", "page_no", "request_url", F.when(used, F.col("ok_body")).alias("body"))


def read_pages(raw: DataFrame, max_retries: int = 3) -> tuple[DataFrame, DataFrame]:
    """Pages each feed's reader gets from page 1 until an empty or a missing one, and the bodies
    that are not JSON arrays (quarantine).  A page that failed every retry has no body; reading
    goes on with the next."""
    pages = page_answers(raw, max_retries)
    elems = A.body_elements(F.col("body"))
    pages = pages.withColumn("elems", elems)
    w = Window.partitionBy("endpoint", "feed").orderBy("page_no")
    pages = pages.withColumn("expected", F.row_number().over(w))
    stop = F.coalesce(F.size("elems") == 0, F.lit(False)) | (F.col("page_no") != F.col("expected"))
    ends = pages.groupBy("endpoint", "feed").agg(
        F.min(F.when(stop, F.col("expected"))).alias("stop_page"))
    read = pages.join(ends, ["endpoint", "feed"]).filter(
        F.col("stop_page").isNull() | (F.col("page_no") <= F.col("stop_page")))
    read = read.filter(F.col("page_no") == F.col("expected"))
    bad = read.filter(F.col("body").isNotNull() & F.col("elems").isNull()).select("endpoint", "feed", "page_no",
                                                                                  "request_url", "body")
    return read, bad


def api_page_reader(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Read every feed from page 1 until an empty page, retrying throttled and failed calls.

    Unreadable bodies go to ``quarantine_dir``, and pages that failed every retry to the
    folder of that name with ``-failed`` added.
    """
    read, bad = read_pages(_raw(spark, data_dir))
    target = quarantine_dir or scratch_path(spark, "api_quarantine")
    bad.write.mode("append").parquet(target)
    failed = read.where("body is null").select("endpoint", "feed", "page_no", "request_url")
    failed.write.mode("append").parquet(f"{target}-failed")
    rec = read.select("endpoint", "feed", "page_no", F.posexplode("elems").alias("record_index", "rec"))
    return rec.select("endpoint", "feed", "page_no", F.col("record_index").cast("int"),
                      F.get_json_object("rec", "$.id").try_cast("bigint").alias("record_id"))


def _retry_batches(batches, max_retries=3):
    for pdf in batches:
        out = []
        for url, statuses, bodies in zip(pdf["request_url"], pdf["statuses"], pdf["bodies"]):
            transport = H.ReplayTransport({url: [H.Response(int(s), b) for s, b in zip(statuses, bodies)]})
            res = H.fetch_with_retry(transport, url, max_retries=max_retries, sleep=lambda s: None)
            out.append((url, res.status, res.attempts, res.outcome))
        yield pd.DataFrame(out, columns=["request_url", "status", "attempts", "outcome"])


def api_retry_fetch(spark: SparkSession, data_dir: str, concurrency: int = 8) -> DataFrame:
    """Fetch every landed request URL through the retry policy, on executors.

    Each URL's landed responses (a handful of attempts) form its replay transport;
    ``concurrency`` partitions bound the requests in flight.
    """
    raw = _raw(spark, data_dir)
    per_url = raw.groupBy("endpoint", "feed", "page_no", "request_url").agg(
        F.sort_array(F.collect_list(F.struct("fetched_at", "response_id", "http_status", "body"))).alias("a"))
    req = per_url.select("endpoint", "feed", "page_no", "request_url",
                         F.col("a.http_status").alias("statuses"), F.col("a.body").alias("bodies"))
    fetched = req.select("request_url", "statuses", "bodies").repartition(concurrency).mapInPandas(
        _retry_batches, "request_url string, status int, attempts int, outcome string")
    return req.select("endpoint", "feed", "page_no", "request_url").join(fetched, "request_url")


# -- whole documents ----------------------------------------------------------------

def json_documents(responses: DataFrame) -> DataFrame:
    """Adds ``records``, the objects of a body that is a valid JSON array of objects, else NULL.

    The body is parsed as the only element of an array, so text after its end makes it invalid.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    only = F.try_variant_get(whole, "$", "array<variant>")
    records = F.when(F.size(only) == 1, F.try_variant_get(F.get(only, F.lit(0)), "$", "array<variant>"))
    objects = F.forall("records", lambda r: F.schema_of_variant(r).startswith("OBJECT"))
    return responses.withColumn("records", records).withColumn("records", F.when(objects, F.col("records")))


def load_post_documents(raw: DataFrame, damaged_dir: str) -> DataFrame:
    """Typed records of whole post documents; damaged documents stay whole and are also written
    to ``damaged_dir`` with the address they came from."""
    posts = json_documents(raw.where("endpoint = 'posts' and http_status = 200").select("response_id", "request_url", "body"))
    posts.where("records is null").select("response_id", "request_url", "body").write.mode("append").parquet(damaged_dir)
    good = posts.where("records is not null").select("response_id", F.posexplode("records").alias("record_index", "r"))

    def field(name: str, kind: str):
        return F.try_variant_get("r", f"$.{name}", kind)

    time = F.regexp_replace(field("updatedAt", "string"), "Z$", "").try_cast("timestamp_ntz")
    typed = good.select("response_id", "record_index", field("id", "bigint").alias("id"), field("userId", "bigint").alias("user_id"),
                        field("title", "string").alias("title"), time.alias("updated_at"), F.lit(None).cast("string").alias("corrupt_record"))
    damaged = posts.where("records is null").select("response_id", F.lit(0).alias("record_index"), F.col("body").alias("corrupt_record"))
    return typed.unionByName(damaged, allowMissingColumns=True)


def post_documents_load(spark: SparkSession, data_dir: str, damaged_dir: str | None = None) -> DataFrame:
    """Load landed post responses as whole JSON documents, one row per record or damaged document."""
    return load_post_documents(_raw(spark, data_dir), damaged_dir or scratch_path(spark, "damaged_posts"))
