"""Records of landed API responses.

``api_pages_raw`` holds one row per HTTP response.  A 200 body is a JSON array;
``from_json`` into ``array<string>`` keeps each element's raw JSON text and
returns NULL for a body that is not a valid array (cut-off pages), which drops it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER_SCHEMA = ("id bigint, name string, username string, email string, phone string, website string, "
               "address struct<street:string, suite:string, city:string, zipcode:string>")
POST_SCHEMA = "id bigint, userId bigint, title string, body string, updatedAt string"
COUNTRY_SCHEMA = ("name struct<common:string, official:string>, capital array<string>, region string, "
                  "subregion string, population bigint, area double, languages map<string,string>, "
                  "currencies map<string, struct<name:string, symbol:string>>")


def body_elements(body: Column) -> Column:
    """Array of element JSON texts; NULL when the body is not a valid JSON array."""
    return F.from_json(body, "array<string>")


def landed_records(raw: DataFrame, endpoint: str) -> DataFrame:
    """Elements of parseable 200 bodies of one endpoint, with their response's metadata."""
    ok = raw.filter((F.col("http_status") == 200) & (F.col("endpoint") == endpoint))
    return ok.select("response_id", "feed", "page_no", "fetched_at",
                     F.posexplode(body_elements(F.col("body"))).alias("record_index", "rec"))


def latest_per(records: DataFrame, key: Column, parsed: Column) -> DataFrame:
    """One record per key: the one from the latest response (then the later element)."""
    order = F.struct("fetched_at", "response_id", "record_index")
    return records.groupBy(key.alias("_key")).agg(
        F.max_by(F.struct(parsed.alias("p"), F.col("rec"), F.col("fetched_at")), order).alias("r"))


def present(rec: Column, field: str) -> Column:
    """True when the JSON object text has top-level key ``field`` (even if null)."""
    return F.array_contains(F.json_object_keys(rec), field)
