"""Where personal data lies, to answer requests for access and erasure."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions.text import nfc
from shoreline.sources.tables import read_table

#: The text column that is searched in each table, and whether it holds JSON escapes.
SEARCHED = {"shop_customers": ("email", False), "staff": ("email", False), "customer_stage": ("email", False),
            "landing_lines": ("line", False), "api_pages_raw": ("body", True), "web_responses": ("body", True)}
ESCAPE = re.compile(r"(?:\\u[0-9a-fA-F]{4})+|\\.", re.DOTALL)
SHORT = {"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f"}


def unescaped(text: str) -> str:
    """The text with JSON escapes turned into their characters, also where it is cut off or no JSON."""
    def one(match: re.Match) -> str:
        found = match.group()
        if len(found) == 2:
            return SHORT.get(found[1], found[1])
        return bytes.fromhex(found.replace("\\u", "")).decode("utf-16-be", "replace")
    return ESCAPE.sub(one, text)


def addresses(text: Column, escaped: bool) -> Column:
    """The distinct email addresses in a text, lower-cased and in Unicode NFC form: pieces with one '@' inside."""
    if escaped:
        text = F.when(text.contains("\\"), F.pandas_udf(lambda t: t.map(unescaped, na_action="ignore"), "string")(text)).otherwise(text)
    pieces = F.split(nfc(F.lower(text)), r'[\s,;:"<>\\]+')
    return F.array_distinct(F.filter(pieces, lambda p: p.rlike(r"\A[^@]+@[^@]+\z")))


def address_index(tables: dict[str, DataFrame]) -> DataFrame:
    """Per address and table, the number of rows that hold it."""
    found = []
    for source, rows in tables.items():
        column, escaped = SEARCHED[source]
        texts = rows.where(F.col(column).contains("@") | F.col(column).contains("\\u0040"))
        found.append(texts.select(F.lit(source).alias("source"), F.explode(addresses(F.col(column), escaped)).alias("email")))
    return reduce(DataFrame.union, found).groupBy("email", "source").agg(F.count("*").alias("rows_found"))


def personal_data_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every email address, where the company stores it, raw landing data included."""
    return address_index({name: read_table(spark, data_dir, name) for name in SEARCHED})
