"""Reusable data-quality checks over any DataFrame.

Each check is one aggregation (or a group-by plus filter), so it runs in a
single pass with map-side partial aggregation; results are small tables that
stack with ``unionByName``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions.exact import ratio_half_up


def stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count and percent per column (empty text and NaN are values, not NULL)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_c{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                                 F.col(f"_c{i}").alias("null_count")) for i, c in enumerate(cols)])
    rows = agg.select("_n", F.inline(entries))
    return rows.select(F.lit(table_name).alias("table_name"), "column_name", F.col("position").cast("int"),
                       "null_count",
                       ratio_half_up(F.col("null_count") * 100, F.col("_n"), 0, 2, 5).alias("null_pct"))


def type_rows(df: DataFrame, table_name: str) -> list[tuple]:
    """(table, column, position, type) of each column, from the table's schema (metadata only)."""
    return [(table_name, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]


def type_report(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """Stored type of each column of each table in column order, as Spark names it."""
    rows = [r for name, df in frames.items() for r in type_rows(df, name)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
    return g.select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
                    F.col(key).cast("string").alias("key_value"), "occurrences")


def date_range(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Earliest, latest, span in days and non-NULL count of a date or timestamp column."""
    c = F.col(column)
    agg = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi"), F.count(c).alias("non_null_count"))
    return agg.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                      F.col("lo").cast("timestamp_ntz").alias("min_value"),
                      F.col("hi").cast("timestamp_ntz").alias("max_value"),
                      F.datediff(F.to_date("hi"), F.to_date("lo")).alias("span_days"), "non_null_count")


def format_report(df: DataFrame, column: str, table_name: str, valid: Column) -> DataFrame:
    """Valid, invalid and missing counts of a text column under a validity test."""
    c = F.col(column)
    agg = df.agg(F.count(F.lit(1)).alias("total"), F.count_if(c.isNotNull() & valid).alias("valid"),
                 F.count_if(c.isNotNull() & ~valid).alias("invalid"), F.count_if(c.isNull()).alias("missing"))
    return agg.select(F.lit(table_name).alias("table_name"), "total", "valid", "invalid", "missing")


def bucket_skew(df: DataFrame, key: str, buckets: int, table_name: str) -> DataFrame:
    """Rows and percent of rows per ``key mod buckets``, as a hash distribution would place them."""
    g = df.groupBy(F.pmod(F.col(key), F.lit(buckets)).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return g.select(F.lit(table_name).alias("table_name"), "bucket", "rows",
                    ratio_half_up(F.col("rows") * 100, total, 0, 2, 10).alias("pct"))


def scorecard(df: DataFrame, key: str, required: list[str], source: str) -> DataFrame:
    """Uniqueness of the key and completeness of required columns, as percentages."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    agg = df.agg(F.count(F.lit(1)).alias("total_records"), F.count_distinct(key).alias("unique_records"),
                 F.count_if(complete).alias("complete_records"))
    return agg.select(
        F.lit(source).alias("source"), "total_records", "unique_records",
        ratio_half_up(F.col("unique_records") * 100, F.col("total_records"), 0, 2, 10).alias("uniqueness_pct"),
        "complete_records",
        ratio_half_up(F.col("complete_records") * 100, F.col("total_records"), 0, 2, 10).alias("completeness_pct"))


def rule_violations(df: DataFrame, key: str, rules: dict[str, Column], table_name: str) -> DataFrame:
    """Rows breaking row rules.  A rule column is True when the row passes; NULL passes.

    One row per (key value, broken rule) with the number of such rows.
    """
    failed = F.filter(F.array(*[F.when(~F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules.items()]),
                      lambda x: x.isNotNull())
    exploded = df.select(F.col(key).cast("string").alias("row_key"), F.explode(failed).alias("rule"))
    return exploded.groupBy("row_key", "rule").agg(F.count(F.lit(1)).alias("occurrences")).select(
        F.lit(table_name).alias("table_name"), "row_key", "rule", "occurrences")


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, rule: str) -> DataFrame:
    """Non-NULL foreign key values with no parent row, with their row counts.

    Child rows are counted per value before the anti join, so a hot value joins as one row.
    """
    counted = child.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.join(parent.select(F.col(pk).alias(fk)), fk, "left_anti").select(
        F.lit(rule).alias("rule"), F.col(fk).cast("string").alias("value"), "occurrences")


def repeated_values(df: DataFrame, value: Column, rule: str) -> DataFrame:
    """Values (non-NULL) held by more than one row, with their row counts."""
    g = df.select(value.alias("value")).filter(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("occurrences"))
    return g.filter(F.col("occurrences") > 1).select(F.lit(rule).alias("rule"),
                                                     F.col("value").cast("string").alias("value"), "occurrences")
