"""Catalog tables: create as select, register files, describe, change columns, query by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_table_as(spark: SparkSession, name: str, df: DataFrame, location: str | None = None,
                    fmt: str = "parquet", mode: str = "errorifexists") -> DataFrame:
    """CREATE TABLE name [LOCATION] AS SELECT: managed without a location, external with one."""
    w = df.write.mode(mode).format(fmt)
    if location:
        w = w.option("path", location)
    w.saveAsTable(name)
    return spark.table(name)


def register_files(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                   schema: str | None = None, options: dict | None = None) -> DataFrame:
    """Name existing files as an external table (dropping it later keeps the files)."""
    opts = ", ".join(f"'{k}' '{v}'" for k, v in (options or {}).items())
    cols = f"({schema})" if schema else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {cols} USING {fmt} "
              f"{'OPTIONS (' + opts + ')' if opts else ''} LOCATION '{location}'")
    if fmt == "parquet" and spark.catalog.listColumns(name) and any(
            c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def describe(spark: SparkSession, name: str) -> dict:
    """Provider, location and type of a table, from DESCRIBE TABLE EXTENDED."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    info = {r["col_name"]: r["data_type"] for r in rows}
    return {"provider": info.get("Provider"), "location": info.get("Location"), "type": info.get("Type")}


def table_detail(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per table: format, location, data files, bytes, columns and rows."""
    parts = []
    for name in names:
        d = describe(spark, name)
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(d["location"])
                 .filter(~F.element_at(F.split("path", "/"), -1).rlike(r"^[._]")))
        stats = files.agg(F.count(F.lit(1)).alias("num_files"), F.coalesce(F.sum("length"), F.lit(0)).alias("size_bytes"))
        rows = spark.table(name).agg(F.count(F.lit(1)).alias("num_rows"))
        parts.append(stats.crossJoin(rows).select(
            F.lit(name).alias("table_name"), F.lit(d["provider"]).alias("format"), F.lit(d["type"]).alias("table_type"),
            F.lit(d["location"]).alias("location"), "num_files", "size_bytes",
            F.lit(len(spark.table(name).columns)).alias("num_columns"), "num_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def add_column(spark: SparkSession, name: str, column: str, expr, after: str | None = None,
               new_name: str | None = None, location: str | None = None) -> DataFrame:
    """ADD COLUMN ... AFTER: write the table's next version with the new column in place.

    The next version is a new table (``new_name``, default ``<name>_next``); the
    current table and its files stay untouched until their owner retires them.
    """
    df = spark.table(name)
    cols = list(df.columns)
    pos = cols.index(after) + 1 if after else len(cols)
    new = df.withColumn(column, expr).select(*cols[:pos], column, *cols[pos:])
    return create_table_as(spark, new_name or f"{name}_next", new, location)


def rows_where(spark: SparkSession, table: str, column: str, value) -> DataFrame:
    """Parameterised query: table and filter value are bound, never spliced into the SQL text."""
    return spark.sql("SELECT * FROM IDENTIFIER(:t) WHERE IDENTIFIER(:c) = :v",
                     args={"t": table, "c": column, "v": value})
