"""File formats and table statistics over the shop tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions.retail import spread
from shoreline.session import scratch_path
from shoreline.sources import formats as fm
from shoreline.sources.tables import read_table


def _bytes(spark: SparkSession, path: str) -> int:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    files = files.filter(~F.element_at(F.split("path", "/"), -1).startswith("_")
                         & ~F.element_at(F.split("path", "/"), -1).startswith("."))
    return int(files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def equal_copies(source: DataFrame, copies: list[DataFrame]) -> list[bool]:
    """Whether each copy holds the rows of ``source``, every row as often.

    All tables meet in one shuffle, where each different row is counted per table.
    """
    tables = [t.select(*source.columns, F.lit(i).alias("_table")) for i, t in enumerate([source, *copies])]
    rows = tables[0]
    for t in tables[1:]:
        rows = rows.union(t)
    counts = spread(rows, *source.columns, n=source.count() * len(tables)).groupBy(*source.columns).agg(
        *(F.count_if(F.col("_table") == i).alias(f"_n{i}") for i in range(len(tables))))
    found = counts.agg(*(F.count_if(F.col(f"_n{i}") != F.col("_n0")) for i in range(1, len(tables)))).first()
    return [n == 0 for n in found]


def format_size_report(spark: SparkSession, data_dir: str, table: str = "order_lines",
                       formats: tuple[tuple[str, str], ...] = (("csv", "none"), ("csv", "gzip"), ("json", "gzip"),
                                                              ("orc", "zstd"), ("avro", "snappy"),
                                                              ("parquet", "snappy"), ("parquet", "zstd"))) -> DataFrame:
    """Write one table in each format and codec, read it back, and report bytes and rows.

    ``rows_match`` says the read-back rows equal the source as a multiset (CSV and JSON
    are read with the source's declared schema).
    """
    src = read_table(spark, data_dir, table)
    schema = src.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    root = scratch_path(spark, "formats")
    sizes, copies = [], []
    for fmt, codec in formats:
        path = f"{root}/{fmt}-{codec}"
        fm.write(src, path, fmt, codec)
        copies.append(fm.read_any(spark, path, fmt, schema).select(*src.columns))
        sizes.append((fmt, codec, _bytes(spark, path), copies[-1].count()))
    rows = [(*size, same) for size, same in zip(sizes, equal_copies(src, copies))]
    out = spark.createDataFrame(rows, "format string, codec string, bytes long, rows long, rows_match boolean")
    csv_bytes = out.filter((F.col("format") == "csv") & (F.col("codec") == "none")).select("bytes").scalar()
    return out.withColumn("size_vs_csv", F.round(F.col("bytes") / csv_bytes, 3))


def table_column_stats(spark: SparkSession, data_dir: str, table: str = "products") -> DataFrame:
    """ANALYZE a written copy of a table and report the optimizer's per-column statistics."""
    name = f"stats_{table}_{uuid.uuid4().hex[:8]}"
    read_table(spark, data_dir, table).write.option("path", scratch_path(spark, name)).saveAsTable(name)
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    parts = []
    for col in spark.table(name).columns:
        d = spark.sql(f"DESCRIBE EXTENDED {name} {col}")
        parts.append(d.groupBy().pivot("info_name", ["min", "max", "num_nulls", "distinct_count"])
                     .agg(F.first("info_value")).select(F.lit(col).alias("column_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("column_name", "min", "max", F.col("num_nulls").cast("long").alias("num_nulls"),
                      F.col("distinct_count").cast("long").alias("distinct_count"))
