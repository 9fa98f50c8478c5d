"""Jobs over the landing folder: inventory, copies, typed loads, quarantine, guarded inserts.

The landed files are rebuilt from ``landing_lines`` (one row per text line).
Lines parse independently, so every job is a per-line projection plus a join
to its file's header; no file is ever read whole by one task.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions.retail import distinct_customers
from shoreline.operators.tables import create_table_as
from shoreline.session import path_exists, scratch_path, stored
from shoreline.sources import landing as L
from shoreline.sources.tables import read_table

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "phone", "address", "created_at"]
CUSTOMER_LIMITS = {"customer_name": 100, "email": 100, "phone": 20, "address": 500}
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL_2 = r"^-?[0-9]+(\.[0-9]{1,2})?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


class BulkLoadError(RuntimeError):
    """More rejected lines than the error ceiling allows; nothing was loaded."""


class SchemaMismatch(ValueError):
    """Appended rows carry columns the table lacks and schema merging was not asked for."""


def _lines(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def file_inventory(spark: SparkSession, data_dir: str, suffix: str | None = None) -> DataFrame:
    """One row per landed file: folder, name, lower-cased suffix, size and modified time."""
    files = _lines(spark, data_dir).groupBy("file_path").agg(
        F.max("file_bytes").alias("size_bytes"), F.max("modified_at").alias("modified_at"))
    name = L.file_name(F.col("file_path"))
    folder = F.regexp_extract(F.col("file_path"), r"^(.*)/[^/]*$", 1)
    ext = F.lower(F.regexp_extract(name, r"(\.[^.]*)$", 1))
    out = files.select("file_path", folder.alias("folder"), name.alias("file_name"), ext.alias("suffix"),
                       "size_bytes", "modified_at")
    if suffix is not None:
        out = out.filter(F.col("file_name").endswith(suffix))
    return out


def loaded_csv_lines(lines: DataFrame) -> DataFrame:
    """Data lines of .csv files whose field count matches their header, as records."""
    csv = lines.filter(L.file_name(F.col("file_path")).endswith(".csv"))
    rows = L.with_header(L.parsed_lines(csv)).filter(F.col("n_fields") == F.size("header"))
    return rows.select(
        F.regexp_replace(L.file_name(F.col("file_path")), r"\.csv$", "").alias("table_name"),
        "file_path", "line_no", L.record_map(F.col("header"), F.col("fields")).alias("record"))


def column_types(lines: DataFrame) -> DataFrame:
    """Columns of landed CSV files with the narrowest type that holds all their values.

    Counts of fitting values merge in any order, so all files are typed in one pass, however
    large a file is.  Header names of files without data lines count too.
    """
    csv = lines.where(L.file_name(F.col("file_path")).endswith(".csv"))
    table = F.regexp_replace(L.file_name(F.col("file_path")), r"\.csv$", "").alias("table_name")
    empty = L.parsed_lines(csv).where("line_no = 1").select(
        table, F.explode(L.header_names(F.col("fields"))).alias("column_name"), F.lit(None).cast("string").alias("value"))
    values = loaded_csv_lines(lines).select("table_name", F.explode("record").alias("column_name", "value")).union(empty)
    value = F.col("value")
    plain = value.rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z")
    fits = {
        "filled_values": value.isNotNull(),
        "integer_values": plain & ~value.contains(".") & value.try_cast("bigint").isNotNull(),
        "decimal_values": plain,
        "date_values": value.rlike(ISO_DATE) & F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).isNotNull(),
    }
    counts = values.groupBy("table_name", "column_name").agg(*(F.count_if(test).alias(name) for name, test in fits.items()))
    filled = F.col("filled_values")
    kind = F.when(filled == 0, "string")
    for name, column in (("bigint", "integer_values"), ("decimal", "decimal_values"), ("date", "date_values")):
        kind = kind.when(F.col(column) == filled, name)
    return counts.withColumn("inferred_type", kind.otherwise("string"))


def landed_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the landed CSV files and the types to declare for them."""
    return column_types(_lines(spark, data_dir))


def load_folder_to_tables(spark: SparkSession, data_dir: str, target_root: str | None = None,
                          max_parallel: int = 10) -> DataFrame:
    """Append each landed .csv file to the table named after it, columns from its header.

    Table loads run as concurrent Spark jobs, at most ``max_parallel`` at a time;
    each table is appended to (created on first load) under ``target_root``.
    """
    root = target_root or scratch_path(spark, "landing_tables")
    staged = scratch_path(spark, "landed_lines")
    loaded_csv_lines(_lines(spark, data_dir)).write.partitionBy("table_name").parquet(staged)
    loaded = spark.read.parquet(staged)
    names = [r["table_name"] for r in loaded.select("table_name").distinct().collect()]

    def load(name: str) -> str:
        t = loaded.filter(F.col("table_name") == name)
        keys = [r["k"] for r in t.select(F.explode(F.map_keys("record")).alias("k")).distinct().collect()]
        wide = t.select("file_path", "line_no", *[F.col("record")[k].alias(k) for k in sorted(keys)])
        wide.write.mode("append").parquet(f"{root}/{name}")
        return name

    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        list(pool.map(load, names))
    return loaded.select("table_name", "file_path", "line_no", "record")


def _customer_lines(lines: DataFrame) -> DataFrame:
    """Data lines of files named exactly customers.csv, with header and raw fields."""
    c = lines.filter(L.file_name(F.col("file_path")) == "customers.csv")
    return L.with_header(L.parsed_lines(c))


def _by_name(col: str):
    return F.when(F.array_contains("header", col),
                  L.field_value(F.get(F.col("fields"), F.array_position("header", col).cast("int") - 1)))


def _customer_text(rows: DataFrame) -> DataFrame:
    return rows.select("file_path", "line_no", "modified_at", "text", "n_fields", "header",
                       *[_by_name(c).alias(c) for c in CUSTOMER_COLUMNS + ["loyalty_tier"]])


def customer_records(lines: DataFrame) -> DataFrame:
    """Data lines of customer files whose field count fits their header, with the columns matched by name."""
    return _customer_text(L.with_header(L.parsed_lines(lines)).filter(F.col("n_fields") == F.size("header")))


def copy_csv_to_json(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     max_parallel: int = 10) -> DataFrame:
    """Copy landed customers.csv files to JSON Lines, values kept as text (NULLs omitted).

    Each source file gets its own output at the same relative path with a .json
    suffix (a folder holding one JSON Lines part file); the copies run as concurrent
    Spark jobs, at most ``max_parallel`` at a time, from one stored parse.
    """
    rows = _customer_text(_customer_lines(_lines(spark, data_dir)).filter(F.col("n_fields") == F.size("header")))
    root = out_dir or scratch_path(spark, "customers_json")
    parsed = rows.select("file_path", "line_no", *CUSTOMER_COLUMNS, "loyalty_tier")
    parsed.write.mode("errorifexists").parquet(f"{root}/_parsed")
    out = spark.read.parquet(f"{root}/_parsed")
    paths = [r["file_path"] for r in out.select("file_path").distinct().collect()]

    def copy(path: str) -> None:
        target = f"{root}/" + path.lstrip("/")[: -len(".csv")] + ".json"
        (out.filter(F.col("file_path") == path).drop("file_path").orderBy("line_no").coalesce(1)
         .write.mode("errorifexists").option("ignoreNullFields", True).json(target))

    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        list(pool.map(copy, paths))
    return out


def _valid_id(col):
    return col.rlike(INTEGER) & col.try_cast("bigint").isNotNull()


def _valid_date(col):
    return col.rlike(ISO_DATE) & F.try_to_timestamp(col, F.lit("yyyy-MM-dd")).isNotNull()


def copy_csv_to_table(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append landed customer files to a typed customer table, truncating long text."""
    rows = _customer_text(_customer_lines(_lines(spark, data_dir)).filter(F.col("n_fields") == F.size("header")))
    ok = F.coalesce(_valid_id(F.col("customer_id")), F.lit(False)) & (
        F.col("created_at").isNull() | F.coalesce(_valid_date(F.col("created_at")), F.lit(False)))
    typed = rows.filter(ok).select(
        "file_path", "line_no", F.col("customer_id").cast("bigint").alias("customer_id"),
        *[F.substring(F.col(c), 1, n).alias(c) for c, n in CUSTOMER_LIMITS.items()],
        F.to_date(F.try_to_timestamp(F.col("created_at"), F.lit("yyyy-MM-dd"))).alias("created_at"))
    target = table_dir or scratch_path(spark, "customer_table")
    typed.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def quarantine_customers(lines: DataFrame) -> DataFrame:
    """Permissive parse: typed good rows, malformed lines kept whole in ``corrupt_record``."""
    rows = _customer_text(_customer_lines(lines))
    good = ((F.col("n_fields") == F.size("header")) & F.coalesce(_valid_id(F.col("customer_id")), F.lit(False))
            & (F.col("created_at").isNull() | F.coalesce(_valid_date(F.col("created_at")), F.lit(False))))
    return rows.select(
        "file_path", "line_no", "modified_at", "header",
        F.when(good, F.col("customer_id").cast("bigint")).alias("customer_id"),
        F.when(good, F.col("customer_name")).alias("customer_name"),
        F.when(good, F.col("email")).alias("email"),
        F.when(good, F.to_date(F.try_to_timestamp(F.col("created_at"), F.lit("yyyy-MM-dd")))).alias("created_at"),
        F.when(good, F.col("loyalty_tier")).alias("loyalty_tier"),
        F.when(~good, F.col("text")).alias("corrupt_record"))


def customer_files_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse customer files permissively, in one pass: good and malformed lines are written
    together, partitioned by outcome, so the quarantine is its own folder
    (``outcome=quarantined``); the written rows are read back."""
    cols = ["file_path", "line_no", "customer_id", "customer_name", "email", "created_at", "corrupt_record"]
    q = quarantine_customers(_lines(spark, data_dir)).select(*cols)
    target = out_dir or scratch_path(spark, "customer_parse")
    outcome = F.when(F.col("corrupt_record").isNull(), F.lit("good")).otherwise(F.lit("quarantined"))
    q.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(target)
    schema = ("file_path string, line_no int, customer_id bigint, customer_name string, email string, "
              "created_at date, corrupt_record string, outcome string")
    return spark.read.schema(schema).parquet(target).select(*cols)


def record_load(spark: SparkSession, log_dir: str, table: str, loaded: int, rejected: int, **facts) -> None:
    """Add one row to a log of loads: the table, its rows loaded and rejected, and further facts as text."""
    texts = {name: None if value is None else str(value) for name, value in facts.items()}
    row = [(table, loaded, rejected, texts)]
    (spark.createDataFrame(row, "table_name string, rows_loaded long, rows_rejected long, facts map<string,string>")
     .withColumn("finished_at", F.localtimestamp()).write.mode("append").parquet(log_dir))


def bulk_load(lines: DataFrame, max_errors: int, reject_dir: str, table_dir: str,
              log_dir: str | None = None) -> DataFrame:
    """COPY INTO for landed product CSV files: typed rows, rejects with reasons, error ceiling.

    The numbers of rows loaded and rejected go to the log at ``log_dir`` (default: beside the
    table), also when the load fails.

    Everything is parsed and persisted before the split, so rejects are counted on
    all columns.  Raises ``BulkLoadError`` (loading nothing) past ``max_errors``.
    """
    files = lines.filter(L.file_name(F.col("file_path")).startswith("products")
                         & L.file_name(F.col("file_path")).endswith(".csv"))
    p = L.parsed_lines(files).filter(F.col("line_no") > 1)
    f = [L.field(F.col("fields"), i) for i in range(5)]
    reason = (F.when(F.col("n_fields") != 5, F.lit("field count"))
              .when(~F.coalesce(_valid_id(f[0]), F.lit(False)), F.lit("product_id not an integer"))
              .when(~F.coalesce(f[3].rlike(DECIMAL_2) & f[3].try_cast("decimal(10,2)").isNotNull(), F.lit(False)),
                    F.lit("price not a decimal"))
              .when(~F.coalesce(f[4].rlike(INTEGER) & f[4].try_cast("int").isNotNull(), F.lit(False)),
                    F.lit("stock not an integer")))
    checked = p.select("file_path", "line_no", "text", reason.alias("reason"),
                       f[0].try_cast("bigint").alias("product_id"), f[1].alias("product_name"),
                       f[2].alias("category"), f[3].try_cast("decimal(10,2)").alias("price"),
                       f[4].try_cast("int").alias("stock")).checkpoint(eager=True)
    rejects = checked.filter(F.col("reason").isNotNull())
    n_rejects = rejects.count()
    rejects.select("file_path", "line_no", "text", "reason").write.mode("append").parquet(reject_dir)
    n_good = checked.count() - n_rejects
    record_load(lines.sparkSession, log_dir or f"{table_dir}_loads", "products", n_good if n_rejects <= max_errors else 0, n_rejects)
    if n_rejects > max_errors:
        raise BulkLoadError(f"{n_rejects} rejected lines exceed the ceiling of {max_errors}")
    good = checked.filter(F.col("reason").isNull()).select(
        "file_path", "line_no", "product_id", "product_name", "category", "price", "stock")
    good.write.mode("append").parquet(table_dir)
    return good


def bulk_load_with_rejects(spark: SparkSession, data_dir: str, max_errors: int = 5000,
                           out_dir: str | None = None) -> DataFrame:
    """Bulk-load product files; past the error ceiling the load fails and yields no rows."""
    root = out_dir or scratch_path(spark, "bulk_products")
    try:
        loaded = bulk_load(_lines(spark, data_dir), max_errors, f"{root}/rejects", f"{root}/table", f"{root}/loads")
    except BulkLoadError:
        return spark.createDataFrame([], "file_path string, line_no int, product_id bigint, product_name string, "
                                         "category string, price decimal(10,2), stock int")
    return loaded


def append_rows(spark: SparkSession, target: str, rows: DataFrame, merge_schema: bool) -> None:
    """Append ``rows`` to the Parquet table at ``target``, creating it when absent.

    New columns fail the append unless ``merge_schema``; with it they are added and
    older rows read NULL (read back with ``mergeSchema``).
    """
    current = (spark.read.option("mergeSchema", True).parquet(target).columns
               if path_exists(spark, target) else None)
    if current is not None:
        extra = [c for c in rows.columns if c not in current]
        if extra and not merge_schema:
            raise SchemaMismatch(f"new columns {extra}; ask for schema merging to add them")
    rows.write.mode("append").parquet(target)


def append_with_schema_evolution(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append good customer rows in the order of their files (by modified time, then path), merging schemas.

    The files before the first one with a loyalty tier append together.  That one adds the column,
    and so do the files after it in the same write: without a tier of their own they have NULL.  Lines are
    parsed once, and there are at most two writes however many files have landed.
    """
    q = quarantine_customers(_lines(spark, data_dir)).filter(F.col("corrupt_record").isNull())
    has_tier = F.coalesce(F.array_contains("header", "loyalty_tier"), F.lit(False))
    tier = F.when(has_tier, F.col("loyalty_tier")).alias("loyalty_tier")
    target = table_dir or scratch_path(spark, "customer_appends")
    base = ["file_path", "line_no", "customer_id", "customer_name", "email", "created_at"]
    place = F.struct("modified_at", "file_path")
    rows = stored(q.filter(F.col("file_path").isNotNull()).select(*base, tier, has_tier.alias("has_tier"), place.alias("place")), "good_customers")
    first = rows.filter("has_tier").agg(F.min("place").alias("place")).first()["place"]
    widened = F.lit(False) if first is None else F.col("place") >= F.struct(
        F.lit(first["modified_at"]).cast(rows.schema["place"].dataType["modified_at"].dataType), F.lit(first["file_path"]))
    for part, cols in ((rows.filter(~widened), base), (rows.filter(widened), [*base, "loyalty_tier"])):
        if not part.isEmpty():
            append_rows(spark, target, part.select(*cols), merge_schema=True)
    if not path_exists(spark, target):
        return spark.createDataFrame([], "file_path string, line_no int, customer_id bigint, customer_name string, "
                                         "email string, created_at date, loyalty_tier string")
    out = spark.read.option("mergeSchema", True).parquet(target)
    if "loyalty_tier" not in out.columns:
        out = out.withColumn("loyalty_tier", F.lit(None).cast("string"))
    return out.select(*base, "loyalty_tier")


def guarded_customer_insert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Insert the landed customer batch only if every row passes; otherwise report why.

    Returns one row per (batch row, broken rule); no rows means the batch was inserted.
    """
    batch = quarantine_customers(_lines(spark, data_dir)).filter(F.col("corrupt_record").isNull())
    existing = distinct_customers(read_table(spark, data_dir, "shop_customers"), "customer_id", "email")
    norm = F.lower(F.trim(F.col("email")))
    ids = batch.groupBy("customer_id").agg(F.count(F.lit(1)).alias("id_n"))
    emails = batch.filter(F.col("email").isNotNull()).groupBy(norm.alias("e")).agg(F.count(F.lit(1)).alias("e_n"))
    known_emails = existing.filter(F.col("email").isNotNull()).select(norm.alias("e")).distinct() \
        .withColumn("e_known", F.lit(True))
    known_ids = existing.select("customer_id").withColumn("id_known", F.lit(True))
    b = (batch.withColumn("e", norm).join(ids, "customer_id", "left").join(emails, "e", "left")
         .join(known_emails, "e", "left").join(known_ids, "customer_id", "left"))
    rules = F.array(
        F.when(F.col("id_known").isNotNull(), F.lit("existing_id")),
        F.when(F.col("id_n") > 1, F.lit("duplicate_id")),
        F.when(F.col("email").isNull(), F.lit("missing_email")),
        F.when(F.col("email").isNotNull() & ~F.col("email").contains("@"), F.lit("bad_email")),
        F.when(F.col("email").isNotNull() & ((F.col("e_n") > 1) | F.col("e_known").isNotNull()),
               F.lit("duplicate_email")))
    violations = b.select("file_path", "line_no", F.explode(F.filter(rules, lambda x: x.isNotNull())).alias("rule"))
    violations = violations.checkpoint(eager=True)
    if violations.isEmpty():
        target = table_dir or scratch_path(spark, "customers_guarded")
        batch.drop("header", "modified_at", "corrupt_record").write.mode("append").parquet(target)
    return violations


LOADED_COLUMNS = ["customer_id", "customer_name", "email", "phone", "address", "created_at", "loaded_date"]


def load_customers_by_columns(lines: DataFrame, run_at: str, root: str, name: str) -> DataFrame:
    """Convert customer files to an external Parquet table, then load the warehouse table from it by column list.

    Under ``root``: ``staged`` holds all lines as text with the date of the run, ``rejects`` the rows
    that do not fit with a reason, ``warehouse`` the loaded table and ``loads`` its log.  The
    tables are registered as ``{name}_staged`` and ``{name}``.  Columns outside the list take the defaults that the
    warehouse table declares.
    """
    spark = lines.sparkSession
    rows = _customer_text(_customer_lines(lines).filter(F.col("n_fields") == F.size("header")))
    staged = create_table_as(spark, f"{name}_staged", rows.select(
        "file_path", "line_no", *CUSTOMER_COLUMNS, F.to_date(F.lit(run_at)).alias("loaded_date")), f"{root}/staged")

    reason = F.when(~F.coalesce(_valid_id(F.col("customer_id")), F.lit(False)), "customer_id not an integer").when(
        F.col("customer_name").isNull(), "customer_name missing").when(
        ~F.coalesce(_valid_date(F.col("created_at")), F.lit(False)), "created_at not a date")
    for column, length in CUSTOMER_LIMITS.items():
        reason = reason.when(F.length(column) > length, f"{column} too long")
    checked = staged.withColumn("reason", reason)
    checked.where("reason is not null").write.parquet(f"{root}/rejects")

    spark.sql(f"""CREATE TABLE {name} (file_path STRING, line_no INT, customer_id BIGINT, customer_name STRING, email STRING, phone STRING,
        address STRING, created_at DATE, loaded_date DATE, loaded_at TIMESTAMP_NTZ DEFAULT TIMESTAMP_NTZ '{run_at}',
        data_quality_flag STRING DEFAULT 'PASS') USING parquet LOCATION '{root}/warehouse'""")
    good = checked.where("reason is null").select(
        "file_path", "line_no", *(F.col(c).try_cast({"customer_id": "bigint", "created_at": "date"}.get(c, "string")).alias(c)
                                  for c in CUSTOMER_COLUMNS), "loaded_date")
    good.createOrReplaceTempView(f"{name}_good")
    columns = ", ".join(["file_path", "line_no", *LOADED_COLUMNS])
    spark.sql(f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {name}_good")
    spark.catalog.dropTempView(f"{name}_good")

    loaded = spark.table(name)
    facts = loaded.agg(F.count("*").alias("n"), F.count_distinct("customer_id").alias("distinct_customers"),
                       F.min("created_at").alias("earliest_created_at"), F.max("created_at").alias("latest_created_at")).first().asDict()
    record_load(spark, f"{root}/loads", name, facts.pop("n"), spark.read.parquet(f"{root}/rejects").count(), **facts)
    return loaded


def customers_parquet_load(spark: SparkSession, data_dir: str, run_at: str = "2026-06-29 00:00:00", root: str | None = None) -> DataFrame:
    """Convert landed customer files to a dated Parquet table and bulk-load it into the warehouse."""
    root = root or scratch_path(spark, "customers_load")
    return load_customers_by_columns(_lines(spark, data_dir), run_at, root, "customers_" + root.rsplit("-", 1)[-1].replace("/", "_"))
