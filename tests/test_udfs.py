"""Python forms of the salary and name rules equal the built-in expressions the jobs use."""

from pyspark.sql import functions as F

from shoreline.functions import udfs
from shoreline.plans import staff


def test_scalar_struct_and_array_udfs_equal_builtins(spark, odd):
    s = spark.read.parquet(f"{odd}/staff.parquet")
    name = F.concat("first_name", F.lit(" "), "last_name")
    first, last = udfs.split_first_space(name)
    got = s.select(udfs.salary_band_udf()("salary").alias("a"), udfs.salary_band(F.col("salary")).alias("b"),
                   udfs.parse_name_udf()(name).alias("p"), first.alias("f"), last.alias("l"),
                   udfs.salary_history_udf()("salary").alias("h1"), udfs.salary_history(F.col("salary")).alias("h2"))
    assert got.filter(F.col("a") != F.col("b")).count() == 0
    assert got.filter(~F.col("p.first").eqNullSafe(F.col("f")) | ~F.col("p.last").eqNullSafe(F.col("l"))).count() == 0
    assert got.filter(F.col("h1") != F.col("h2")).count() == 0


def test_sql_registered_forms(spark, odd):
    udfs.register_sql_functions(spark)
    udfs.register_python_udfs(spark)
    spark.read.parquet(f"{odd}/staff.parquet").createOrReplaceTempView("staff_t")
    bad = spark.sql("SELECT count(*) FROM staff_t WHERE salary_band(salary) <> salary_band_py(salary)").first()[0]
    assert bad == 0


def test_pandas_multi_column_udf_equals_profile_job(spark, odd):
    s = spark.read.parquet(f"{odd}/staff.parquet")
    d = spark.read.parquet(f"{odd}/departments.parquet").select("department_id", "department_name")
    got = s.join(d, "department_id", "left").select(
        "employee_id", udfs.profile_pandas_udf()("first_name", "last_name", "department_name",
                                                 F.col("salary").cast("double")).alias("profile"))
    exp = staff.staff_profile(spark, odd)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_grouped_map_zscore_equals_aggregate_form(spark, odd):
    s = spark.read.parquet(f"{odd}/staff.parquet").select("employee_id", "department_id", "salary")
    got = s.groupBy("department_id").applyInPandas(
        udfs.zscore_group, "employee_id bigint, department_id int, salary decimal(10,2), salary_zscore double")
    exp = staff.salary_zscore_by_department(spark, odd)
    j = got.alias("g").join(exp.alias("e"), "employee_id")
    off = j.filter(~((F.col("g.salary_zscore").isNull() & F.col("e.salary_zscore").isNull())
                     | (F.abs(F.col("g.salary_zscore") - F.col("e.salary_zscore")) <= 0.0001)))
    assert off.count() == 0 and got.count() == exp.count()


def test_broadcast_lookup_udf(spark, odd):
    d = {r["department_id"]: r["department_name"] for r in spark.read.parquet(f"{odd}/departments.parquet").collect()}
    s = spark.read.parquet(f"{odd}/staff.parquet")
    names = s.select(udfs.lookup_udf(spark, d)("department_id").alias("n")).distinct().collect()
    assert {r["n"] for r in names} <= set(d.values()) | {"Unknown"}
