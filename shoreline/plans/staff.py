"""Staff jobs: salary rules, pay statistics, the management tree and directories.

Departments are a fixed lookup of a dozen rows, so they are broadcast.  Per-
department statistics are aggregations joined back by department, not windows
holding a department.  The management tree is walked one level per step, each
level checkpointed to the shared checkpoint folder so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions import udfs
from shoreline.functions.exact import money, ratio_half_up
from shoreline.functions.retail import distinct_customers, full_name
from shoreline.operators.trees import levels, sums_below
from shoreline.operators.windows import rank_within
from shoreline.session import shared_root
from shoreline.sources.tables import read_table


def _staff(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "staff")


def _departments(spark, data_dir) -> DataFrame:
    # Fixed-size lookup (one row per department): safe to broadcast.
    return F.broadcast(read_table(spark, data_dir, "departments"))


def salary_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band A from 100,000, B from 80,000, C from 70,000, else D; Unknown without salary.

    The same rule is registered for SQL as ``salary_band(salary)``.
    """
    udfs.register_sql_functions(spark)
    return _staff(spark, data_dir).select("employee_id", "salary",
                                          udfs.salary_band(F.col("salary")).alias("salary_band"))


def salary_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seniority level per employee, added batch by batch with ``mapInPandas`` (no shuffle)."""
    s = _staff(spark, data_dir).select("employee_id", "department_id", "salary")
    return s.mapInPandas(udfs.level_batches,
                         "employee_id bigint, department_id int, salary decimal(10,2), level string")


def net_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net salary after the two-tier tax and salary after three years of 5% growth."""
    s = _staff(spark, data_dir)
    return s.select("employee_id", "salary", udfs.net_salary(F.col("salary")).alias("net_salary"),
                    udfs.salary_after_growth(F.col("salary")).alias("salary_3yr"))


def salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary over the last three years at 5% yearly growth, newest first."""
    s = _staff(spark, data_dir)
    return s.select("employee_id", "salary", udfs.salary_history(F.col("salary")).alias("history"))


def staff_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """'First Last [Department] $71000'; NULL without salary or known department."""
    s = _staff(spark, data_dir).join(_departments(spark, data_dir).select("department_id", "department_name"),
                                     "department_id", "left")
    dollars = F.floor(F.col("salary")).cast("long").cast("string")
    profile = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"), F.lit(" ["),
                       F.col("department_name"), F.lit("] $"), dollars)
    return s.select("employee_id", profile.alias("profile"))


def _dept_stats(staff: DataFrame) -> DataFrame:
    return staff.groupBy("department_id").agg(
        F.sum("salary").alias("dept_sum"), F.count("salary").alias("dept_n"),
        F.avg(F.col("salary").cast("double")).alias("dept_mean_d"),
        F.stddev_samp(F.col("salary").cast("double")).alias("dept_sd"))


def salary_zscore_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary z-score within the department (sample deviation), 4 places."""
    s = _staff(spark, data_dir)
    # One row per department id found in staff; Spark's size-checked broadcast (or AQE)
    # decides how to join it, since dirty ids are not bounded by the lookup.
    stats = _dept_stats(s)
    z = (F.col("salary").cast("double") - F.col("dept_mean_d")) / F.col("dept_sd")
    ok = (F.col("dept_n") >= 2) & (F.col("dept_sd") != 0) & F.col("salary").isNotNull()
    return s.join(stats, "department_id", "left").select(
        "employee_id", "department_id", "salary", F.when(ok, F.round(z, 4)).alias("salary_zscore"))


def above_department_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: exact mean salary and how many staff are above it or not."""
    s = _staff(spark, data_dir)
    stats = _dept_stats(s).select("department_id", "dept_sum", "dept_n")
    j = s.join(stats, "department_id")
    scaled = F.col("salary") * F.col("dept_n")
    agg = j.groupBy("department_id", "dept_sum", "dept_n").agg(
        F.count_if(scaled > F.col("dept_sum")).alias("above"),
        F.count_if(scaled <= F.col("dept_sum")).alias("at_or_below"))
    return agg.select("department_id",
                      ratio_half_up(F.col("dept_sum"), F.col("dept_n"), 2, 2, 14).alias("dept_mean"),
                      "above", "at_or_below")


def impute_missing_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing salaries with the overall mean rounded to cents (a scalar subquery)."""
    s = _staff(spark, data_dir)
    stats = s.agg(F.sum("salary").alias("t"), F.count("salary").alias("n"))
    mean = ratio_half_up(stats.select("t").scalar(), stats.select("n").scalar(), 2, 2, 10)
    return s.select("employee_id", F.coalesce(F.col("salary"), mean).cast("decimal(10,2)").alias("salary_filled"),
                    F.col("salary").isNull().alias("imputed"))


def salary_raise_update(spark: SparkSession, data_dir: str, department: str = "Engineering",
                        threshold: int = 95000, raise_pct: int = 10) -> DataFrame:
    """UPDATE staff SET salary = salary x 1.10 for the department's staff at or above threshold.

    A NULL salary leaves the condition unknown, so that row is unchanged.
    """
    s = _staff(spark, data_dir)
    dept = (_departments(spark, data_dir).filter(F.col("department_name") == department)
            .select("department_id", F.lit(True).alias("_hit")))
    j = s.join(dept, "department_id", "left")
    cond = F.coalesce(F.col("_hit") & (F.col("salary") >= threshold), F.lit(False))
    factor = F.lit(f"{1 + raise_pct / 100:.2f}").cast("decimal(4,2)")
    new = F.when(cond, F.round(F.col("salary") * factor, 2)).otherwise(F.col("salary"))
    return j.select("employee_id", "department_id", new.cast("decimal(10,2)").alias("salary"))


def split_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer full name cut at its first space (after trimming)."""
    c = distinct_customers(read_table(spark, data_dir, "shop_customers"), "customer_id", "first_name", "last_name")
    fn = full_name(F.col("first_name"), F.col("last_name"))
    first, last = udfs.split_first_space(fn)
    return c.select("customer_id", fn.alias("full_name"), first.alias("name_first"), last.alias("name_last"))


def staff_hierarchy(spark: SparkSession, data_dir: str, max_levels: int | None = None) -> DataFrame:
    """The management tree from each root: level, indented org-chart label and name path.

    Breadth-first: each step joins the staff to the previous level's employees.
    Employees never reached from a root (unknown managers, cycles) are left out.
    Every level is checkpointed, so the plan of level n does not re-run levels < n.
    """
    shared_root(spark)
    s = _staff(spark, data_dir).select(
        "employee_id", "manager_id", "department_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"))
    level = (s.filter(F.col("manager_id").isNull())
             .withColumn("level", F.lit(0)).withColumn("hierarchy_path", F.col("full_name"))
             .checkpoint(eager=True))
    levels = [level]
    depth = 0
    limit = max_levels if max_levels is not None else 1 << 30
    while depth < limit:
        parents = level.select(F.col("employee_id").alias("_mid"), F.col("level").alias("_pl"),
                               F.col("hierarchy_path").alias("_pp"))
        nxt = (s.join(parents, s["manager_id"] == parents["_mid"])
               .select("employee_id", "manager_id", "department_id", "full_name",
                       (F.col("_pl") + 1).alias("level"),
                       F.concat(F.col("_pp"), F.lit(" > "), F.col("full_name")).alias("hierarchy_path"))
               .checkpoint(eager=True))
        if nxt.isEmpty():
            break
        levels.append(nxt)
        level = nxt
        depth += 1
    out = levels[0]
    for part in levels[1:]:
        out = out.unionByName(part)
    return out.select("employee_id", "manager_id", "department_id", F.col("level").cast("int"),
                      F.concat(F.repeat(F.lit(" "), F.col("level") * 4), F.col("full_name")).alias("org_chart"),
                      "hierarchy_path")


def span_cost(staff: DataFrame) -> DataFrame:
    """Per manager in the tree, the active people and the payroll below them at all levels."""
    tree = levels(staff.select("employee_id", "manager_id", "salary", "is_active"), "employee_id", "manager_id")
    active = F.col("is_active").cast("long")
    salary = F.when(F.col("is_active"), F.coalesce("salary", F.lit(0))).otherwise(0).cast("decimal(20,2)")
    below = sums_below(tree, "employee_id", "manager_id", {"direct_reports": active, "total_reports": active, "total_salary": salary},
                       only_children=("direct_reports",))
    return below.select("employee_id", "direct_reports", "total_reports", F.col("total_salary").cast("decimal(20,2)").alias("total_salary"),
                        F.col("levels_below").cast("int").alias("levels_below"))


def manager_span_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every manager, the people and payroll below them at all levels of the management tree.

    Inactive employees are not counted, but the people below them are.
    """
    return span_cost(_staff(spark, data_dir))


def _active_known(spark, data_dir) -> DataFrame:
    return _staff(spark, data_dir).filter(F.col("is_active")).join(
        _departments(spark, data_dir).select("department_id", "department_name", "location"), "department_id")


def report_staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active staff in known departments with full name, contact and department."""
    j = _active_known(spark, data_dir)
    return j.select("employee_id", full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
                    "email", "phone", "hire_date", "department_name", "location")


def report_salary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active staff ranked by salary within their department, with department mean and max.

    Ranks come from ``rank_within``, so a department holding most of the staff is
    still spread over many tasks; department statistics are one aggregation.
    """
    j = _active_known(spark, data_dir)
    # Active staff inner-joined to the fixed department lookup: one row per known department.
    stats = F.broadcast(j.groupBy("department_id").agg(
        F.sum("salary").alias("t"), F.count("salary").alias("n"), F.max("salary").alias("dept_max")))
    ranked = rank_within(j, ("department_id",), "salary", "employee_id", prefix="s")
    out = ranked.join(stats, "department_id").withColumn(
        "dept_avg", ratio_half_up(F.col("t"), F.col("n"), 2, 2, 14))
    return out.select(
        "department_name", "employee_id", full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "salary", F.col("s_rank").cast("int").alias("salary_rank"), F.col("s_dense_rank").cast("int").alias("dense_rank"),
        F.col("s_row_number").cast("int").alias("row_num"), "dept_avg", "dept_max",
        (F.col("salary") - F.col("dept_avg")).cast("decimal(14,2)").alias("vs_avg"))


def report_headcount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and pay of active staff by department and manager, with subtotals.

    ``grouping()`` tells a subtotal from a detail row whose manager is NULL.
    """
    j = _active_known(spark, data_dir)
    mgr = _staff(spark, data_dir).select(
        F.col("employee_id").alias("manager_id"),
        full_name(F.col("first_name"), F.col("last_name")).alias("manager_name"))
    j = j.join(mgr, "manager_id", "left")
    g = j.rollup("department_name", "manager_name").agg(
        F.count(F.lit(1)).alias("head_count"), F.sum("salary").alias("t"), F.count("salary").alias("n"),
        F.grouping("department_name").alias("gd"), F.grouping("manager_name").alias("gm"))
    level = F.when(F.col("gd") == 1, "total").when(F.col("gm") == 1, "department").otherwise("detail")
    return g.select("department_name", "manager_name", level.alias("level"), "head_count",
                    money(F.col("t"), 20).alias("total_salary"),
                    ratio_half_up(F.col("t"), F.col("n"), 2, 2, 14).alias("avg_salary"))


def report_department_pay_having(spark: SparkSession, data_dir: str, min_avg: int = 80000) -> DataFrame:
    """Departments whose active staff average more than ``min_avg`` (HAVING on the exact mean)."""
    j = _active_known(spark, data_dir)
    g = j.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("head_count"), F.sum("salary").alias("t"), F.count("salary").alias("n"),
        F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"))
    return g.filter(F.col("t") > F.col("n") * min_avg).select(
        "department_name", "head_count", ratio_half_up(F.col("t"), F.col("n"), 2, 2, 14).alias("avg_salary"),
        "min_salary", "max_salary", F.col("t").cast("decimal(20,2)").alias("total_salary"))
