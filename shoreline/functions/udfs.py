"""Salary and name rules as reusable functions, callable from DataFrames and SQL.

Each rule has a built-in expression (JVM-side, inside whole-stage codegen) that
the jobs use.  ``register_sql_functions`` exposes the same rules to SQL as
SQL-bodied temporary functions, which Catalyst inlines -- no Python worker.
The pandas forms (Arrow batches) serve callers that need Python per batch,
such as ``mapInPandas`` over a partition; they give the same results.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Salary bands: lower bounds belong to the higher band.
BAND_BOUNDS = ((100000, "Band A"), (80000, "Band B"), (70000, "Band C"))
BAND_OTHER = "Band D"
BAND_UNKNOWN = "Unknown"

# Seniority levels by salary.
LEVEL_BOUNDS = ((95000, "Senior"), (75000, "Mid"))
LEVEL_OTHER = "Junior"

# Two-tier tax: rate applied at or above the threshold, and below it.
TAX_THRESHOLD = 90000
TAX_HIGH_KEEP = "0.70"
TAX_LOW_KEEP = "0.78"
GROWTH_3YR = "1.157625"  # 1.05 ** 3


def salary_band(salary: Column) -> Column:
    expr = F.when(salary.isNull(), F.lit(BAND_UNKNOWN))
    for bound, name in BAND_BOUNDS:
        expr = expr.when(salary >= bound, F.lit(name))
    return expr.otherwise(F.lit(BAND_OTHER))


def salary_level(salary: Column) -> Column:
    expr = F.when(salary.isNull(), F.lit(None).cast("string"))
    for bound, name in LEVEL_BOUNDS:
        expr = expr.when(salary >= bound, F.lit(name))
    return expr.otherwise(F.lit(LEVEL_OTHER))


def net_salary(salary: Column) -> Column:
    """Salary after the two-tier tax, exact in decimal, returned as double."""
    keep = F.when(salary >= TAX_THRESHOLD, F.lit(TAX_HIGH_KEEP).cast("decimal(3,2)")).otherwise(
        F.lit(TAX_LOW_KEEP).cast("decimal(3,2)"))
    return (salary * keep).cast("double")


def salary_after_growth(salary: Column) -> Column:
    """Salary after three years of 5% growth, rounded half up to cents, as double."""
    return F.round(salary * F.lit(GROWTH_3YR).cast("decimal(7,6)"), 2).cast("double")


def salary_history(salary: Column, years: int = 3) -> Column:
    """[salary x 0.95^i for i in 0..years-1], each rounded half up to cents; [] for NULL."""
    factors = [F.lit(f"{0.95 ** i:.{2 * i}f}" if i else "1").cast(f"decimal({2 * i + 1},{2 * i})")
               for i in range(years)]
    values = F.array(*[F.round(salary * f, 2).cast("decimal(12,2)") for f in factors])
    return F.when(salary.isNull(), F.array().cast("array<decimal(12,2)>")).otherwise(values)


def split_first_space(name: Column) -> tuple[Column, Column]:
    """Trim, then cut at the first space: (before, after); after is NULL with no space."""
    t = F.trim(name)
    pos = F.instr(t, " ")
    first = F.when(pos > 0, F.substring_index(t, " ", 1)).otherwise(t)
    last = F.when(pos > 0, F.substring(t, pos + 1, 1 << 30))
    return first, last


SQL_FUNCTIONS = {
    "salary_band": """CREATE OR REPLACE TEMPORARY FUNCTION salary_band(salary DECIMAL(10,2))
        RETURNS STRING RETURN CASE WHEN salary IS NULL THEN 'Unknown'
        WHEN salary >= 100000 THEN 'Band A' WHEN salary >= 80000 THEN 'Band B'
        WHEN salary >= 70000 THEN 'Band C' ELSE 'Band D' END""",
    "salary_level": """CREATE OR REPLACE TEMPORARY FUNCTION salary_level(salary DECIMAL(10,2))
        RETURNS STRING RETURN CASE WHEN salary IS NULL THEN NULL
        WHEN salary >= 95000 THEN 'Senior' WHEN salary >= 75000 THEN 'Mid' ELSE 'Junior' END""",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the salary rules as SQL functions of this session; returns their names."""
    for stmt in SQL_FUNCTIONS.values():
        spark.sql(stmt)
    return list(SQL_FUNCTIONS)


def level_batches(batches):
    """``mapInPandas`` body: add the seniority level to each Arrow batch, no shuffle."""
    for pdf in batches:
        pdf = pdf.reset_index(drop=True)
        s = pd.to_numeric(pdf["salary"], errors="coerce")
        level = pd.Series([None] * len(pdf), dtype="object")
        level[s < LEVEL_BOUNDS[1][0]] = LEVEL_OTHER
        level[s >= LEVEL_BOUNDS[1][0]] = LEVEL_BOUNDS[1][1]
        level[s >= LEVEL_BOUNDS[0][0]] = LEVEL_BOUNDS[0][1]
        pdf = pdf.copy()
        pdf["level"] = level.values
        yield pdf


def band_series(salary: pd.Series) -> pd.Series:
    """Salary band of each value of a pandas Series (NULL arrives as NaN or None)."""
    s = pd.to_numeric(salary, errors="coerce").reset_index(drop=True)
    out = pd.Series([BAND_OTHER] * len(s), dtype="object")
    for bound, name in reversed(BAND_BOUNDS):
        out[s >= bound] = name
    out[s.isna()] = BAND_UNKNOWN
    return out


def salary_band_pandas():
    """Arrow-batched UDF form of ``salary_band``; built on call, as it needs a session."""
    return F.pandas_udf(band_series, "string")


# -- Python forms of the rules -------------------------------------------------------------
# The jobs use the built-in expressions above.  These forms are for callers whose rule
# needs Python; each is checked equal to its built-in twin.

def band_value(salary):
    """Row-at-a-time rule: salary band of one value (Decimal, float or None)."""
    if salary is None:
        return BAND_UNKNOWN
    for bound, name in BAND_BOUNDS:
        if salary >= bound:
            return name
    return BAND_OTHER


def salary_band_udf():
    """Row-at-a-time Python UDF form of ``salary_band`` (the slow path; prefer the expression)."""
    return F.udf(band_value, "string")


def register_python_udfs(spark: SparkSession) -> None:
    """Register the Python forms for SQL: ``salary_band_py(salary)``, ``parse_name_py(name)``."""
    spark.udf.register("salary_band_py", band_value, "string")
    spark.udf.register("parse_name_py", parse_name, "struct<first:string,last:string>")


def parse_name(name):
    """Split a name at its first space into (first, last); last is None without a space."""
    if name is None:
        return None
    t = name.strip(" ")
    first, sep, last = t.partition(" ")
    return (first, last if sep else None)


def parse_name_udf():
    return F.udf(parse_name, "struct<first:string,last:string>")


def history_values(salary, years: int = 3):
    """[salary x 0.95^i] rounded half up to cents; [] for None."""
    from decimal import ROUND_HALF_UP, Decimal
    if salary is None:
        return []
    s = Decimal(str(salary))
    return [(s * Decimal("0.95") ** i).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for i in range(years)]


def salary_history_udf():
    return F.udf(history_values, "array<decimal(12,2)>")


def _profile_series(first: pd.Series, last: pd.Series, dept: pd.Series, salary: pd.Series) -> pd.Series:
    out = []
    for f, la, d, s in zip(first, last, dept, salary):
        if s is None or d is None or f is None or la is None or (isinstance(s, float) and pd.isna(s)):
            out.append(None)
        else:
            out.append(f"{f} {la} [{d}] ${int(s)}")
    return pd.Series(out, dtype="object")


def profile_pandas_udf():
    """Arrow-batched UDF over three columns and the salary: 'First Last [Department] $71000'."""
    return F.pandas_udf(_profile_series, "string")


def zscore_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """``applyInPandas`` body: salary z-score within one group (sample deviation, 4 places)."""
    s = pd.to_numeric(pdf["salary"], errors="coerce").astype("float64")
    n, sd = s.count(), s.std(ddof=1)
    z = ((s - s.mean()) / sd).round(4) if n >= 2 and sd and sd == sd else pd.Series([None] * len(pdf))
    out = pdf[["employee_id", "department_id", "salary"]].copy()
    out["salary_zscore"] = [None if (v is None or v != v) else float(v) for v in z]
    return out


def lookup_udf(spark: SparkSession, mapping: dict, default: str = "Unknown"):
    """UDF reading a broadcast dictionary (one copy per executor, not per task)."""
    b = spark.sparkContext.broadcast(dict(mapping))
    return F.udf(lambda k: b.value.get(k, default), "string")
