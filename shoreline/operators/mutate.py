"""Row mutations of a table held as files: each returns the table's next state.

UPDATE, DELETE and MERGE become one projection, filter or join, so the new
state is computed in one pass and written to a new location (never over the
files the plan is reading).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MergeConflict(ValueError):
    """Several source rows match one target row."""


def update(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """UPDATE ... SET ... WHERE: every assignment reads the old row; NULL condition changes nothing."""
    hit = F.coalesce(condition, F.lit(False))
    return df.select(*[(F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
                        if c in assignments else F.col(c)) for c in df.columns])


def delete(df: DataFrame, condition: Column) -> DataFrame:
    """DELETE WHERE: removes rows where the condition is true; NULL keeps the row."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def assert_unique_source(source: DataFrame, on: list[str]) -> None:
    if not source.groupBy(*on).count().filter(F.col("count") > 1).isEmpty():
        raise MergeConflict(f"several source rows match one target row on {on}")


def merge(target: DataFrame, source: DataFrame, on: list[str], update_set: dict[str, str] | None = None,
          insert_values: dict[str, "str | Column"] | None = None,
          delete_not_matched_by_source: Column | None = None,
          check_unique: bool = True) -> DataFrame:
    """MERGE INTO target USING source ON keys.

    ``update_set`` maps target columns to source columns for matched rows (others keep
    their values); ``insert_values`` gives the new row's columns for unmatched source
    rows, each a source column name or a literal Column (missing columns are NULL,
    key columns come from the source); rows the
    source lacks are deleted where ``delete_not_matched_by_source`` (over target
    columns) is true.  Sides are told apart by presence flags, not by NULL keys.
    """
    if check_unique:
        assert_unique_source(source, on)
    src_cols = [c for c in source.columns if c not in on]
    s = source.select(*[F.col(k) for k in on], *[F.col(c).alias(f"__s_{c}") for c in src_cols],
                      F.lit(True).alias("__in_s"))
    t = target.withColumn("__in_t", F.lit(True))
    j = t.join(s, on, "full")
    in_t, in_s = F.col("__in_t").isNotNull(), F.col("__in_s").isNotNull()

    def src(c):
        return F.col(f"__s_{c}") if c in src_cols else F.col(c)

    out_cols = []
    for c in target.columns:
        dtype = target.schema[c].dataType
        matched = src(update_set[c]) if update_set and c in update_set else F.col(c)
        if c in on:
            inserted = F.col(c)
        elif insert_values and c in insert_values:
            v = insert_values[c]
            inserted = src(v) if isinstance(v, str) else v
        else:
            inserted = F.lit(None)
        expr = F.when(in_t & in_s, matched).when(in_s, inserted).otherwise(F.col(c))
        out_cols.append(expr.cast(dtype).alias(c))
    keep = in_t | (F.lit(insert_values is not None) & in_s)
    if delete_not_matched_by_source is not None:
        keep = keep & ~(in_t & ~in_s & F.coalesce(delete_not_matched_by_source, F.lit(False)))
    return j.filter(keep).select(*out_cols)


def upsert_all(target: DataFrame | None, source: DataFrame, on: list[str]) -> DataFrame:
    """Whole-row upsert (update all on match, insert all otherwise); idempotent."""
    if target is None:
        return source
    return target.join(source.select(*on), on, "left_anti").unionByName(source)
