"""Missing values: dropping, filling, replacing, NaN handling, imputation, forward fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreline.functions.exact import ratio_half_up


def drop_incomplete(df: DataFrame, how: str = "any", thresh: int | None = None,
                    subset: list[str] | None = None) -> DataFrame:
    """Drop rows with any (or all) NULL or NaN values in ``subset``, or fewer than ``thresh`` values."""
    return df.na.drop(how=how, thresh=thresh, subset=subset)


def fill_defaults(df: DataFrame, values: dict) -> DataFrame:
    """Fill NULLs per column; each value fills only a column of its own type."""
    return df.na.fill(values)


def replace_values(df: DataFrame, mapping: dict, subset: list[str] | None = None) -> DataFrame:
    """Replace whole values (e.g. sentinels) in ``subset``."""
    return df.na.replace(mapping, subset=subset)


def nan_to_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """NaN is a value in Spark, distinct from NULL; turn it into NULL in ``cols``."""
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})


def impute(df: DataFrame, cols: list[str], strategy: str = "mean", scale: int = 2) -> DataFrame:
    """Fill NULLs with the column's mean (exact, rounded half up) or median; one aggregation."""
    if strategy == "mean":
        stats = df.agg(*[F.struct(F.sum(c).alias("t"), F.count(c).alias("n")).alias(c) for c in cols]).first()
        fills = {c: ratio_half_up(F.lit(stats[c]["t"]), F.lit(stats[c]["n"]), 6, scale)
                 for c in cols}
    elif strategy == "median":
        stats = df.agg(*[F.median(c).alias(c) for c in cols]).first()
        fills = {c: F.round(F.lit(stats[c]), scale) for c in cols}
    else:
        raise ValueError(f"unknown strategy {strategy}")
    return df.withColumns({c: F.coalesce(F.col(c), fills[c].cast(df.schema[c].dataType)) for c in cols})


def forward_fill(df: DataFrame, cols: list[str], order: list[str], by: list[str]) -> DataFrame:
    """Carry each column's last non-NULL value forward within ``by`` in ``order``; leading NULLs stay.

    Meant for keys whose rows are bounded (a customer's daily snapshots, a series' months).
    """
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
