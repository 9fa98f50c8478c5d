"""Exact decimal rounding.

Spark's decimal division rounds its quotient to a fixed scale, so rounding that
quotient again to cents can move a value lying just below a half-cent boundary.
``ratio_half_up`` rounds a ratio exactly once: with integers a and b,
floor(a / b) is (a - a % b) / b, and the remainder and that division are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(col: Column, precision: int = 18, scale: int = 2) -> Column:
    """Round an exact decimal half up (Spark's decimal ``round``) and fix its type."""
    return F.round(col, scale).cast(f"decimal({precision},{scale})")


def ratio_half_up(num: Column, den: Column, num_scale: int, scale: int = 2,
                  precision: int = 18) -> Column:
    """``num / den`` rounded half up to ``scale`` places, computed exactly.

    ``num`` holds at most ``num_scale`` decimals; ``den`` is a count.  NULL when
    either side is NULL or ``den`` is 0.  Negative ratios round away from zero.
    """
    int_type = "decimal(38,0)"
    m = (num * F.lit(10 ** num_scale)).cast(int_type)
    d = den.cast(int_type)
    if scale >= num_scale:
        m = (m * F.lit(10 ** (scale - num_scale))).cast(int_type)
    else:
        d = (d * F.lit(10 ** (num_scale - scale))).cast(int_type)
    a = (F.abs(m) * F.lit(2) + d).cast(int_type)
    b = (d * F.lit(2)).cast(int_type)
    q = ((a - a % b) / b).cast(int_type)
    signed = F.when(m < 0, -q).otherwise(q)
    value = (signed / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")
    return F.when(d > 0, value)
