"""Comparing a Spark result with rows from another engine, as multisets.

Values are normalised first: decimals and floats to rounded floats, timestamps
to ISO text, arrays to tuples, maps to sorted item tuples, NULL to a marker.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v, places=6):
    if v is None:
        return ("<null>",)
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return ("<nan>",)
        return round(f, places)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places=6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def diff(spark_rows, other_rows, places=6, show=5) -> str | None:
    """None when equal as multisets, else a short description of the difference."""
    a, b = normalise(spark_rows, places), normalise(other_rows, places)
    if a == b:
        return None
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"spark rows={sum(a.values())} other rows={sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in other: {only_b}")
