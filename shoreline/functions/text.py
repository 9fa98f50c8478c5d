"""Text cleaning expressions.

Unicode normalisation has no Spark built-in, so ``nfc`` is an Arrow-batched pandas
UDF (one vectorised call per batch); everything else stays JVM-side.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoreline.functions.retail import LOYALTY_TIERS

DEFAULT_TIER = "Bronze"


def _nfc_series(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(col: Column) -> Column:
    """Unicode NFC form of a string column (composed and decomposed accents become equal)."""
    return F.pandas_udf(_nfc_series, "string")(col)


def clean_name(col: Column) -> Column:
    return nfc(F.trim(col))


def clean_email(col: Column) -> Column:
    """Trimmed, lower-cased, NFC; NULL when NULL, empty or without '@'."""
    e = F.lower(F.trim(col))
    return F.when(e.contains("@"), nfc(e))


def clean_tier(col: Column) -> Column:
    """One of the loyalty tiers, matched trimmed and case-insensitively; anything else is Bronze."""
    t = F.lower(F.trim(col))
    expr = None
    for tier in LOYALTY_TIERS:
        expr = (F.when(t == tier.lower(), F.lit(tier)) if expr is None
                else expr.when(t == tier.lower(), F.lit(tier)))
    return expr.otherwise(F.lit(DEFAULT_TIER))
