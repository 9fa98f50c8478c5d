"""Row fingerprints for change detection.

Fields are encoded as a JSON array before hashing, so field boundaries are
kept ('ab','c' differs from 'a','bc') and NULL differs from the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(*cols: str) -> Column:
    """16-byte MD5 digest of an unambiguous encoding of ``cols``."""
    return F.unhex(F.md5(F.to_json(F.array(*[F.col(c).cast("string") for c in cols]))))
