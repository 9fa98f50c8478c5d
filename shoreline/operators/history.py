"""Table history kept as change rows, and the operations of a versioned table on it.

A history table holds one row per change: key, payload columns, ``change_type``
(insert, update_preimage, update_postimage, delete), ``commit_version`` and
``commit_timestamp``.  The state at a version is, per key, the latest row that
sets or removes it; everything here is a filter plus one aggregation by key
(``max_by`` with partial aggregation), so no step holds a key's whole history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATE_TYPES = ("insert", "update_postimage", "delete")


def order_key() -> Column:
    # Within one version a delete is applied before an insert or post-image.
    prio = F.when(F.col("change_type") == "delete", F.lit(0)).otherwise(F.lit(1))
    return F.struct(F.col("commit_version"), prio)


def state_as_of(history: DataFrame, key: str, payload: list[str], version: int | None = None,
                timestamp: str | None = None, keep_meta: bool = False) -> DataFrame:
    """Table state at ``version`` (or at ``timestamp``): one row per live key."""
    h = history.filter(F.col("change_type").isin(*STATE_TYPES))
    if version is not None:
        h = h.filter(F.col("commit_version") <= version)
    if timestamp is not None:
        h = h.filter(F.col("commit_timestamp") <= F.lit(timestamp).cast("timestamp_ntz"))
    cols = payload + ["change_type", "commit_version", "commit_timestamp"]
    latest = h.groupBy(key).agg(F.max_by(F.struct(*cols), order_key()).alias("r"))
    live = latest.filter(F.col("r.change_type") != "delete")
    out = live.select(key, *[F.col(f"r.{c}").alias(c) for c in payload],
                      *([F.col(f"r.{c}").alias(c) for c in ("change_type", "commit_version", "commit_timestamp")]
                        if keep_meta else [F.col("r.commit_version").alias("commit_version")]))
    return out


def changes_between(before: DataFrame, after: DataFrame, key: str, compare: list[str],
                    payload: list[str]) -> DataFrame:
    """Change rows turning ``before`` into ``after`` (NULL-safe comparison of ``compare``).

    insert: key only after (new values); delete: only before (old values);
    update_preimage (old) and update_postimage (new) when any compared column differs.
    """
    b = before.select(key, *[F.col(c).alias(f"_b_{c}") for c in payload], F.lit(True).alias("_inb"))
    a = after.select(key, *[F.col(c).alias(f"_a_{c}") for c in payload], F.lit(True).alias("_ina"))
    j = b.join(a, key, "full")
    differs = reduce(lambda x, y: x | y, [~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}")) for c in compare])
    old = F.struct(*[F.col(f"_b_{c}").alias(c) for c in payload])
    new = F.struct(*[F.col(f"_a_{c}").alias(c) for c in payload])
    entries = (F.when(F.col("_ina").isNull(), F.array(F.struct(F.lit("delete").alias("change_type"), old.alias("v"))))
               .when(F.col("_inb").isNull(), F.array(F.struct(F.lit("insert").alias("change_type"), new.alias("v"))))
               .when(differs, F.array(F.struct(F.lit("update_preimage").alias("change_type"), old.alias("v")),
                                      F.struct(F.lit("update_postimage").alias("change_type"), new.alias("v"))))
               .otherwise(F.array().cast(f"array<struct<change_type:string,v:{old_type(before, payload)}>>")))
    rows = j.select(key, F.explode(entries).alias("e"))
    return rows.select(key, *[F.col(f"e.v.{c}").alias(c) for c in payload], F.col("e.change_type").alias("change_type"))


def old_type(df: DataFrame, payload: list[str]) -> str:
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return "struct<" + ",".join(f"{c}:{fields[c]}" for c in payload) + ">"


def summary(history: DataFrame) -> DataFrame:
    """One row per version: its time and counts of inserts, deletes, updates and keys touched."""
    h = history.distinct()
    return h.groupBy("commit_version").agg(
        F.max("commit_timestamp").alias("commit_timestamp"),
        F.count_if(F.col("change_type") == "insert").alias("inserts"),
        F.count_if(F.col("change_type") == "delete").alias("deletes"),
        F.count_if(F.col("change_type") == "update_postimage").alias("updates"),
        F.count_distinct("product_id").alias("products"))


def prune(history: DataFrame, key: str, payload: list[str], cutoff: Column) -> DataFrame:
    """Drop change rows superseded before ``cutoff``; every state from the cutoff on stays readable.

    Kept: rows at or after the cutoff, plus, of earlier rows, the one deciding each
    live key's state as of the cutoff.
    """
    h = history.distinct()
    recent = h.filter(F.col("commit_timestamp") >= cutoff)
    older = h.filter(F.col("commit_timestamp") <= cutoff).filter(F.col("change_type").isin(*STATE_TYPES))
    cols = [c for c in h.columns if c != key]
    decide = (older.groupBy(key).agg(F.max_by(F.struct(*cols), order_key()).alias("r"))
              .filter(F.col("r.change_type") != "delete")
              .filter(F.col("r.commit_timestamp") < cutoff)
              .select(key, *[F.col(f"r.{c}").alias(c) for c in cols]))
    return recent.unionByName(decide.select(*h.columns))
