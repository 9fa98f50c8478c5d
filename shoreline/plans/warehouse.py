"""Customer dimension loads from the daily staged snapshots.

Every staged day is first reduced to one row per customer (latest loaded_at).
A key has at most one snapshot row per load day, so windows partitioned by key
stay bounded by the number of load days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.functions.hashing import row_hash
from shoreline.operators.windows import ordered_sequence
from shoreline.session import shared_root
from shoreline.sources.tables import read_table

TRACKED = ["customer_name", "email", "country"]


def daily_snapshots(stage: DataFrame) -> DataFrame:
    """One row per (customer_id, load_date): the latest loaded_at of that day."""
    payload = F.struct(*TRACKED, "loaded_at")
    g = stage.groupBy("customer_id", "load_date").agg(F.max_by(payload, F.col("loaded_at")).alias("r"))
    return g.select("customer_id", "load_date", *[F.col(f"r.{c}").alias(c) for c in TRACKED],
                    F.col("r.loaded_at").alias("loaded_at"))


def _load_days(snap: DataFrame) -> DataFrame:
    """Load dates numbered 0.. in order: one row per staged day, bounded by the calendar,
    so it is broadcast where it is joined."""
    days = snap.select("load_date").distinct()
    return days.withColumn("day_no", (F.row_number().over(Window.orderBy("load_date")) - 1).cast("long"))


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-length digest of name, email and country per distinct staged row."""
    stage = read_table(spark, data_dir, "customer_stage").distinct()
    return stage.select("customer_id", "loaded_at", row_hash(*TRACKED).alias("fingerprint"))


def customer_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change feed between consecutive daily snapshots (version = load-day number)."""
    snap = daily_snapshots(read_table(spark, data_dir, "customer_stage"))
    days = F.broadcast(_load_days(snap))
    s = snap.join(days, "load_date")
    cur = s.select("customer_id", F.col("day_no").alias("v"), *[F.col(c).alias(f"n_{c}") for c in TRACKED],
                   F.lit(True).alias("in_new"))
    prev = s.select("customer_id", (F.col("day_no") + 1).alias("v"), *[F.col(c).alias(f"o_{c}") for c in TRACKED],
                    F.lit(True).alias("in_old"))
    top = days.agg(F.max("day_no")).scalar()
    j = cur.join(prev, ["customer_id", "v"], "full").filter(F.col("v") <= top)
    differs = F.lit(False)
    for c in TRACKED:
        differs = differs | ~F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}"))
    new = F.struct(*[F.col(f"n_{c}").alias(c) for c in TRACKED])
    old = F.struct(*[F.col(f"o_{c}").alias(c) for c in TRACKED])

    def entry(kind, vals):
        return F.struct(F.lit(kind).alias("change_type"), vals.alias("v"))

    empty = F.array().cast("array<struct<change_type:string,v:struct<customer_name:string,email:string,country:string>>>")
    entries = (F.when(F.col("in_old").isNull(), F.array(entry("insert", new)))
               .when(F.col("in_new").isNull(), F.array(entry("delete", old)))
               .when(differs, F.array(entry("update_preimage", old), entry("update_postimage", new)))
               .otherwise(empty))
    rows = j.select("customer_id", "v", F.explode(entries).alias("e"))
    return rows.join(days, rows["v"] == days["day_no"]).select(
        "customer_id", *[F.col(f"e.v.{c}").alias(c) for c in TRACKED], F.col("e.change_type").alias("change_type"),
        F.col("v").cast("bigint").alias("commit_version"), F.col("load_date").alias("commit_date"))


def sync_day(dim: DataFrame | None, day_rows: DataFrame, day) -> DataFrame:
    """One dimension merge for one load day.

    New keys are inserted active; a changed hash takes the staged values; an
    inactive key returning unchanged is reactivated; an active key absent that day
    is deactivated.  ``updated_on``/``created_on`` carry the load day.
    """
    d = F.lit(day).cast("date")
    s = day_rows.select("customer_id", *[F.col(c).alias(f"s_{c}") for c in TRACKED],
                        row_hash(*TRACKED).alias("s_hash"), F.lit(True).alias("_in_s"))
    if dim is None:
        return s.select("customer_id", *[F.col(f"s_{c}").alias(c) for c in TRACKED],
                        F.col("s_hash").alias("row_hash"), F.lit(True).alias("is_active"),
                        d.alias("created_on"), d.alias("updated_on"))
    t = dim.withColumn("_in_t", F.lit(True))
    j = t.join(s, "customer_id", "full")
    in_t, in_s = F.col("_in_t").isNotNull(), F.col("_in_s").isNotNull()
    changed = in_t & in_s & (F.col("row_hash") != F.col("s_hash"))
    reactivate = in_t & in_s & (F.col("row_hash") == F.col("s_hash")) & ~F.col("is_active")
    deactivate = in_t & ~in_s & F.col("is_active")
    take_stage = ~in_t | changed
    cols = [F.when(take_stage, F.col(f"s_{c}")).otherwise(F.col(c)).alias(c) for c in TRACKED]
    return j.select(
        "customer_id", *cols,
        F.when(take_stage, F.col("s_hash")).otherwise(F.col("row_hash")).alias("row_hash"),
        F.when(deactivate, F.lit(False)).when(in_s, F.lit(True)).otherwise(F.col("is_active")).alias("is_active"),
        F.when(~in_t, d).otherwise(F.col("created_on")).alias("created_on"),
        F.when(~in_t | changed | reactivate | deactivate, d).otherwise(F.col("updated_on")).alias("updated_on"))


def sync_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily snapshots to an initially empty dimension, one merge per load day.

    Each day's state is checkpointed to the shared folder so the next merge starts
    from stored rows rather than replaying every earlier day.
    """
    shared_root(spark)
    snap = daily_snapshots(read_table(spark, data_dir, "customer_stage")).checkpoint(eager=True)
    dim = None
    for row in snap.select("load_date").distinct().orderBy("load_date").collect():
        day_rows = snap.filter(F.col("load_date") == row["load_date"])
        dim = sync_day(dim, day_rows, row["load_date"]).checkpoint(eager=True)
    return dim.select("customer_id", *TRACKED, "is_active", "created_on", "updated_on")


def customer_dimension_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history: a version per run of consecutive load days with the same hash.

    A version closes on the first load day on which its key is absent or changed
    (valid_to = that day); the open version has valid_to NULL.
    """
    snap = daily_snapshots(read_table(spark, data_dir, "customer_stage"))
    days = F.broadcast(_load_days(snap))
    top = days.agg(F.max("day_no")).scalar()
    s = snap.join(days, "load_date").withColumn("h", row_hash(*TRACKED))
    w = Window.partitionBy("customer_id").orderBy("day_no")
    starts = (F.lag("day_no").over(w).isNull() | (F.lag("day_no").over(w) != F.col("day_no") - 1)
              | (F.lag("h").over(w) != F.col("h")))
    s = s.withColumn("new_run", starts.cast("int"))
    s = s.withColumn("version", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = s.groupBy("customer_id", "version").agg(
        F.min_by(F.struct(*TRACKED), F.col("day_no")).alias("r"), F.min("load_date").alias("valid_from"),
        F.max("day_no").alias("last_day"))
    closing = days.select(F.col("day_no").alias("close_no"), F.col("load_date").alias("valid_to"))
    out = runs.join(closing, runs["last_day"] + 1 == closing["close_no"], "left")
    return out.select("customer_id", F.col("version").cast("int"), *[F.col(f"r.{c}").alias(c) for c in TRACKED],
                      "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def assign_surrogate_keys(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """Sequential keys start+1.. for staged customers by first load date, then id.

    The numbering is a distributed ordered sequence, not a single-task row_number.
    """
    stage = read_table(spark, data_dir, "customer_stage")
    members = stage.groupBy("customer_id").agg(F.min("load_date").alias("first_load_date"))
    seq = ordered_sequence(members, ["first_load_date", "customer_id"], prefix="k")
    return seq.select("customer_id", (F.col("k_pos") + F.lit(start)).cast("bigint").alias("customer_key"),
                      "first_load_date")


def stage_country_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a missing or empty country with the customer's last known one (by load day)."""
    snap = daily_snapshots(read_table(spark, data_dir, "customer_stage"))
    known = F.when(F.col("country") != "", F.col("country"))
    w = Window.partitionBy("customer_id").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return snap.select("customer_id", "load_date", "country",
                       F.last(known, ignorenulls=True).over(w).alias("country_filled"))
