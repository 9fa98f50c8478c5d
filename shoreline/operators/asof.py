"""As-of join: each row with the state that was in force at its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.operators.windows import ordered_sequence


def as_of_join(rows: DataFrame, changes: DataFrame, key: str, time: str, change_time: str, rank: Column,
               state: dict[str, Column], row_id: str, buckets: int | None = None) -> DataFrame:
    """Add to each row the ``state`` of its ``key`` at ``time``: that of the change with the highest
    ``rank`` among those at or before it, NULL when there is none.

    Rows and changes are merged into one sequence by key and time, and the highest change so far is
    carried along it.  A key with many rows is spread over tasks, and no row is ever
    paired with more than one change.  ``row_id`` is unique per row; ``rank`` decides among
    changes whatever their order in time.
    """
    found = F.struct(rank.alias("_rank"), *(c.alias(f"_{name}") for name, c in state.items()))
    events = changes.select(F.col(key).alias("_k"), F.col(change_time).alias("_t"), F.lit(None).cast("long").alias("_id"), found.alias("_state"))
    events = events.unionByName(rows.select(
        F.col(key).alias("_k"), F.col(time).alias("_t"), F.col(row_id).cast("long").alias("_id"), F.struct(*rows.columns).alias("_row")),
        allowMissingColumns=True)
    # A change has no row id and so comes before the rows of the same instant.
    held = ordered_sequence(events, ["_t", "_id"], ("_k",), running={"state": ("max", "_state")}, prefix="_so_far", buckets=buckets)
    return held.where("_row is not null").select("_row.*", *(F.col(f"_so_far_state._{name}").alias(name) for name in state))
