"""UPDATE, DELETE and MERGE semantics on small tables."""

import pytest
from pyspark.sql import functions as F

from shoreline.operators.mutate import MergeConflict, delete, merge, update, upsert_all


def test_update_null_condition_changes_nothing(spark):
    df = spark.createDataFrame([(1, None), (2, 10), (3, 5)], "id int, v int")
    out = update(df, F.col("v") > 6, {"v": F.col("v") * 2, "id": F.col("id") + F.col("v")})
    assert sorted(tuple(r) for r in out.collect()) == [(1, None), (3, 5), (12, 20)]


def test_delete_keeps_null_condition_rows(spark):
    df = spark.createDataFrame([(1, None), (2, 10)], "id int, v int")
    assert [r["id"] for r in delete(df, F.col("v") > 6).collect()] == [1]


def test_merge_branches(spark):
    target = spark.createDataFrame([(1, "a", 10, False), (2, "b", 20, True), (3, "c", 30, False)],
                                   "id int, name string, qty int, old boolean")
    source = spark.createDataFrame([(1, "A", 11), (4, "D", 44)], "id int, name string, qty int")
    out = merge(target, source, ["id"], update_set={"qty": "qty"},
                insert_values={"name": "name", "qty": "qty", "old": F.lit(False)},
                delete_not_matched_by_source=F.col("old"))
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", 11, False), (3, "c", 30, False), (4, "D", 44, False)]


def test_merge_null_keys_are_not_matches(spark):
    target = spark.createDataFrame([(None, 1)], "id int, v int")
    source = spark.createDataFrame([(None, 2)], "id int, v int")
    out = merge(target, source, ["id"], update_set={"v": "v"}, insert_values={"v": "v"})
    assert sorted(r["v"] for r in out.collect()) == [1, 2]


def test_merge_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([(1, 1)], "id int, v int")
    source = spark.createDataFrame([(1, 2), (1, 3)], "id int, v int")
    with pytest.raises(MergeConflict):
        merge(target, source, ["id"], update_set={"v": "v"})


def test_upsert_all_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C")], "id int, v string")
    once = upsert_all(target, source, ["id"])
    twice = upsert_all(once, source, ["id"])
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect()) == [
        (1, "a"), (2, "B"), (3, "C")]
