"""Change rows replay to the snapshots they were derived from; pruning keeps later states."""

import datetime as dt

from pyspark.sql import functions as F

from shoreline.operators import history as hist

PAYLOAD = ["name", "price"]


def _snap(spark, rows):
    return spark.createDataFrame(rows, "product_id long, name string, price int")


def test_as_of_replays_each_snapshot(spark):
    snaps = [[(1, "a", 1), (2, "b", 2)], [(1, "a", 5), (3, None, 3)], [(1, "a", 5), (2, "b", 9), (3, "", 3)], []]
    log, prev = None, _snap(spark, [])
    t0 = dt.datetime(2024, 1, 1)
    for v, rows in enumerate(snaps):
        cur = _snap(spark, rows)
        ch = hist.changes_between(prev, cur, "product_id", PAYLOAD, PAYLOAD).withColumn(
            "commit_version", F.lit(v).cast("long")).withColumn(
            "commit_timestamp", F.lit(t0 + dt.timedelta(hours=v)).cast("timestamp_ntz"))
        log = ch if log is None else log.unionByName(ch)
        prev = cur
    for v, rows in enumerate(snaps):
        state = hist.state_as_of(log, "product_id", PAYLOAD, version=v).drop("commit_version")
        assert sorted(tuple(r) for r in state.collect()) == sorted(rows)
    cutoff = F.lit(t0 + dt.timedelta(hours=2)).cast("timestamp_ntz")
    pruned = hist.prune(log, "product_id", PAYLOAD, cutoff)
    assert pruned.count() < log.count()
    for v in (2, 3):
        full = hist.state_as_of(log, "product_id", PAYLOAD, version=v).collect()
        part = hist.state_as_of(pruned, "product_id", PAYLOAD, version=v).collect()
        assert sorted(map(tuple, full)) == sorted(map(tuple, part))
