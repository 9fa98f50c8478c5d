"""Incremental loads: marks advance after writes, re-runs add nothing, windows partition the load."""

from pyspark.sql import functions as F

from shoreline.plans import api


def test_watermark_runs_take_only_newer_records(spark, data_root):
    out = api.api_incremental_watermark(spark, f"{data_root}/sf0.01")
    runs = {r["run_no"]: r for r in out.groupBy("run_no").agg(
        F.min("updated_at").alias("lo"), F.max("updated_at").alias("hi"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(runs) == {1, 2}
    assert runs[2]["lo"] > runs[1]["hi"]
    assert out.groupBy("run_no", "id").count().filter("count > 1").count() == 0
