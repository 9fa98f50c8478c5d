"""Laws of jobs whose exact output is open: fingerprints, samples, approximate quartiles."""

import math

from pyspark.sql import functions as F

from shoreline.functions.hashing import row_hash
from shoreline.plans import reports


def test_fingerprint_keeps_fields_apart_and_null_apart_from_empty(spark):
    # Made-up staged rows for the test.
    rows = [("ab", "c", "x"), ("a", "bc", "x"), (None, "c", "x"), ("", "c", "x"), ("ab", "c", "x")]
    df = spark.createDataFrame(rows, "customer_name string, email string, country string")
    fp = [bytes(r[0]) for r in df.select(row_hash("customer_name", "email", "country")).collect()]
    assert len(set(fp[:4])) == 4 and fp[0] == fp[4] and all(len(f) == 16 for f in fp)


def test_sample_size_within_four_deviations_and_stable(spark, data_root):
    path = f"{data_root}/sf0.01"
    n = spark.read.parquet(f"{path}/shop_orders.parquet").count()
    f = 0.01
    a = reports.sample_orders(spark, path, fraction=f, seed=7)
    b = reports.sample_orders(spark, path, fraction=f, seed=7)
    k = a.count()
    assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert a.exceptAll(b).count() == 0 and a.select("order_id").distinct().count() == k


def test_approximate_quartiles_are_within_one_percent_rank(spark, data_root):
    path = f"{data_root}/sf0.01"
    s = reports.order_value_summary(spark, path).first()
    nets = [r[0] for r in reports.order_nets(spark.read.parquet(f"{path}/shop_orders.parquet"),
                                            spark.read.parquet(f"{path}/order_lines.parquet"))
            .filter(F.col("net").isNotNull()).select(F.col("net").cast("double")).collect()]
    nets.sort()
    n = len(nets)
    assert s["count"] == n and math.isclose(s["min"], nets[0]) and math.isclose(s["max"], nets[-1])
    for q, v in ((0.25, s["p25"]), (0.5, s["p50"]), (0.75, s["p75"])):
        ranks = [i for i, x in enumerate(nets) if math.isclose(x, v)]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_fulfilment_quantiles_are_actual_days_within_rank(spark, data_root):
    path = f"{data_root}/sf0.01"
    out = {r["order_month"]: r for r in reports.order_fulfilment_time(spark, path).collect()}
    o = spark.read.parquet(f"{path}/shop_orders.parquet")
    st = F.lower(F.trim("status"))
    days = (o.filter(st.isin("shipped", "delivered") & F.col("ship_date").isNotNull()
                     & (F.col("ship_date") >= F.col("order_date")))
            .select(F.date_format("order_date", "yyyy-MM").alias("m"),
                    F.datediff(F.to_date("ship_date"), F.to_date("order_date")).alias("d")).collect())
    by = {}
    for r in days:
        by.setdefault(r["m"], []).append(r["d"])
    assert set(by) == set(out)
    for m, vals in by.items():
        vals.sort()
        n = len(vals)
        row = out[m]
        assert row["orders"] == n and abs(float(row["avg_days"]) - sum(vals) / n) < 0.006
        for q, v in ((0.5, row["p50_days"]), (0.9, row["p90_days"])):
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i + 1 - q * n) for i in ranks) <= max(1, 0.01 * n)


def test_cube_equals_the_four_grouping_sets(spark, data_root):
    path = f"{data_root}/odd"
    a = reports.report_revenue_grouping_sets(spark, path)
    b = reports.report_revenue_grouping_sets(spark, path, use_cube=True)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
