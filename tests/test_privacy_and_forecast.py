"""The index of personal data, the demand forecast and groups of accounts, on made-up rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shoreline.functions.retail import distinct_lines, not_cancelled
from shoreline.operators.graph import components, shared_value_edges
from shoreline.plans import baskets, privacy
from shoreline.sources.tables import read_table


def test_addresses_are_found_wherever_they_lie(spark):
    lines = ['1,"Ann <A.B@x.test>",b@x.test;A.b@X.test', "bad line with c@@x.test @x.test x@", "no address", None]
    bodies = ['[{"email":"jos\\u00e9@x.test","note":"a\\nd@x.test"},{"email":"cut@x.te', "\\ud83d\\ude00@x.test", "e\\u0040x.test"]
    found = privacy.address_index({
        "landing_lines": spark.createDataFrame([(line, "x") for line in lines], "line string, email string"),
        "staff": spark.createDataFrame([("b@x.test",), ("B@x.test",), (None,)], "email string"),
        "web_responses": spark.createDataFrame([(b,) for b in bodies], "body string")}).collect()
    assert {tuple(r) for r in found} == {
        ("a.b@x.test", "landing_lines", 1), ("b@x.test", "landing_lines", 1), ("b@x.test", "staff", 2), ("jos\u00e9@x.test", "web_responses", 1),
        ("d@x.test", "web_responses", 1), ("cut@x.te", "web_responses", 1), ("\U0001f600@x.test", "web_responses", 1), ("e@x.test", "web_responses", 1)}


def test_forecast_beats_last_years_month_and_ignores_the_future(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    products, orders, lines = (read_table(spark, path, t) for t in ("products", "shop_orders", "order_lines"))
    sold = distinct_lines(lines).join(orders.where(not_cancelled(F.col("status"))), "order_id").groupBy(
        "product_id", F.date_format("order_date", "yyyy-MM").alias("month")).agg(F.sum("quantity").alias("n")).collect()
    sold = {(r["product_id"], r["month"]): r["n"] for r in sold}
    for year, month in ((2023, 3), (2023, 12), (2024, 6)):
        now, before = f"{year}-{month:02}", f"{year - 1}-{month:02}"
        found = {r[0]: r[1] for r in baskets.forecast_units(products, orders, lines, now).collect()}
        error = sum((e - sold.get((p, now), 0)) ** 2 for p, e in found.items())
        plain = sum((sold.get((p, before), 0) - sold.get((p, now), 0)) ** 2 for p in found)
        assert error < plain
        past = orders.where(F.col("order_date") < dt.datetime(year, month, 1))
        assert {r[0]: r[1] for r in baskets.forecast_units(products, past, lines, now).collect()} == found


def test_groups_connect_over_many_steps(spark):
    rows = [(i, f"v{i // 2}") for i in range(40)] + [(i, f"w{(i + 1) // 2}") for i in range(40)] + [(100, "a"), (101, "a"), (102, "b")] + [(n, "hot") for n in range(200, 260)]
    found = {r["node"]: r["component"] for r in components(shared_value_edges(spark.createDataFrame(rows, "id long, v string"), "id", "v")).collect()}
    assert found == {i: 0 for i in range(40)} | {100: 100, 101: 100} | {n: 200 for n in range(200, 260)}
