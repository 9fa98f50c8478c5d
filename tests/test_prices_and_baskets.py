"""Prices over time and baskets, on a few rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shoreline.plans import baskets, pricing

HISTORY = "product_id long, change_type string, unit_price decimal(10,2), commit_version long, commit_timestamp timestamp_ntz"
LINES = "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2)"
ORDERS = "order_id long, customer_id long, order_date timestamp_ntz, shipping_country string"


def day(n):
    return dt.datetime(2024, 1, n)


def changes(spark, *rows):
    return spark.createDataFrame([(p, kind, price and D(price), version, day(version)) for p, kind, price, version in rows], HISTORY)


CATALOG = [(1, "insert", "5.00", 2), (1, "update_preimage", "5.00", 4), (1, "update_postimage", "6.00", 4), (1, "delete", "6.00", 6),
           (1, "delete", "6.00", 6), (1, "insert", "4.00", 8), (2, "insert", "9.00", 3)]


@pytest.mark.parametrize("buckets", [1, 7])
def test_lines_meet_the_price_in_force(spark, buckets):
    orders = spark.createDataFrame([(i, 1, day(i), "X") for i in range(1, 10)], ORDERS)
    lines = [(i, i, 1, 1, D("5.50")) for i in range(1, 10)] + [(20, 3, 2, 1, None), (21, 2, 2, 1, D("1.00")), (22, 99, 1, 1, D("1.00")), (1, 1, 1, 1, D("5.50"))]
    lines = spark.createDataFrame(lines, LINES)
    found = {r["order_item_id"]: (r["catalog_price"], r["catalog_version"], r["price_gap"])
             for r in pricing.catalog_prices(lines, orders, changes(spark, *CATALOG), buckets).collect()}
    none, five, six, four = (None,) * 3, (D("5.00"), 2, D("0.50")), (D("6.00"), 4, D("-0.50")), (D("4.00"), 8, D("1.50"))
    assert found == {1: none, 2: five, 3: five, 4: six, 5: six, 6: none, 7: none, 8: four, 9: four, 20: (D("9.00"), 3, None), 21: none}


def test_a_later_change_alters_no_earlier_line(spark):
    orders = spark.createDataFrame([(i, 1, day(i), "X") for i in range(1, 10)], ORDERS)
    lines = spark.createDataFrame([(i, i, 1, 1, D("5.50")) for i in range(1, 10)], LINES)
    before = pricing.catalog_prices(lines, orders, changes(spark, *CATALOG)).collect()
    after = pricing.catalog_prices(lines, orders, changes(spark, *CATALOG, (1, "update_postimage", "1.00", 12))).collect()
    assert sorted(before) == sorted(after)


@pytest.mark.parametrize("buckets", [1, 5])
def test_price_lows_and_highs(spark, buckets):
    rows = [(1, "insert", "5.00", 1), (1, "update_postimage", "4.00", 2), (1, "update_postimage", "4.00", 3), (1, "update_postimage", "7.00", 4),
            (1, "delete", "7.00", 5), (1, "insert", "4.00", 6), (1, "update_postimage", "3.00", 6), (1, "update_postimage", "3.00", 6), (2, "insert", "1.00", 1)]
    found = [(r["product_id"], r["commit_version"], r["old_price"], r["unit_price"], r["lowest_price"], r["highest_price"], r["is_new_low"])
             for r in pricing.price_lows(changes(spark, *rows), buckets).collect()]
    assert sorted(found, key=lambda r: (r[:2], -r[3])) == [
        (1, 1, None, D(5), D(5), D(5), False), (1, 2, D(5), D(4), D(4), D(5), True), (1, 4, D(4), D(7), D(4), D(7), False),
        (1, 6, D(7), D(4), D(4), D(7), False), (1, 6, D(4), D(3), D(3), D(7), True), (2, 1, None, D(1), D(1), D(1), False)]


@pytest.mark.parametrize("block", [1, 2, 200])
def test_pairs_of_products(spark, block):
    orders = {1: [1, 2, 3, 4, 5], 2: [1, 2, 3], 3: [2, 1, 1, 9], 4: [3], 5: [8, 9]}
    rows = [(i, order, product, 1, None) for i, (order, product) in enumerate((o, p) for o, ps in orders.items() for p in ps)]
    found = {tuple(r)[:5]: r["lift"] for r in baskets.frequent_pairs(spark.createDataFrame(rows + rows[:3], LINES), block=block).collect()}
    assert found == {(1, 2, 3, 3, 3): 3 * 5 / 9, (1, 3, 2, 3, 3): 2 * 5 / 9, (2, 3, 2, 3, 3): 2 * 5 / 9}


@pytest.mark.parametrize("buckets", [1, 6])
def test_changes_between_baskets(spark, buckets):
    orders = spark.createDataFrame([(1, 7, day(1), "X"), (2, 7, day(2), "X"), (3, 7, day(2), "X"), (4, 7, day(3), "X"), (5, 8, day(1), "X")], ORDERS)
    items = [(1, 30), (1, 10), (1, 10), (2, 10), (2, 20), (4, 5), (5, 1)]  # order 3 has no line
    lines = spark.createDataFrame([(i, o, p, 1, None) for i, (o, p) in enumerate(items)], LINES)
    found = {r["order_id"]: tuple(r)[2:] for r in baskets.changed_baskets(orders, lines, buckets).collect()}
    assert found == {1: (None, [], [10, 30], []), 2: (1, [10], [20], [30]), 4: (2, [], [5], [10, 20]), 5: (None, [], [1], [])}


def test_cohorts_of_customers(spark):
    dates = [(1, "2022-11-30"), (1, "2022-12-01"), (1, "2023-02-28"), (2, "2022-11-01"), (2, "2022-11-09"), (3, "2022-11-02"), (3, "2023-02-01"), (4, "2023-02-05")]
    orders = spark.createDataFrame([(i, c, dt.datetime.fromisoformat(d), "X") for i, (c, d) in enumerate(dates)], ORDERS)
    found = {(r["cohort_month"], r["months_since"]): tuple(r)[2:] for r in baskets.cohort_retention(orders).collect()}
    assert found == {("2022-11", 0): (3, 3, D("100.00")), ("2022-11", 1): (3, 1, D("33.33")), ("2022-11", 2): (3, 0, D("0.00")),
                     ("2022-11", 3): (3, 2, D("66.67")), ("2023-02", 0): (1, 1, D("100.00"))}


def test_categories_become_columns(spark):
    orders = spark.createDataFrame([(1, 1, day(1), "North"), (2, 1, day(1), " north"), (3, 1, day(1), "South")], ORDERS)
    products = spark.createDataFrame([(1, "Toys"), (2, " toys"), (3, None), (4, "Tools")], "product_id long, category string")
    lines = spark.createDataFrame([(1, 1, 1, 2, None), (1, 1, 1, 2, None), (2, 2, 2, 3, None), (3, 3, 3, 1, None), (4, 3, 77, 1, None)], LINES)
    found = baskets.category_columns(orders, lines, products)
    assert found.columns == ["shipping_country", "Tools", "Toys", "Uncategorised"]
    assert [tuple(r) for r in found.collect()] == [("North", 0, 5, 0), ("South", 0, 0, 2)]
