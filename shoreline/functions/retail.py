"""Expressions of the shop's business rules, shared across reports.

Net revenue of an order line is quantity x unit_price x (1 - discount / 100), the
discount held on the order as a percentage.  Sums are kept exact as decimals:
``net_x100`` is 100 x the line net (scale 4), so a sum of it divided by 100 is the
exact net with scale 6, rounded to cents only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_STATUSES = ("Pending", "Processing", "Shipped", "Delivered", "Cancelled")
LOYALTY_TIERS = ("Bronze", "Silver", "Gold", "Platinum")
#: Rows that a task gets on average when a table is spread by a key.
ROWS_A_TASK = 250_000


def status_key(status: Column) -> Column:
    """Order status compared trimmed and case-insensitively."""
    return F.lower(F.trim(status))


def status_is(status: Column, value: str) -> Column:
    return status_key(status) == F.lit(value.lower())


def not_cancelled(status: Column) -> Column:
    # A NULL status is never 'cancelled'; status is required by the source table.
    return F.coalesce(status_key(status) != F.lit("cancelled"), F.lit(True))


def full_name(first: Column, last: Column) -> Column:
    """first, one space, last -- NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def gross_line(quantity: Column, unit_price: Column) -> Column:
    return quantity.cast("decimal(10,0)") * unit_price


def net_x100(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """100 x the exact line net; NULL when the price is NULL."""
    return gross_line(quantity, unit_price) * (F.lit(100).cast("decimal(3,0)") - discount)


def from_x100(col: Column) -> Column:
    """Undo the x100 scaling exactly (decimal scale grows by 2)."""
    return col / F.lit(100).cast("decimal(3,0)")


def spread(rows: DataFrame, *keys: str, most: int | None = None, n: int | None = None) -> DataFrame:
    """Rows hash-partitioned by ``keys``, in as many parts as their number asks for.

    A task that aggregates or sorts its part then needs the same memory however large the
    table is.  A small table is left to adaptive execution, which merges small parts.
    ``n`` is about the number of rows, which are counted without it.
    """
    spark = rows.sparkSession
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = -(-(rows.count() if n is None else n) // (most or ROWS_A_TASK))
    if parts <= min(usual, spark.sparkContext.defaultParallelism):
        return rows.repartition(*keys)
    return rows.repartition(max(parts, usual), *keys)


def distinct_lines(lines: DataFrame, cluster_on_order: bool = True) -> DataFrame:
    """One row per order_item_id (repeated deliveries are identical copies).

    With ``cluster_on_order`` the lines are hash-partitioned on order_id first and
    de-duplicated on (order_id, order_item_id): the same result, and the following
    join or aggregation on order_id reuses that partitioning instead of shuffling
    the largest table a second time.  order_id is not a hot key (a few lines per
    order).  Jobs that go on by product (a hot key) de-duplicate on order_item_id.
    """
    if cluster_on_order:
        return spread(lines, "order_id").dropDuplicates(["order_id", "order_item_id"])
    return spread(lines, "order_item_id").dropDuplicates(["order_item_id"])


def distinct_customers(customers: DataFrame, *cols: str) -> DataFrame:
    """One row per customer_id; repeated customer rows are identical copies.

    The needed ``cols`` (customer_id among them) are selected first, so the scan
    reads only those, then a plain DISTINCT -- a hash aggregation -- gives the same
    rows as de-duplicating on the key.  A following join on customer_id shuffles them
    again.  That second exchange of a small table stands directly below the join, which
    adaptive execution needs to split a hot customer's orders over several tasks.
    """
    return (customers.select(*cols) if cols else customers).distinct()
