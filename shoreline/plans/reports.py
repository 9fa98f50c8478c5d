"""Shop reports: revenue, customers, products and orders.

Every job takes ``(spark, data_dir, **params)`` and returns a DataFrame.  Net
revenue is quantity x unit_price x (1 - discount / 100), the discount held on the
order; sums stay exact decimals and are rounded half up to cents at the end.
Repeated deliveries of an order line (same order_item_id) and repeated customer
rows are identical copies and count once.

Scale notes: lines are de-duplicated while hash-partitioned on order_id, so the
join to orders and the per-order aggregation reuse that one shuffle.  Hot keys
(guest customer 1, best-selling product 1) only meet partial aggregation or
joins, where map-side combine and AQE's skew-join split them.  Windows over the
whole table use ``ordered_sequence``; plain windows run only on tables bounded by
the calendar (months, days) or on the catalog-sized product table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.functions.exact import money, ratio_half_up
from shoreline.functions.retail import (distinct_customers, distinct_lines, from_x100, full_name,
                                        gross_line, net_x100, not_cancelled, spread, status_is, status_key)
from shoreline.operators.windows import ordered_sequence
from shoreline.session import shared_root
from shoreline.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def order_nets(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order that has lines: line_count, gross (exact), net_x100 and net (exact).

    gross and net are NULL when no line of the order has a price.
    """
    dl = distinct_lines(lines)
    o = orders.select("order_id", "customer_id", "order_date", "status", "discount")
    j = dl.join(o, "order_id")
    agg = j.groupBy("order_id", "customer_id", "order_date", "status", "discount").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(gross_line(F.col("quantity"), F.col("unit_price"))).alias("gross"),
        F.sum(net_x100(F.col("quantity"), F.col("unit_price"), F.col("discount"))).alias("net_x100"),
    )
    return agg.withColumn("net", from_x100(F.col("net_x100")))


def _customers(spark, data_dir, *cols: str) -> DataFrame:
    return distinct_customers(_t(spark, data_dir, "shop_customers"), *cols)


# -- customer reports ------------------------------------------------------------

def report_top_customers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n customers with the highest net revenue over orders not cancelled."""
    orders = _t(spark, data_dir, "shop_orders").filter(not_cancelled(F.col("status")))
    nets = order_nets(orders, _t(spark, data_dir, "order_lines"))
    per_customer = nets.groupBy("customer_id").agg(
        F.sum("net_x100").alias("net_x100"), F.count(F.lit(1)).alias("total_orders"))
    cust = _customers(spark, data_dir, "customer_id", "first_name", "last_name", "loyalty_tier").select(
        "customer_id", full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        "loyalty_tier")
    ranked = (per_customer.join(cust, "customer_id")
              .withColumn("net_revenue", money(from_x100(F.col("net_x100"))))
              .orderBy(F.col("net_revenue").desc_nulls_last(), F.col("customer_id").asc())
              .limit(n))
    return ranked.select("customer_id", "customer_name", "loyalty_tier", "net_revenue",
                         "total_orders")


def customers_with_delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with at least one delivered order (EXISTS as a semi join)."""
    delivered = _t(spark, data_dir, "shop_orders").filter(status_is(F.col("status"), "delivered"))
    return (_customers(spark, data_dir, "customer_id", "first_name", "last_name", "loyalty_tier")
            .join(delivered.select("customer_id").distinct(), "customer_id", "left_semi")
            .select("customer_id", "first_name", "last_name", "loyalty_tier"))


def customers_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with no order at all: NOT EXISTS as an anti join (NULL-safe, unlike NOT IN)."""
    orders = _t(spark, data_dir, "shop_orders").select("customer_id").distinct()
    return (_customers(spark, data_dir, "customer_id", "first_name", "last_name", "email", "created_at")
            .join(orders, "customer_id", "left_anti")
            .select("customer_id", "first_name", "last_name", "email", "created_at"))


def customer_order_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last order per customer, span in days and order count (one aggregation)."""
    o = _t(spark, data_dir, "shop_orders")
    key = F.struct("order_date", "order_id")
    agg = o.groupBy("customer_id").agg(F.min(key).alias("first"), F.max(key).alias("last"),
                                       F.count(F.lit(1)).alias("order_count"))
    return agg.select(
        "customer_id",
        F.col("first.order_id").alias("first_order_id"),
        F.col("first.order_date").alias("first_order_date"),
        F.col("last.order_id").alias("last_order_id"),
        F.col("last.order_date").alias("last_order_date"),
        F.datediff(F.to_date("last.order_date"), F.to_date("first.order_date")).alias("span_days"),
        "order_count")


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the same customer's previous order, distributed even for the guest account."""
    o = (_t(spark, data_dir, "shop_orders").select("order_id", "customer_id", "order_date")
         .withColumn("me", F.struct("order_id", "order_date")))
    seq = ordered_sequence(o, ["order_date", "order_id"], ("customer_id",), lag_col="me", lags=1, prefix="g")
    return seq.select(
        "order_id", "customer_id", "order_date", F.col("g_pos").cast("int").alias("order_seq"),
        F.col("g_lag1.order_id").alias("prev_order_id"),
        F.datediff(F.to_date("order_date"), F.to_date("g_lag1.order_date")).alias("gap_days"))


def report_spend_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend quartiles (NTILE 4), percent rank and cumulative distribution of rounded spend."""
    orders = _t(spark, data_dir, "shop_orders").filter(not_cancelled(F.col("status")))
    nets = order_nets(orders, _t(spark, data_dir, "order_lines"))
    spend = nets.groupBy("customer_id").agg(F.sum("net_x100").alias("x"))
    cust = _customers(spark, data_dir, "customer_id", "first_name", "last_name", "loyalty_tier").select(
        "customer_id", full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        "loyalty_tier")
    spend = (spend.join(cust, "customer_id").filter(F.col("x").isNotNull())
             .withColumn("total_spend", money(from_x100(F.col("x")))).drop("x"))
    seq = ordered_sequence(spend, ["total_spend", "customer_id"], prefix="s", total=True)
    ties = seq.groupBy("total_spend").agg(F.min("s_pos").alias("first_pos"),
                                          F.max("s_pos").alias("last_pos"))
    n, rn = F.col("s_total"), F.col("s_pos")
    # The first n % 4 quartiles have one customer more than the others.
    small, larger = F.floor(n / 4), n % 4
    tile = F.when(rn <= larger * (small + 1), F.floor((rn - 1) / (small + 1)) + 1).otherwise(
        F.floor((rn - 1 - larger) / F.greatest(small, F.lit(1))) + 1)
    out = seq.join(ties, "total_spend")
    return out.select(
        "customer_id", "customer_name", "loyalty_tier", "total_spend",
        tile.cast("int").alias("spend_quartile"),
        F.when(n > 1, (F.col("first_pos") - 1) / (n - 1)).otherwise(0.0).cast("double").alias("percent_rank"),
        (F.col("last_pos") / n).cast("double").alias("cume_dist"))


# -- order reports ---------------------------------------------------------------

def report_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and net revenue per order with lines, all statuses."""
    nets = order_nets(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "order_lines"))
    return nets.select("order_id", "status", "discount", "line_count",
                       money(F.col("gross")).alias("gross_revenue"),
                       money(F.col("net")).alias("net_revenue"))


def report_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-level detail over orders, customers, the handling employee, lines and products."""
    lines = distinct_lines(_t(spark, data_dir, "order_lines"))
    orders = _t(spark, data_dir, "shop_orders").select("order_id", "customer_id", "employee_id",
                                                       "order_date", "status")
    cust = _customers(spark, data_dir, "customer_id", "first_name", "last_name").select(
        "customer_id", full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"))
    staff = _t(spark, data_dir, "staff").select(
        F.col("employee_id"), full_name(F.col("first_name"), F.col("last_name")).alias("employee_name"))
    products = _t(spark, data_dir, "products").select("product_id", "product_name")
    j = (lines.join(orders, "order_id").join(cust, "customer_id").join(products, "product_id")
         .join(staff, "employee_id", "left"))
    return j.select("order_item_id", "order_id", "order_date", "status", "customer_name",
                    "employee_name", "product_name", "quantity", "unit_price",
                    gross_line(F.col("quantity"), F.col("unit_price")).cast("decimal(18,2)").alias("line_total"))


def report_order_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: product names sorted and joined, item count and net revenue."""
    lines = distinct_lines(_t(spark, data_dir, "order_lines"))
    orders = _t(spark, data_dir, "shop_orders").select("order_id", "customer_id", "order_date",
                                                       "status", "discount")
    cust = _customers(spark, data_dir, "customer_id", "first_name", "last_name").select(
        "customer_id", full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"))
    products = _t(spark, data_dir, "products").select("product_id", "product_name")
    j = lines.join(orders, "order_id").join(products, "product_id")
    per_order = j.groupBy("order_id", "customer_id", "order_date", "status").agg(
        F.array_join(F.array_sort(F.collect_list("product_name")), ", ").alias("product_list"),
        F.count(F.lit(1)).alias("item_count"),
        F.sum(net_x100(F.col("quantity"), F.col("unit_price"), F.col("discount"))).alias("x"))
    return (per_order.join(cust, "customer_id")
            .select("order_id", "order_date", "customer_name", "status", "product_list",
                    "item_count", money(from_x100(F.col("x"))).alias("net_revenue")))


def report_order_aging(spark: SparkSession, data_dir: str,
                       as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Orders of the 90 days before ``as_of`` with a known customer, bucketed by age."""
    at = F.lit(as_of).cast("timestamp_ntz")
    orders = _t(spark, data_dir, "shop_orders").filter(
        F.col("order_date") >= F.timestamp_add("DAY", F.lit(-90), at))
    cust = _customers(spark, data_dir, "customer_id", "first_name", "last_name").select(
        "customer_id", full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"))
    days = F.datediff(F.to_date(at), F.to_date("order_date"))
    j = orders.join(cust, "customer_id").withColumn("days_since_order", days)
    aging = (F.when(F.col("days_since_order") <= 7, "This Week")
             .when(F.col("days_since_order") <= 30, "This Month")
             .when(F.col("days_since_order") <= 90, "Last 90 Days").otherwise("Older"))
    return j.select("order_id", "order_date", "status", "customer_name", "days_since_order",
                    aging.alias("order_aging"))


def report_order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order in date order: net, running total, 3-order moving average, neighbours.

    The ordering spans the whole table, so it runs as a distributed ordered sequence
    rather than a single-partition window.  Values round only after the window.
    """
    orders = _t(spark, data_dir, "shop_orders").filter(not_cancelled(F.col("status")))
    nets = order_nets(orders, _t(spark, data_dir, "order_lines"))
    cust = _customers(spark, data_dir, "customer_id", "first_name", "last_name").select(
        "customer_id", full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"))
    base = nets.join(cust, "customer_id").select("order_id", "order_date", "customer_name", "net")
    seq = ordered_sequence(base, ["order_date", "order_id"], sum_col="net", lag_col="net",
                           lags=2, leads=1, prefix="t")
    vals = [F.col("net"), F.col("t_lag1"), F.col("t_lag2")]
    total = sum(F.coalesce(v, F.lit(0)) for v in vals)
    count = sum(F.when(v.isNotNull(), 1).otherwise(0) for v in vals)
    return seq.select(
        "order_id", "order_date", "customer_name", money(F.col("net")).alias("net_revenue"),
        money(F.col("t_cum"), 20).alias("running_total"),
        ratio_half_up(total, count, 6).alias("moving_avg_3"),
        money(F.col("t_lag1")).alias("prev_revenue"), money(F.col("t_lead1")).alias("next_revenue"))


def orders_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose exact net exceeds the exact mean net (compared as net x count > sum).

    The per-order nets are stored once (checkpoint), so the order lines are shuffled
    once; the sum and count are two exact decimals passed back as literals.
    """
    nets = order_nets(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "order_lines"))
    shared_root(spark)
    priced = nets.filter(F.col("net").isNotNull()).select("order_id", "net").checkpoint(eager=True)
    total, count = priced.agg(F.sum("net"), F.count(F.lit(1))).first()
    if not count:
        return priced.select("order_id", money(F.col("net")).alias("net_revenue"),
                             F.lit(None).cast("decimal(18,2)").alias("avg_net")).filter(F.lit(False))
    t, n = F.lit(total), F.lit(count)
    return priced.filter(F.col("net") * n > t).select(
        "order_id", money(F.col("net")).alias("net_revenue"), ratio_half_up(t, n, 6).alias("avg_net"))


def orders_page(spark: SparkSession, data_dir: str, page: int = 3, page_size: int = 50) -> DataFrame:
    """One page of orders, newest first (top-k per partition, then offset)."""
    o = _t(spark, data_dir, "shop_orders").select("order_id", "order_date", "customer_id", "status")
    return (o.orderBy(F.col("order_date").desc(), F.col("order_id").desc())
            .offset((page - 1) * page_size).limit(page_size))


def order_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and approximate quartiles of order net value."""
    nets = order_nets(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "order_lines"))
    v = F.col("net").cast("double")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], 10000)
    agg = nets.filter(F.col("net").isNotNull()).agg(
        F.count(F.lit(1)).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"), F.max(v).alias("max"), q.alias("q"))
    return agg.select("count", "mean", "stddev", "min", "max", F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def sample_orders(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                  seed: int = 42) -> DataFrame:
    """Bernoulli sample of orders: each kept independently with probability ``fraction``."""
    o = _t(spark, data_dir, "shop_orders").select("order_id", "customer_id", "order_date", "status")
    return o.sample(withReplacement=False, fraction=fraction, seed=seed)


def report_status_pivot(spark: SparkSession, data_dir: str,
                        as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Order counts per month and status for the six months before ``as_of``."""
    at = F.lit(as_of).cast("timestamp_ntz")
    o = _t(spark, data_dir, "shop_orders").filter(
        F.col("order_date") >= F.timestamp_add("MONTH", F.lit(-6), at))
    s = status_key(F.col("status"))
    return o.groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month")).agg(
        *[F.count_if(s == F.lit(v)).alias(v) for v in
          ("pending", "processing", "shipped", "delivered", "cancelled")])


# -- revenue over time -----------------------------------------------------------

def _monthly(spark, data_dir) -> DataFrame:
    orders = _t(spark, data_dir, "shop_orders").filter(not_cancelled(F.col("status")))
    nets = order_nets(orders, _t(spark, data_dir, "order_lines"))
    return nets.groupBy(F.year("order_date").alias("order_year"),
                        F.month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("net").alias("net"))


def report_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and net revenue per month, excluding cancelled, with a running total of the
    rounded months.  The window runs over one row per calendar month."""
    m = _monthly(spark, data_dir).withColumn("total_revenue", money(F.col("net")))
    w = Window.orderBy("order_year", "order_month").rowsBetween(Window.unboundedPreceding, 0)
    return m.select("order_year", "order_month", "order_count", "total_revenue",
                    F.sum("total_revenue").over(w).cast("decimal(20,2)").alias("running_total"))


def monthly_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of net revenue with previous and next month values."""
    m = report_monthly_revenue(spark, data_dir)
    w = Window.orderBy("order_year", "order_month")
    prev = F.lag("total_revenue").over(w)
    out = m.select("order_year", "order_month", "total_revenue", prev.alias("prev_revenue"),
                   F.lead("total_revenue").over(w).alias("next_revenue"))
    change = (F.col("total_revenue") - F.col("prev_revenue")).cast("decimal(18,2)")
    pct = F.when(F.col("prev_revenue") != 0,
                 _decimal_ratio_pct(change, F.col("prev_revenue")))
    return out.withColumn("change", change).withColumn("change_pct", pct)


def _decimal_ratio_pct(num, den):
    """100 x num / den for two cent-valued decimals, rounded half up to 2 places, exactly."""
    n = (num * 100).cast("decimal(38,0)")
    d = (den * 100).cast("decimal(38,0)")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    an, ad = F.abs(n) * 10000, F.abs(d)
    a = (an * 2 + ad).cast("decimal(38,0)")
    b = (ad * 2).cast("decimal(38,0)")
    qv = ((a - a % b) / b).cast("decimal(38,0)")
    return (sign * qv / 100).cast("decimal(12,2)")


def daily_revenue_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per order day and the trailing seven-calendar-day total.

    One row per calendar day, so the range window works on a table bounded by the
    calendar, not by the number of orders.
    """
    orders = _t(spark, data_dir, "shop_orders").filter(not_cancelled(F.col("status")))
    nets = order_nets(orders, _t(spark, data_dir, "order_lines"))
    days = nets.groupBy(F.to_date("order_date").alias("order_day")).agg(F.sum("net").alias("net"))
    daynum = F.datediff(F.col("order_day"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(daynum).rangeBetween(-6, 0)
    return days.select("order_day", money(F.col("net")).alias("day_revenue"),
                       money(F.sum("net").over(w), 20).alias("trailing_7d"))


def active_customers(orders: DataFrame, days: int = 30) -> DataFrame:
    """Per calendar day, the customers with an order on it or on one of the ``days - 1`` days before.

    Each order day keeps its customer active until the window ends or the next order day takes over.
    So a customer adds one to the day such a stretch begins and takes one off when it ends, and the sum of
    these changes over the calendar is the number of active customers.
    """
    ordered = orders.select("customer_id", F.to_date("order_date").alias("day")).where("day is not null").distinct()
    # At most one row per calendar day and customer, a busy one included.
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    stretches = ordered.withColumn("until", F.least(F.date_add("day", days), following))
    changes = stretches.select(F.explode(F.array(F.struct("day", F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n")))).alias("c"))
    changes = changes.groupBy("c.day").agg(F.sum("c.n").alias("n"))
    span = ordered.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
    calendar = span.select(F.explode(F.sequence("a", "b")).alias("order_day"))
    every = calendar.join(changes, F.col("order_day") == F.col("day"), "left")
    return every.select("order_day", F.sum(F.coalesce("n", F.lit(0))).over(Window.orderBy("order_day")).alias("active_customers"))


def rolling_active_customers(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """For every day, how many different customers ordered in the ``days`` days up to it."""
    return active_customers(_t(spark, data_dir, "shop_orders"), days)


def year_on_year(days: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last of ``days`` (``order_day``, ``day_revenue``), beside the
    same weekday 364 days earlier.  A day without a row earned 0.00."""
    span = days.agg(F.min("order_day").alias("a"), F.max("order_day").alias("b")).where("a is not null")
    calendar = span.select(F.explode(F.sequence("a", "b")).alias("order_day"))
    every = calendar.join(days, "order_day", "left").select("order_day", F.coalesce("day_revenue", F.lit(0)).cast("decimal(18,2)").alias("net_revenue"))
    earlier = every.select(F.date_add("order_day", 364).alias("order_day"), F.col("net_revenue").alias("comparable_revenue"))
    now, then = F.col("net_revenue"), F.col("comparable_revenue")
    # Both in cents; the sign of the earlier revenue moves to the numerator.
    change = ratio_half_up((now - then) * 10_000 * F.signum(then).cast("int"), F.abs(then) * 100, 0, 2, 24)
    return every.join(earlier, "order_day", "left").select(
        "order_day", F.year("order_day").alias("year"), F.quarter("order_day").alias("quarter"), F.weekofyear("order_day").alias("week_of_year"),
        F.dayofweek("order_day").alias("day_of_week"), "net_revenue", "comparable_revenue", change.alias("change_pct"))


def comparable_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue of every calendar day beside the comparable day a year earlier."""
    return year_on_year(daily_revenue_7day(spark, data_dir).select("order_day", "day_revenue"))


def category_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue for every category and month of the order span, 0.00 where nothing sold.

    The grid is generated from the distinct categories with ``sequence`` over the
    month span (two scalar subqueries), not by joining two tables without keys.
    """
    orders = _t(spark, data_dir, "shop_orders")
    products = _t(spark, data_dir, "products").select("product_id", "category")
    lines = distinct_lines(_t(spark, data_dir, "order_lines"))
    live = orders.filter(not_cancelled(F.col("status"))).select("order_id", "order_date", "discount")
    per_product_month = (lines.join(live, "order_id")
                         .groupBy("product_id", F.date_format("order_date", "yyyy-MM").alias("order_month"))
                         .agg(F.sum(net_x100(F.col("quantity"), F.col("unit_price"),
                                             F.col("discount"))).alias("x")))
    revenue = (per_product_month.join(products, "product_id").filter(F.col("category").isNotNull())
               .groupBy("category", "order_month").agg(F.sum("x").alias("x")))
    span = orders.agg(F.trunc(F.min("order_date"), "month").alias("lo"),
                      F.trunc(F.max("order_date"), "month").alias("hi"))
    months = F.sequence(span.select("lo").scalar(), span.select("hi").scalar(),
                        F.expr("INTERVAL 1 MONTH"))
    grid = (products.filter(F.col("category").isNotNull()).select("category").distinct()
            .select("category", F.explode(months).alias("m"))
            .select("category", F.date_format("m", "yyyy-MM").alias("order_month")))
    return (grid.join(revenue, ["category", "order_month"], "left")
            .select("category", "order_month",
                    money(F.coalesce(from_x100(F.col("x")), F.lit(0))).alias("net_revenue")))


# -- products and categories -----------------------------------------------------

def _product_sales(spark, data_dir) -> DataFrame:
    """Per product: distinct orders, units, exact gross, price sum and count of its lines."""
    lines = distinct_lines(_t(spark, data_dir, "order_lines"), cluster_on_order=False)
    return lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(gross_line(F.col("quantity"), F.col("unit_price"))).alias("gross"),
        F.sum("unit_price").alias("price_sum"), F.count("unit_price").alias("price_n"))


def report_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: distinct orders, units, gross revenue and mean line price.

    One scan of the lines: they are reduced per (product, order) -- keyed by the order
    too, so the hot product spreads -- then per (category, order), and counted per
    category, which gives the distinct orders without a separate distinct pass.
    """
    products = _t(spark, data_dir, "products").select("product_id", "category")
    delivered = _t(spark, data_dir, "order_lines")
    lines = spread(distinct_lines(delivered, cluster_on_order=False), "order_id", n=delivered.count())
    per_pair = lines.groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("units"), F.sum(gross_line(F.col("quantity"), F.col("unit_price"))).alias("gross"),
        F.sum("unit_price").alias("price_sum"), F.count("unit_price").alias("price_n"))
    per_order = per_pair.join(products, "product_id").groupBy("category", "order_id").agg(
        F.sum("units").alias("units"), F.sum("gross").alias("gross"),
        F.sum("price_sum").alias("price_sum"), F.sum("price_n").alias("price_n"))
    cat = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("units").alias("units_sold"), F.sum("gross").alias("gross"),
        F.sum("price_sum").alias("price_sum"), F.sum("price_n").alias("price_n"))
    return cat.select("category", "order_count", F.col("units_sold").cast("long").alias("units_sold"),
                      money(F.col("gross")).alias("gross_revenue"),
                      ratio_half_up(F.col("price_sum"), F.col("price_n"), 2, 2, 14).alias("avg_unit_price"))


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue per category and its percent of the grand total."""
    products = _t(spark, data_dir, "products").select("product_id", "category")
    cat = (_product_sales(spark, data_dir).join(products, "product_id")
           .groupBy("category").agg(F.sum("gross").alias("gross")))
    total = cat.agg(F.sum("gross")).scalar()
    return cat.select("category", money(F.col("gross")).alias("gross_revenue"),
                      _decimal_ratio_pct(F.col("gross"), total).cast("decimal(5,2)").alias("pct_of_total"))


def report_top_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling product(s) by units per category, ties kept.

    Category maxima come from an aggregation joined back (NULL-safe on category),
    so no window has to hold a whole category.
    """
    products = _t(spark, data_dir, "products").select("product_id", "product_name", "category")
    per_product = _product_sales(spark, data_dir).join(products, "product_id")
    best = per_product.groupBy(F.col("category").alias("best_category")).agg(F.max("units").alias("best"))
    j = per_product.join(best, F.col("category").eqNullSafe(F.col("best_category"))
                         & (F.col("units") == F.col("best")))
    return j.select("category", "product_id", "product_name",
                    F.col("units").cast("long").alias("units_sold"), money(F.col("gross")).alias("revenue"))


def top_products_per_category(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n highest-revenue products per category, every product tied with the n-th kept.

    The filter on the rank lets Spark drop all but the best products of each task before
    the shuffle by category, so a large category meets no single task.
    """
    products = _t(spark, data_dir, "products").select("product_id", "product_name", "category")
    per_product = _product_sales(spark, data_dir).join(products, "product_id")
    best = Window.partitionBy("category").orderBy(F.col("gross").desc_nulls_last())
    ranked = per_product.withColumn("revenue_rank", F.rank().over(best)).filter(F.col("revenue_rank") <= n)
    return ranked.select("category", "product_id", "product_name", F.col("gross").cast("decimal(18,2)").alias("revenue"), "revenue_rank")


def products_in_many_orders(spark: SparkSession, data_dir: str, more_than: int = 3) -> DataFrame:
    """Products whose lines carry more than ``more_than`` distinct orders."""
    lines = _t(spark, data_dir, "order_lines")
    counts = lines.groupBy("product_id").agg(F.count_distinct("order_id").alias("order_count"))
    products = _t(spark, data_dir, "products").select("product_id", "product_name")
    return (counts.filter(F.col("order_count") > more_than).join(products, "product_id")
            .select("product_id", "product_name", "order_count"))


def report_low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products still sold at or below their reorder level, with units needed."""
    p = _t(spark, data_dir, "products")
    low = p.filter((~F.col("is_discontinued")) & (F.col("stock_qty") <= F.col("reorder_level")))
    return (low.select("product_id", "product_name", "category", "stock_qty", "reorder_level",
                       (F.col("reorder_level") - F.col("stock_qty")).alias("units_needed"))
            .orderBy(F.col("units_needed").desc(), F.col("product_id")))


def report_revenue_grouping_sets(spark: SparkSession, data_dir: str, use_cube: bool = False) -> DataFrame:
    """Net revenue by category and status with per-category, per-status and grand totals.

    Lines are reduced to (category, status) first; the grouping sets then expand
    that small table instead of every line.  With two columns, CUBE gives exactly
    these four sets; ``use_cube`` builds the same result with ``cube()``.
    """
    lines = distinct_lines(_t(spark, data_dir, "order_lines"))
    orders = _t(spark, data_dir, "shop_orders").select("order_id", "status", "discount")
    products = _t(spark, data_dir, "products").select("product_id", "category")
    st = F.trim(F.col("status"))
    status = F.concat(F.upper(F.substring(st, 1, 1)), F.lower(F.substring(st, 2, 1 << 20)))
    base = (lines.join(orders, "order_id")
            .groupBy("product_id", status.alias("order_status"))
            .agg(F.sum(net_x100(F.col("quantity"), F.col("unit_price"), F.col("discount"))).alias("x"))
            .join(products, "product_id")
            .groupBy("category", "order_status").agg(F.sum("x").alias("x")))
    grouped = (base.cube("category", "order_status") if use_cube else
               base.groupingSets([["category", "order_status"], ["category"], ["order_status"], []],
                                 "category", "order_status"))
    g = grouped.agg(
        F.sum("x").alias("x"), F.grouping("category").alias("gc"), F.grouping("order_status").alias("gs"))
    return g.select(
        F.when(F.col("gc") == 1, F.lit("ALL CATEGORIES")).otherwise(F.col("category")).alias("category"),
        F.when(F.col("gs") == 1, F.lit("ALL STATUSES")).otherwise(F.col("order_status")).alias("order_status"),
        (F.col("gc") == 1).alias("is_category_total"), (F.col("gs") == 1).alias("is_status_total"),
        money(from_x100(F.col("x"))).alias("net_revenue"))


def contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff and customer contacts stacked by column name; absent columns are NULL."""
    staff = _t(spark, data_dir, "staff").select(
        F.lit("staff").alias("source"), F.col("employee_id").alias("contact_id"), "first_name",
        "last_name", "email", "phone", "department_id")
    cust = _t(spark, data_dir, "shop_customers").select(
        F.lit("customer").alias("source"), F.col("customer_id").alias("contact_id"), "first_name",
        "last_name", "email", "phone", "city")
    out = staff.unionByName(cust, allowMissingColumns=True)
    return out.select("source", "contact_id", "first_name", "last_name", "email", "phone", "city",
                      "department_id")


def order_fulfilment_time(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Days from order to shipment per order month, over shipped and delivered orders.

    Orders whose ship date is missing or before the order date are left out.  The
    mean is exact; the median and 90th percentile are approximate (a bounded sketch per
    month, so no month's orders are held in one task).
    """
    o = _t(spark, data_dir, "shop_orders")
    shipped = o.filter(status_key(F.col("status")).isin("shipped", "delivered")
                       & F.col("ship_date").isNotNull() & (F.col("ship_date") >= F.col("order_date")))
    days = F.datediff(F.to_date("ship_date"), F.to_date("order_date"))
    g = shipped.groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(days).alias("t"),
        F.percentile_approx(days, [0.5, 0.9], accuracy).alias("q"))
    return g.select("order_month", "orders", ratio_half_up(F.col("t"), F.col("orders"), 0, 2, 10).alias("avg_days"),
                    F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"))
