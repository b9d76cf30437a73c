"""Business reports over the enriched order view.

Each function takes the enriched view (``operators.enrich.sales_view``) and returns one report
with its columns in order and its rows sorted. Sorts use the rounded output values and finish
with the group key ascending, so ties resolve the same way on every run. Text keys sort by code
point. Top-k reports are planned by Spark as a distributed top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.calendar import delay_band, month_start, sales_month
from orderlens.functions.money import WHOLE_NUMBER, exact_ratio
from orderlens.operators.measures import GroupedTotals, summarize, top
from orderlens.operators.ranking import global_positions

TOP_CUSTOMERS = 10
TOP_PRODUCTS = 10
TOP_REGIONS = 10
SLOWEST_WAREHOUSES = 5


def _desc(name: str):
    return F.col(name).desc_nulls_last()


def _asc(name: str):
    return F.col(name).asc_nulls_first()


# Revenue and sales performance: one row each, even for an empty table.

def total_revenue(view: DataFrame) -> DataFrame:
    return summarize(view, [], [("total_revenue", "revenue")])


def total_orders(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    return summarize(view, [], [("total_orders", "orders")], unique_orders)


def average_order_value(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    return summarize(view, [], [("average_order_value", "order_value")], unique_orders)


def total_profit(view: DataFrame) -> DataFrame:
    return summarize(view, [], [("total_profit", "profit")])


def overall_margin(view: DataFrame) -> DataFrame:
    return summarize(view, [], [("overall_profit_margin_pct", "margin_pct")])


# Customers.

def top_customers_by_revenue(view: DataFrame, limit: int = TOP_CUSTOMERS, unique_orders: bool = True) -> DataFrame:
    report = summarize(view, ["customer_id"], [("total_orders", "orders"), ("total_revenue", "revenue")], unique_orders)
    return top(report, [_desc("total_revenue"), _asc("customer_id")], limit)


def top_customers_by_profit(view: DataFrame, limit: int = TOP_CUSTOMERS, unique_orders: bool = True) -> DataFrame:
    report = summarize(
        view,
        ["customer_id"],
        [("total_orders", "orders"), ("total_profit", "profit"), ("profit_margin_pct", "margin_pct")],
        unique_orders,
    )
    return top(report, [_desc("total_profit"), _asc("customer_id")], limit)


def customer_lifetime_value(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    """Historical value of every customer; no forecast."""
    report = summarize(
        view,
        ["customer_id"],
        [
            ("lifetime_orders", "orders"),
            ("revenue_clv", "revenue"),
            ("profit_clv", "profit"),
            ("avg_order_value", "order_value"),
        ],
        unique_orders,
    )
    return top(report, [_desc("revenue_clv"), _asc("customer_id")], None)


def high_revenue_low_margin(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    """Customers in both the top revenue quartile and the lowest margin quartile of all customers.

    Quartile 1 is ranks 1 to ceil(n / 4) of n customers, ranked by revenue descending and, apart,
    by margin (profit / revenue at 6 places, NULL at zero revenue, NULL first) ascending; ties go
    to the smaller customer id. Both rankings are exact and distributed (``global_positions``).
    """
    customers = (
        summarize(view, ["customer_id"], [("total_orders", "orders"), ("revenue", "revenue"), ("profit", "profit")], unique_orders)
        .withColumn("margin", exact_ratio(F.col("profit"), F.col("revenue"), 6))
        .checkpoint(eager=True)
    )
    quartile = math.ceil(customers.count() / 4)
    by_revenue = global_positions(
        customers.select("customer_id", "revenue"), [_desc("revenue"), _asc("customer_id")], position="rank"
    ).filter(F.col("rank") <= quartile)
    by_margin = global_positions(
        customers.select("customer_id", "margin"), [_asc("margin"), _asc("customer_id")], position="rank"
    ).filter(F.col("rank") <= quartile)
    both = by_revenue.select("customer_id").join(by_margin.select("customer_id"), "customer_id")
    report = customers.join(both, "customer_id", "left_semi").select(
        "customer_id",
        "total_orders",
        F.col("revenue").alias("total_revenue"),
        F.col("profit").alias("total_profit"),
        F.round(F.lit(100) * F.col("margin"), 2).cast(DecimalType(38, 2)).alias("profit_margin_pct"),
    )
    return top(report, [_desc("total_revenue"), _asc("customer_id")], None)


def _with_latest_order(per_group: DataFrame, view: DataFrame | GroupedTotals) -> DataFrame:
    """Attach the latest order date of ``view``, for which only that column is read."""
    latest = summarize(view, [], [("latest", "last_order_date")]).scalar()
    return per_group.withColumn("_latest", latest)


def lapsed_customers(view: DataFrame, limit: int = TOP_CUSTOMERS, unique_orders: bool = True) -> DataFrame:
    """Customers silent longest, measured from the latest order date in the data, not today."""
    per_customer = summarize(
        view,
        ["customer_id"],
        [("last_order_date", "last_order_date"), ("total_orders", "orders"), ("lifetime_revenue", "revenue")],
        unique_orders,
    )
    report = _with_latest_order(per_customer, view).select(
        "customer_id",
        "last_order_date",
        F.datediff("_latest", "last_order_date").alias("days_since_last_order"),
        "total_orders",
        "lifetime_revenue",
    )
    return top(report, [_desc("days_since_last_order"), _desc("lifetime_revenue"), _asc("customer_id")], limit)


def slowest_customers(view: DataFrame, limit: int = TOP_CUSTOMERS, unique_orders: bool = True) -> DataFrame:
    report = summarize(
        view,
        ["customer_id"],
        [("total_orders", "orders"), ("avg_shipping_delay_days", "mean_delay"), ("max_shipping_delay_days", "max_delay")],
        unique_orders,
    )
    return top(report, [_desc("avg_shipping_delay_days"), _desc("total_orders"), _asc("customer_id")], limit)


def customer_scorecard(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    """One row per customer: lifetime value, recency and shipping experience together."""
    per_customer = summarize(
        view,
        ["customer_id"],
        [
            ("lifetime_orders", "orders"),
            ("revenue_clv", "revenue"),
            ("profit_clv", "profit"),
            ("avg_order_value", "order_value"),
            ("last_order_date", "last_order_date"),
            ("avg_shipping_delay_days", "mean_delay"),
        ],
        unique_orders,
    )
    report = _with_latest_order(per_customer, view).select(
        "customer_id",
        "lifetime_orders",
        "revenue_clv",
        "profit_clv",
        "avg_order_value",
        "last_order_date",
        F.datediff("_latest", "last_order_date").alias("days_since_last_order"),
        "avg_shipping_delay_days",
    )
    return top(report, [_desc("revenue_clv"), _asc("customer_id")], None)


# Products.

def top_products_by_revenue(view: DataFrame, limit: int = TOP_PRODUCTS, unique_orders: bool = True) -> DataFrame:
    report = summarize(
        view,
        ["product_id"],
        [("total_orders", "orders"), ("total_quantity_sold", "quantity"), ("total_revenue", "revenue")],
        unique_orders,
    )
    return top(report, [_desc("total_revenue"), _asc("product_id")], limit)


def top_products_by_profit(view: DataFrame, limit: int = TOP_PRODUCTS, unique_orders: bool = True) -> DataFrame:
    report = summarize(
        view,
        ["product_id"],
        [
            ("total_orders", "orders"),
            ("total_quantity_sold", "quantity"),
            ("total_profit", "profit"),
            ("profit_margin_pct", "margin_pct"),
        ],
        unique_orders,
    )
    return top(report, [_desc("total_profit"), _asc("product_id")], limit)


def top_products_by_quantity(view: DataFrame, limit: int = TOP_PRODUCTS, unique_orders: bool = True) -> DataFrame:
    report = summarize(
        view,
        ["product_id"],
        [("total_quantity_sold", "quantity"), ("total_orders", "orders"), ("total_revenue", "revenue")],
        unique_orders,
    )
    return top(report, [_desc("total_quantity_sold"), _asc("product_id")], limit)


def _margin_report(view: DataFrame, key: str, unique_orders: bool) -> DataFrame:
    """Groups with positive revenue: orders, revenue, profit and margin."""
    report = summarize(
        view,
        [key],
        [
            ("total_orders", "orders"),
            ("total_revenue", "revenue"),
            ("total_profit", "profit"),
            ("profit_margin_pct", "margin_pct"),
        ],
        unique_orders,
    )
    return report.filter(F.col("total_revenue") > 0)


def highest_margin_products(view: DataFrame, limit: int = TOP_PRODUCTS, unique_orders: bool = True) -> DataFrame:
    report = _margin_report(view, "product_id", unique_orders)
    return top(report, [_desc("profit_margin_pct"), _asc("product_id")], limit)


def lowest_margin_products(view: DataFrame, limit: int = TOP_PRODUCTS, unique_orders: bool = True) -> DataFrame:
    report = _margin_report(view, "product_id", unique_orders)
    return top(report, [_asc("profit_margin_pct"), _asc("product_id")], limit)


def product_monthly_sales(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    """Units, orders and revenue per product and calendar month."""
    monthly = view.withColumn("sales_month", sales_month("order_date"))
    report = summarize(
        monthly,
        ["product_id", "sales_month"],
        [("total_quantity_sold", "quantity"), ("total_orders", "orders"), ("total_revenue", "revenue")],
        unique_orders,
    )
    return top(report, [_asc("product_id"), _asc("sales_month")], None)


# Channels: channel text is compared exactly; case, accents and look-alike hyphens make new groups.

def channel_revenue(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    report = summarize(view, ["channel"], [("total_orders", "orders"), ("total_revenue", "revenue")], unique_orders)
    return top(report, [_desc("total_revenue"), _asc("channel")], None)


def channel_profit(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    report = summarize(view, ["channel"], [("total_orders", "orders"), ("total_profit", "profit")], unique_orders)
    return top(report, [_desc("total_profit"), _asc("channel")], None)


def channel_order_value(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    report = summarize(view, ["channel"], [("total_orders", "orders"), ("average_order_value", "order_value")], unique_orders)
    return top(report, [_desc("average_order_value"), _asc("channel")], None)


def channel_margin(view: DataFrame) -> DataFrame:
    """Every channel's margin; a NULL margin (zero revenue) is kept and sorts last."""
    report = summarize(
        view,
        ["channel"],
        [("total_revenue", "revenue"), ("total_profit", "profit"), ("profit_margin_pct", "margin_pct")],
    )
    return top(report, [_desc("profit_margin_pct"), _asc("channel")], None)


def channel_revenue_share(view: DataFrame) -> DataFrame:
    """Each channel's percentage of all revenue (the total is summed over the few channel rows)."""
    per_channel = summarize(view, ["channel"], [("total_revenue", "revenue")])
    overall = F.sum("total_revenue").over(Window.partitionBy())
    report = per_channel.withColumn("_overall", overall).select(
        "channel",
        "total_revenue",
        exact_ratio(F.lit(100) * F.col("total_revenue"), F.col("_overall")).alias("revenue_contribution_pct"),
    )
    return top(report, [_desc("revenue_contribution_pct"), _asc("channel")], None)


def sales_cube(view: DataFrame) -> DataFrame:
    """Orders, revenue, profit and margin for every combination of year, channel, region and warehouse.

    A dimension that a row sums over is NULL; the row with four NULLs is the grand total. Orders are first
    summed per full combination, so the sixteen subtotals expand those few rows and not the orders.
    """
    dimensions = ["order_year", "channel", "region_id", "warehouse_code"]
    finest = summarize(view, dimensions, [("total_orders", "orders"), ("total_revenue", "revenue"), ("total_profit", "profit")])
    totals = finest.cube(*dimensions).agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_revenue").cast(DecimalType(26, 2)).alias("total_revenue"),
        F.sum("total_profit").cast(DecimalType(36, 2)).alias("total_profit"),
    )
    margin = exact_ratio(F.lit(100) * F.col("total_profit"), F.col("total_revenue"))
    return totals.withColumn("profit_margin_pct", margin)


def approx_channel_revenue_quantiles(view: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of order revenue per channel, exact row counts.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so it aggregates map-side;
    rank error is at most n / accuracy (0.01% of a channel's rows by default).
    """
    report = view.groupBy("channel").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.percentile_approx("total_revenue", [0.5, 0.9], accuracy).alias("_q"),
    )
    return top(
        report.select(
            "channel",
            "total_orders",
            F.col("_q")[0].alias("revenue_p50"),
            F.col("_q")[1].alias("revenue_p90"),
        ),
        [_asc("channel")],
        None,
    )


def monthly_channel_revenue(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    monthly = view.withColumn("sales_month", sales_month("order_date"))
    report = summarize(
        monthly,
        ["sales_month", "channel"],
        [("total_orders", "orders"), ("total_revenue", "revenue"), ("total_profit", "profit")],
        unique_orders,
    )
    return top(report, [_asc("sales_month"), _asc("channel")], None)


def revenue_by_currency(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    """Orders and unconverted revenue per currency: what the currency-blind totals add together."""
    report = summarize(view, ["currency_code"], [("total_orders", "orders"), ("total_revenue", "revenue")], unique_orders)
    return top(report, [_desc("total_revenue"), _asc("currency_code")], None)


# Warehouses.

def warehouse_orders(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    report = summarize(view, ["warehouse_code"], [("total_orders", "orders")], unique_orders)
    return top(report, [_desc("total_orders"), _asc("warehouse_code")], None)


def warehouse_revenue(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    report = summarize(view, ["warehouse_code"], [("total_orders", "orders"), ("total_revenue", "revenue")], unique_orders)
    return top(report, [_desc("total_revenue"), _asc("warehouse_code")], None)


def warehouse_profit(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    report = summarize(
        view,
        ["warehouse_code"],
        [("total_orders", "orders"), ("total_profit", "profit"), ("profit_margin_pct", "margin_pct")],
        unique_orders,
    )
    return top(report, [_desc("total_profit"), _asc("warehouse_code")], None)


def warehouse_shipping_time(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    report = summarize(
        view, ["warehouse_code"], [("total_orders", "orders"), ("avg_shipping_delay_days", "mean_delay")], unique_orders
    )
    return top(report, [_desc("avg_shipping_delay_days"), _asc("warehouse_code")], None)


def slowest_warehouses(view: DataFrame, limit: int = SLOWEST_WAREHOUSES, unique_orders: bool = True) -> DataFrame:
    report = summarize(
        view,
        ["warehouse_code"],
        [("total_orders", "orders"), ("avg_shipping_delay_days", "mean_delay"), ("max_shipping_delay_days", "max_delay")],
        unique_orders,
    )
    return top(report, [_desc("avg_shipping_delay_days"), _desc("max_shipping_delay_days"), _asc("warehouse_code")], limit)


def warehouse_delay_spread(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    report = summarize(
        view,
        ["warehouse_code"],
        [
            ("total_orders", "orders"),
            ("avg_shipping_delay_days", "mean_delay"),
            ("min_shipping_delay_days", "min_delay"),
            ("max_shipping_delay_days", "max_delay"),
        ],
        unique_orders,
    )
    return top(report, [_desc("avg_shipping_delay_days"), _asc("warehouse_code")], None)


def with_delay_band(view):
    """Add the delay band label (delay_bucket) and its position (_band) to view rows."""
    if isinstance(view, GroupedTotals):
        return view
    label, position = delay_band(F.col("shipping_delay_days"))
    return view.withColumn("delay_bucket", label).withColumn("_band", position)


def with_sales_month(view):
    """Add the 'yyyy-MM' month label (sales_month) to view rows."""
    if isinstance(view, GroupedTotals):
        return view
    return view.withColumn("sales_month", sales_month("order_date"))


def warehouse_delay_bands(view: DataFrame) -> DataFrame:
    """Row count and revenue per warehouse and shipping-delay band."""
    report = summarize(
        with_delay_band(view),
        ["warehouse_code", "_band", "delay_bucket"],
        [("total_orders", "rows"), ("total_revenue", "revenue")],
    )
    return top(report, [_asc("warehouse_code"), _asc("_band")], None).drop("_band")


# Shipping and operations.

def shipping_delay_summary(view: DataFrame) -> DataFrame:
    return summarize(
        view,
        [],
        [
            ("avg_shipping_delay_days", "mean_delay"),
            ("min_shipping_delay_days", "min_delay"),
            ("max_shipping_delay_days", "max_delay"),
        ],
    )


def slowest_regions(view: DataFrame, limit: int = TOP_REGIONS, unique_orders: bool = True) -> DataFrame:
    report = summarize(
        view,
        ["region_id"],
        [("total_orders", "orders"), ("avg_shipping_delay_days", "mean_delay"), ("max_shipping_delay_days", "max_delay")],
        unique_orders,
    )
    return top(report, [_desc("avg_shipping_delay_days"), _desc("total_orders"), _asc("region_id")], limit)


def order_value_by_delay(view: DataFrame) -> DataFrame:
    """Per delay band (negative delays in the first): row count, mean row revenue and revenue."""
    report = summarize(
        with_delay_band(view),
        ["_band", "delay_bucket"],
        [("total_orders", "rows"), ("avg_order_value", "row_mean_revenue"), ("total_revenue", "revenue")],
    )
    return top(report, [_asc("_band")], None).drop("_band")


# Regions.

def top_regions_by_revenue(view: DataFrame, limit: int = TOP_REGIONS, unique_orders: bool = True) -> DataFrame:
    report = summarize(view, ["region_id"], [("total_orders", "orders"), ("total_revenue", "revenue")], unique_orders)
    return top(report, [_desc("total_revenue"), _asc("region_id")], limit)


def top_regions_by_profit(view: DataFrame, limit: int = TOP_REGIONS, unique_orders: bool = True) -> DataFrame:
    report = summarize(
        view,
        ["region_id"],
        [("total_orders", "orders"), ("total_profit", "profit"), ("profit_margin_pct", "margin_pct")],
        unique_orders,
    )
    return top(report, [_desc("total_profit"), _asc("region_id")], limit)


def top_regions_by_orders(view: DataFrame, limit: int = TOP_REGIONS, unique_orders: bool = True) -> DataFrame:
    report = summarize(view, ["region_id"], [("total_orders", "orders"), ("total_revenue", "revenue")], unique_orders)
    return top(report, [_desc("total_orders"), _desc("total_revenue"), _asc("region_id")], limit)


def top_regions_by_order_value(view: DataFrame, limit: int = TOP_REGIONS, unique_orders: bool = True) -> DataFrame:
    report = summarize(view, ["region_id"], [("total_orders", "orders"), ("average_order_value", "order_value")], unique_orders)
    return top(report, [_desc("average_order_value"), _asc("region_id")], limit)


def top_regions_by_margin(view: DataFrame, limit: int = TOP_REGIONS, unique_orders: bool = True) -> DataFrame:
    report = _margin_report(view, "region_id", unique_orders)
    return top(report, [_desc("profit_margin_pct"), _asc("region_id")], limit)


# Time series: one row per 'yyyy-MM' month with orders; months without orders have no row.
# Windows below run over the monthly rows only (one per month), never over order rows.

def _by_month() -> WindowSpec:
    """Months in calendar order; the monthly frames hold one row per month."""
    return Window.orderBy("sales_month")


def _monthly(view: DataFrame, outputs, unique_orders: bool = True) -> DataFrame:
    return summarize(with_sales_month(view), ["sales_month"], outputs, unique_orders)


def monthly_revenue(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    report = _monthly(view, [("total_orders", "orders"), ("monthly_revenue", "revenue")], unique_orders)
    return top(report, [_asc("sales_month")], None)


def monthly_profit(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    report = _monthly(
        view,
        [("total_orders", "orders"), ("monthly_profit", "profit"), ("monthly_profit_margin_pct", "margin_pct")],
        unique_orders,
    )
    return top(report, [_asc("sales_month")], None)


def best_month(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    report = _monthly(view, [("total_orders", "orders"), ("monthly_revenue", "revenue")], unique_orders)
    return top(report, [_desc("monthly_revenue"), _asc("sales_month")], 1)


def month_over_month(view: DataFrame) -> DataFrame:
    """Growth over the previous month that has orders; NULL first and after a zero month."""
    months = _monthly(view, [("monthly_revenue", "revenue")])
    previous = F.lag("monthly_revenue").over(_by_month())
    report = months.withColumn("previous_month_revenue", previous).withColumn(
        "mom_revenue_growth_pct",
        exact_ratio(
            F.lit(100) * (F.col("monthly_revenue") - F.col("previous_month_revenue")),
            F.col("previous_month_revenue"),
        ),
    )
    return top(report, [_asc("sales_month")], None)


def cumulative_revenue(view: DataFrame) -> DataFrame:
    """Monthly revenue and its running total over the whole span (never reset at year end)."""
    months = _monthly(view, [("monthly_revenue", "revenue")])
    running = F.sum("monthly_revenue").over(_by_month().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return top(months.withColumn("cumulative_revenue", running), [_asc("sales_month")], None)


def quarterly_revenue_profit(view: DataFrame, unique_orders: bool = True) -> DataFrame:
    report = summarize(
        view,
        ["order_year", "order_quarter"],
        [
            ("total_orders", "orders"),
            ("total_revenue", "revenue"),
            ("total_profit", "profit"),
            ("profit_margin_pct", "margin_pct"),
        ],
        unique_orders,
    )
    return top(report, [_asc("order_year"), _asc("order_quarter")], None)


def approx_monthly_active_customers(view: DataFrame, relative_error: float = 0.01, unique_orders: bool = True) -> DataFrame:
    """Exact monthly order counts with an approximate (HyperLogLog++) count of ordering customers.

    The sketch merges map-side, so a month's customers are never collected; the estimate is
    capped at the month's order count, which it can never truly exceed.
    """
    monthly = view.withColumn("sales_month", sales_month("order_date"))
    orders = F.count("order_number") if unique_orders else F.count_distinct("order_number")
    report = monthly.groupBy("sales_month").agg(
        orders.alias("total_orders"),
        F.approx_count_distinct("customer_id", relative_error).alias("_active"),
    )
    return top(
        report.select("sales_month", "total_orders", F.least("_active", "total_orders").alias("active_customers")),
        [_asc("sales_month")],
        None,
    )



def customer_monthly_retention(view: DataFrame) -> DataFrame:
    """Per calendar month with orders: customers ordering, and how many of them also ordered the month before.

    ``retention_pct`` is returning customers as a percentage of the previous calendar month's
    customers, NULL when that month had none (the first month, or after a month without orders).
    Orders collapse to one row per customer and month before any shuffle, so a customer holding a
    large share of the orders weighs one row per month; the per-customer window then sees at most
    one row per month of history, and the final window runs over one row per month.
    """
    customer_months = view.select("customer_id", month_start("order_date").alias("_month")).distinct()
    history = Window.partitionBy("customer_id").orderBy("_month")
    # An unknown (NULL) customer counts as active but is never taken for a returning one.
    returning = F.col("customer_id").isNotNull() & (F.lag("_month").over(history) == F.add_months("_month", -1))
    per_month = (
        customer_months.select("_month", returning.alias("_returning"))
        .groupBy("_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count(F.when(F.col("_returning"), 1)).alias("returning_customers"),
        )
    )
    months = Window.orderBy("_month")
    previous = F.when(
        F.lag("_month").over(months) == F.add_months("_month", -1), F.lag("active_customers").over(months)
    ).otherwise(F.lit(0))
    report = per_month.select("_month", "active_customers", "returning_customers", previous.alias("previous_month_customers"))
    return top(
        report.select(
            sales_month("_month").alias("sales_month"),
            "active_customers",
            "returning_customers",
            "previous_month_customers",
            exact_ratio(
                (F.lit(100) * F.col("returning_customers")).cast(WHOLE_NUMBER),
                F.col("previous_month_customers").cast(WHOLE_NUMBER),
            ).alias("retention_pct"),
        ),
        [_asc("sales_month")],
        None,
    )


# Dash and hyphen look-alikes folded to an ASCII hyphen-minus when comparing labels: hyphen,
# non-breaking hyphen, figure dash, en dash, em dash, minus sign, small and full-width hyphen-minus.
LOOKALIKE_HYPHENS = "‐‑‒–—−﹣－"

# Collation under which labels differing only in letter case or accents compare equal.
CASE_ACCENT_BLIND = "UNICODE_CI_AI"


def label_key(label: Column | str) -> Column:
    """Comparison key of a text label: look-alike hyphens folded, then case- and accent-blind."""
    text = F.col(label) if isinstance(label, str) else label
    folded = F.translate(text, LOOKALIKE_HYPHENS, "-" * len(LOOKALIKE_HYPHENS))
    return F.collate(folded, CASE_ACCENT_BLIND)


def channel_label_variants(view: DataFrame) -> DataFrame:
    """Channel labels spelled more than one way (case, accents, look-alike hyphens), per spelling.

    Each row is one exact spelling within a group of spellings that compare equal under
    ``label_key``: the group's ``canonical_label`` (its spelling with the most orders, ties to the
    smallest text), the spelling, its orders and revenue, and the group's number of spellings.
    Totals are taken per exact spelling first (partial, then one shuffle), so the grouping of
    spellings runs over one row per distinct label, never over the orders.
    """
    per_spelling = view.groupBy("channel").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("total_revenue").alias("total_revenue")
    )
    group = Window.partitionBy(label_key("channel"))
    by_orders = group.orderBy(F.col("total_orders").desc(), F.col("channel").asc())
    report = per_spelling.select(
        F.first("channel").over(by_orders).alias("canonical_label"),
        "channel",
        "total_orders",
        "total_revenue",
        F.count(F.lit(1)).over(group).alias("spellings"),
    ).filter(F.col("spellings") > 1)
    return top(report, [_asc("canonical_label"), _desc("total_orders"), _asc("channel")], None)
