"""Order amounts in US dollars, and orders billed far outside their product's usual revenue per unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.calendar import sales_month
from orderlens.functions.money import WHOLE_NUMBER, exact_ratio
from orderlens.operators.joins import broadcast_if_small
from orderlens.operators.ranking import global_positions

DOLLAR = "USD"
_CENTS = DecimalType(38, 2)


def daily_rates(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """The dollar rate of every currency and day with orders: the latest one stated for that day or before.

    A later statement (greater ``rate_id``) for a day replaces earlier ones; statements without a rate do
    not count. Days before a currency's first rate have NULL. There is one row per currency and day.
    """
    days = orders.where(F.col("currency_code") != DOLLAR).select("currency_code", "order_date").distinct()
    stated = rates.where("usd_rate is not null").select("currency_code", F.col("rate_date").alias("order_date"), "rate_id", "usd_rate")
    so_far = Window.partitionBy("currency_code").orderBy("order_date", F.col("rate_id").asc_nulls_last())
    return (
        days.unionByName(stated, allowMissingColumns=True)
        .withColumn("usd_rate", F.last("usd_rate", ignorenulls=True).over(so_far))
        .where("rate_id is null")
        .select("currency_code", "order_date", "usd_rate")
    )


def in_dollars(view: DataFrame, rates: DataFrame) -> DataFrame:
    """Each order's rate, and its revenue and profit in dollars; all three are NULL where no rate is known."""
    rate = F.when(F.col("currency_code") == DOLLAR, F.lit(1).cast("decimal(10,6)")).otherwise(F.col("usd_rate"))
    known = broadcast_if_small(daily_rates(view, rates))
    return (
        view.select("order_number", "order_date", "currency_code", "total_revenue", "profit")
        .join(known, ["currency_code", "order_date"], "left")
        .withColumn("usd_rate", rate)
        .select(
            "order_number",
            "order_date",
            "currency_code",
            "usd_rate",
            F.round(F.col("total_revenue") * F.col("usd_rate"), 2).cast(_CENTS).alias("revenue_usd"),
            F.round(F.col("profit") * F.col("usd_rate"), 2).cast(_CENTS).alias("profit_usd"),
        )
    )


def monthly_dollar_totals(converted: DataFrame) -> DataFrame:
    """Orders, orders without a rate, revenue and profit in dollars of each month."""

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(_CENTS).alias(name)

    return (
        converted.groupBy(sales_month("order_date").alias("sales_month"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(F.col("usd_rate").isNull()).alias("unconverted_orders"),
            total("revenue_usd"),
            total("profit_usd"),
        )
        .orderBy("sales_month")
    )


def unusual_unit_revenue(view: DataFrame, spread: int = 3) -> DataFrame:
    """Orders whose revenue per unit lies more than ``spread`` quartile distances outside the quartiles.

    Quartiles are exact and taken per product and currency. All orders are ranked at once by product, currency
    and revenue per unit, which splits a product with very many orders over several tasks; a quartile is then
    the value at a known position. Orders without units are left out.
    """
    group = ["product_id", "currency_code"]
    each = exact_ratio(F.col("total_revenue"), F.col("order_quantity").cast(WHOLE_NUMBER), 4).cast("decimal(18,4)")
    orders = view.where("order_quantity > 0").select("order_number", *group, each.alias("unit_revenue"))
    ranked = global_positions(orders, [F.col(c) for c in (*group, "unit_revenue", "order_number")])
    sizes = ranked.groupBy(*group).agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("orders"))

    def quartile(n: int) -> Column:
        at = F.col("first") + F.expr(f"({n} * orders + 3) div 4") - 1
        return F.max(F.when(F.col("position") == at, F.col("unit_revenue")))

    limits = (
        ranked.join(broadcast_if_small(sizes), group)
        .groupBy(*group)
        .agg(quartile(1).alias("q1"), quartile(3).alias("q3"))
        .select(
            *group,
            (F.col("q1") - spread * (F.col("q3") - F.col("q1"))).cast("decimal(22,4)").alias("lower_limit"),
            (F.col("q3") + spread * (F.col("q3") - F.col("q1"))).cast("decimal(22,4)").alias("upper_limit"),
        )
    )
    return (
        ranked.join(broadcast_if_small(limits), group)
        .where("unit_revenue < lower_limit or unit_revenue > upper_limit")
        .select("order_number", *group, "unit_revenue", "lower_limit", "upper_limit")
    )
