"""The enriched order view.

The view maps the stored order table row for row to 21 columns: the 13 stored values (three ids
renamed) and eight derived fields. It is a lazy projection: Catalyst inlines it into each report
and prunes the scan to the columns that report reads.

Amounts in different currencies are used as stored; nothing converts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.calendar import month_start, shipping_delay_days
from orderlens.functions.money import exact_ratio

VIEW_NAME = "vw_sales_orders"

VIEW_COLUMNS = (
    "order_number", "order_date", "ship_date", "customer_id", "channel", "currency_code",
    "warehouse_code", "region_id", "product_id", "order_quantity", "unit_price", "unit_cost",
    "total_revenue", "total_cost", "profit", "profit_using_pdf_formula", "profit_margin",
    "shipping_delay_days", "month_start", "order_year", "order_quarter",
)


def order_cost() -> Column:
    """Unrounded cost of an order: unit cost times quantity (the cost field is per unit)."""
    return F.col("unit_cost") * F.col("order_quantity")


def unrounded_profit() -> Column:
    return F.col("total_revenue") - order_cost()


def total_cost() -> Column:
    return F.round(order_cost(), 2).cast(DecimalType(25, 2))


def row_profit() -> Column:
    """Revenue minus unrounded cost, rounded half away from zero to cents."""
    return F.round(unrounded_profit(), 2).cast(DecimalType(26, 2))


def literal_profit() -> Column:
    """Revenue minus the cost of a single unit, the literal reading of the cost field."""
    return F.round(F.col("total_revenue") - F.col("unit_cost"), 2).cast(DecimalType(18, 2))


def row_margin() -> Column:
    """Unrounded profit as a fraction of revenue, 4 places; NULL when revenue is zero."""
    return exact_ratio(unrounded_profit(), F.col("total_revenue"), 4).cast(DecimalType(30, 4))


def sales_view(orders: DataFrame) -> DataFrame:
    """The 21-column enriched view of a stored order table (``created_at`` is left out)."""
    return orders.select(
        "order_number",
        "order_date",
        "ship_date",
        F.col("customer_name_index").alias("customer_id"),
        "channel",
        "currency_code",
        "warehouse_code",
        F.col("delivery_region_index").alias("region_id"),
        F.col("product_description_index").alias("product_id"),
        "order_quantity",
        "unit_price",
        "unit_cost",
        "total_revenue",
        total_cost().alias("total_cost"),
        row_profit().alias("profit"),
        literal_profit().alias("profit_using_pdf_formula"),
        row_margin().alias("profit_margin"),
        shipping_delay_days().alias("shipping_delay_days"),
        month_start("order_date").alias("month_start"),
        F.year("order_date").alias("order_year"),
        F.quarter("order_date").alias("order_quarter"),
    )


def register_view(spark: SparkSession, orders: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Define the enriched view as a temporary view for ad-hoc SQL, and return it."""
    view = sales_view(orders)
    view.createOrReplaceTempView(name)
    return spark.table(name)


def view_fields(orders: DataFrame, *fields: str) -> DataFrame:
    """order_number and the named enriched fields, one row per stored order."""
    return sales_view(orders).select("order_number", *fields)
