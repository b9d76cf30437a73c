"""Report jobs over a data folder: each reads the stored order table and returns one report.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``order_book.parquet``,
builds the enriched view lazily and returns the report DataFrame without running it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import backlog, bought_together, checks, customers, forecast, level_shifts, pricing, reports, returning
from orderlens.operators.enrich import sales_view, view_fields
from orderlens.plans.customer_days import add_customer_days, customers_of_periods
from orderlens.plans.storage import part_name
from orderlens.plans.suite import run_analysis_suite
from orderlens.plans.workspace import new_run_folder
from orderlens.schema import RATE_TABLE
from orderlens.sources.tables import read_orders, read_table


def orders_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_view(read_orders(spark, tables_dir))


def total_revenue(spark, tables_dir):
    return reports.total_revenue(orders_view(spark, tables_dir))


def total_orders(spark, tables_dir):
    return reports.total_orders(orders_view(spark, tables_dir))


def average_order_value(spark, tables_dir):
    return reports.average_order_value(orders_view(spark, tables_dir))


def total_profit(spark, tables_dir):
    return reports.total_profit(orders_view(spark, tables_dir))


def overall_margin(spark, tables_dir):
    return reports.overall_margin(orders_view(spark, tables_dir))


def top_customers_by_revenue(spark, tables_dir):
    return reports.top_customers_by_revenue(orders_view(spark, tables_dir))


def top_customers_by_profit(spark, tables_dir):
    return reports.top_customers_by_profit(orders_view(spark, tables_dir))


def customer_lifetime_value(spark, tables_dir):
    return reports.customer_lifetime_value(orders_view(spark, tables_dir))


def high_revenue_low_margin(spark, tables_dir):
    return reports.high_revenue_low_margin(orders_view(spark, tables_dir))


def lapsed_customers(spark, tables_dir):
    return reports.lapsed_customers(orders_view(spark, tables_dir))


def top_products_by_revenue(spark, tables_dir):
    return reports.top_products_by_revenue(orders_view(spark, tables_dir))


def top_products_by_profit(spark, tables_dir):
    return reports.top_products_by_profit(orders_view(spark, tables_dir))


def top_products_by_quantity(spark, tables_dir):
    return reports.top_products_by_quantity(orders_view(spark, tables_dir))


def highest_margin_products(spark, tables_dir):
    return reports.highest_margin_products(orders_view(spark, tables_dir))


def lowest_margin_products(spark, tables_dir):
    return reports.lowest_margin_products(orders_view(spark, tables_dir))


def channel_revenue(spark, tables_dir):
    return reports.channel_revenue(orders_view(spark, tables_dir))


def channel_profit(spark, tables_dir):
    return reports.channel_profit(orders_view(spark, tables_dir))


def channel_order_value(spark, tables_dir):
    return reports.channel_order_value(orders_view(spark, tables_dir))


def channel_margin(spark, tables_dir):
    return reports.channel_margin(orders_view(spark, tables_dir))


def channel_revenue_share(spark, tables_dir):
    return reports.channel_revenue_share(orders_view(spark, tables_dir))


def warehouse_orders(spark, tables_dir):
    return reports.warehouse_orders(orders_view(spark, tables_dir))


def warehouse_revenue(spark, tables_dir):
    return reports.warehouse_revenue(orders_view(spark, tables_dir))


def warehouse_profit(spark, tables_dir):
    return reports.warehouse_profit(orders_view(spark, tables_dir))


def warehouse_shipping_time(spark, tables_dir):
    return reports.warehouse_shipping_time(orders_view(spark, tables_dir))


def slowest_warehouses(spark, tables_dir):
    return reports.slowest_warehouses(orders_view(spark, tables_dir))


def shipping_delay_summary(spark, tables_dir):
    return reports.shipping_delay_summary(orders_view(spark, tables_dir))


def slowest_regions(spark, tables_dir):
    return reports.slowest_regions(orders_view(spark, tables_dir))


def slowest_customers(spark, tables_dir):
    return reports.slowest_customers(orders_view(spark, tables_dir))


def warehouse_delay_spread(spark, tables_dir):
    return reports.warehouse_delay_spread(orders_view(spark, tables_dir))


def order_value_by_delay(spark, tables_dir):
    return reports.order_value_by_delay(orders_view(spark, tables_dir))


def top_regions_by_revenue(spark, tables_dir):
    return reports.top_regions_by_revenue(orders_view(spark, tables_dir))


def top_regions_by_profit(spark, tables_dir):
    return reports.top_regions_by_profit(orders_view(spark, tables_dir))


def top_regions_by_orders(spark, tables_dir):
    return reports.top_regions_by_orders(orders_view(spark, tables_dir))


def top_regions_by_order_value(spark, tables_dir):
    return reports.top_regions_by_order_value(orders_view(spark, tables_dir))


def top_regions_by_margin(spark, tables_dir):
    return reports.top_regions_by_margin(orders_view(spark, tables_dir))


def monthly_revenue(spark, tables_dir):
    return reports.monthly_revenue(orders_view(spark, tables_dir))


def monthly_profit(spark, tables_dir):
    return reports.monthly_profit(orders_view(spark, tables_dir))


def best_month(spark, tables_dir):
    return reports.best_month(orders_view(spark, tables_dir))


def month_over_month(spark, tables_dir):
    return reports.month_over_month(orders_view(spark, tables_dir))


def cumulative_revenue(spark, tables_dir):
    return reports.cumulative_revenue(orders_view(spark, tables_dir))


def monthly_channel_revenue(spark, tables_dir):
    return reports.monthly_channel_revenue(orders_view(spark, tables_dir))


def quarterly_revenue_profit(spark, tables_dir):
    return reports.quarterly_revenue_profit(orders_view(spark, tables_dir))


def revenue_by_currency(spark, tables_dir):
    return reports.revenue_by_currency(orders_view(spark, tables_dir))


def warehouse_delay_bands(spark, tables_dir):
    return reports.warehouse_delay_bands(orders_view(spark, tables_dir))


def customer_scorecard(spark, tables_dir):
    return reports.customer_scorecard(orders_view(spark, tables_dir))


def product_monthly_sales(spark, tables_dir):
    return reports.product_monthly_sales(orders_view(spark, tables_dir))


def approx_monthly_active_customers(spark, tables_dir):
    return reports.approx_monthly_active_customers(orders_view(spark, tables_dir))


def customer_monthly_retention(spark, tables_dir):
    return reports.customer_monthly_retention(orders_view(spark, tables_dir))


def channel_label_variants(spark, tables_dir):
    return reports.channel_label_variants(orders_view(spark, tables_dir))


def approx_channel_revenue_quantiles(spark, tables_dir):
    return reports.approx_channel_revenue_quantiles(orders_view(spark, tables_dir))


def sales_cube(spark, tables_dir):
    return reports.sales_cube(orders_view(spark, tables_dir))


def unusual_unit_revenue(spark, tables_dir):
    return pricing.unusual_unit_revenue(orders_view(spark, tables_dir))


def monthly_dollar_revenue(spark, tables_dir):
    """Writes every order's rate and dollar amounts to a new run folder and returns their monthly totals."""
    path = f"{new_run_folder(spark, 'dollars')}/orders_usd"
    converted = pricing.in_dollars(orders_view(spark, tables_dir), read_table(spark, tables_dir, RATE_TABLE))
    converted.write.parquet(path)
    return pricing.monthly_dollar_totals(spark.read.schema(converted.schema).parquet(path))


def demand_forecast(spark, tables_dir, months=6):
    """Forecasts of the last ``months`` months beside what was ordered; those of the coming ones are written.

    The forecast of the months after the latest order goes to a new run folder.
    """
    units = forecast.monthly_units(orders_view(spark, tables_dir)).checkpoint()
    history = forecast.units_by_month(units)
    after = max(history, default=0) + 1
    coming = forecast.forecast_units(units, history, after, months).select("product_id", "sales_month", "forecast_units")
    coming.write.parquet(f"{new_run_folder(spark, 'forecast')}/product_forecast")
    return forecast.forecast_units(units, history, after - months, months)


def products_bought_together(spark, tables_dir):
    return bought_together.products_bought_together(orders_view(spark, tables_dir))


def open_orders_by_day(spark, tables_dir):
    return backlog.open_orders_by_day(orders_view(spark, tables_dir))


def buying_episodes(spark, tables_dir):
    return customers.buying_episodes(orders_view(spark, tables_dir))


def time_to_next_order(spark, tables_dir):
    return customers.time_to_next_order(orders_view(spark, tables_dir))


def customer_return_forecast(spark, tables_dir, days=90):
    """Chances of an order in the last ``days`` days of the table beside who did order; those of the coming days are written.

    The chances for the days after the latest order go to a new run folder, for the sales team.
    """
    view = orders_view(spark, tables_dir).select("customer_id", "order_date")
    latest = view.agg(F.max("order_date")).first()[0] or dt.date.today()
    coming = returning.return_chances(view, latest, days).select("customer_id", "return_chance")
    coming.write.parquet(f"{new_run_folder(spark, 'returning')}/return_chances")
    return returning.return_chances(view, latest - dt.timedelta(days), days)


def revenue_level_shifts(spark, tables_dir):
    return level_shifts.revenue_level_shifts(orders_view(spark, tables_dir))


def period_customer_counts(spark, tables_dir):
    """Stores a summary of each day's customers in a new run folder and counts all periods of months from these."""
    run = new_run_folder(spark, "customers")
    return customers_of_periods(add_customer_days(read_orders(spark, tables_dir), f"{run}/customer_days", part_name(run, 1)))


# The enriched view and its derived fields, one row per stored order.

def enriched_view(spark, tables_dir):
    return orders_view(spark, tables_dir)


def view_total_cost(spark, tables_dir):
    return view_fields(read_orders(spark, tables_dir), "total_cost")


def view_profit(spark, tables_dir):
    return view_fields(read_orders(spark, tables_dir), "profit")


def view_literal_profit(spark, tables_dir):
    return view_fields(read_orders(spark, tables_dir), "profit_using_pdf_formula")


def view_profit_margin(spark, tables_dir):
    return view_fields(read_orders(spark, tables_dir), "profit_margin")


def view_shipping_delay(spark, tables_dir):
    return view_fields(read_orders(spark, tables_dir), "shipping_delay_days")


def view_month_start(spark, tables_dir):
    return view_fields(read_orders(spark, tables_dir), "month_start")


def view_year_quarter(spark, tables_dir):
    return view_fields(read_orders(spark, tables_dir), "order_year", "order_quarter")


# Load checks over the stored table.

def imported_row_count(spark, tables_dir):
    return checks.row_count(read_orders(spark, tables_dir))


def order_date_range(spark, tables_dir):
    return checks.order_date_range(read_orders(spark, tables_dir))


def view_preview(spark, tables_dir):
    return checks.preview(orders_view(spark, tables_dir))


def analysis_suite(spark, tables_dir):
    """All forty reports from one pass, written under a new run folder; returns their index."""
    return run_analysis_suite(read_orders(spark, tables_dir), new_run_folder(spark, "suite"))
