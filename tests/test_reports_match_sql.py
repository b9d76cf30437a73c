"""Every report equals its reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from orderlens.operators import report_sql as sql
from orderlens.plans import report_jobs as jobs
from tests.sql_reference import duckdb_result

# Report job -> reference SQL of the same report.
CASES = [
    (jobs.total_revenue, sql.TOTAL_REVENUE_SQL),
    (jobs.total_orders, sql.TOTAL_ORDERS_SQL),
    (jobs.average_order_value, sql.AVERAGE_ORDER_VALUE_SQL),
    (jobs.total_profit, sql.TOTAL_PROFIT_SQL),
    (jobs.overall_margin, sql.OVERALL_MARGIN_SQL),
    (jobs.top_customers_by_revenue, sql.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (jobs.top_customers_by_profit, sql.TOP_CUSTOMERS_BY_PROFIT_SQL),
    (jobs.customer_lifetime_value, sql.CUSTOMER_LIFETIME_VALUE_SQL),
    (jobs.high_revenue_low_margin, sql.HIGH_REVENUE_LOW_MARGIN_SQL),
    (jobs.lapsed_customers, sql.LAPSED_CUSTOMERS_SQL),
    (jobs.top_products_by_revenue, sql.TOP_PRODUCTS_BY_REVENUE_SQL),
    (jobs.top_products_by_profit, sql.TOP_PRODUCTS_BY_PROFIT_SQL),
    (jobs.top_products_by_quantity, sql.TOP_PRODUCTS_BY_QUANTITY_SQL),
    (jobs.highest_margin_products, sql.HIGHEST_MARGIN_PRODUCTS_SQL),
    (jobs.lowest_margin_products, sql.LOWEST_MARGIN_PRODUCTS_SQL),
    (jobs.channel_revenue, sql.CHANNEL_REVENUE_SQL),
    (jobs.channel_profit, sql.CHANNEL_PROFIT_SQL),
    (jobs.channel_order_value, sql.CHANNEL_ORDER_VALUE_SQL),
    (jobs.channel_margin, sql.CHANNEL_MARGIN_SQL),
    (jobs.channel_revenue_share, sql.CHANNEL_REVENUE_SHARE_SQL),
    (jobs.warehouse_orders, sql.WAREHOUSE_ORDERS_SQL),
    (jobs.warehouse_revenue, sql.WAREHOUSE_REVENUE_SQL),
    (jobs.warehouse_profit, sql.WAREHOUSE_PROFIT_SQL),
    (jobs.warehouse_shipping_time, sql.WAREHOUSE_SHIPPING_TIME_SQL),
    (jobs.slowest_warehouses, sql.SLOWEST_WAREHOUSES_SQL),
    (jobs.shipping_delay_summary, sql.SHIPPING_DELAY_SUMMARY_SQL),
    (jobs.slowest_regions, sql.SLOWEST_REGIONS_SQL),
    (jobs.slowest_customers, sql.SLOWEST_CUSTOMERS_SQL),
    (jobs.warehouse_delay_spread, sql.WAREHOUSE_DELAY_SPREAD_SQL),
    (jobs.order_value_by_delay, sql.ORDER_VALUE_BY_DELAY_SQL),
    (jobs.top_regions_by_revenue, sql.TOP_REGIONS_BY_REVENUE_SQL),
    (jobs.top_regions_by_profit, sql.TOP_REGIONS_BY_PROFIT_SQL),
    (jobs.top_regions_by_orders, sql.TOP_REGIONS_BY_ORDERS_SQL),
    (jobs.top_regions_by_order_value, sql.TOP_REGIONS_BY_ORDER_VALUE_SQL),
    (jobs.top_regions_by_margin, sql.TOP_REGIONS_BY_MARGIN_SQL),
    (jobs.monthly_revenue, sql.MONTHLY_REVENUE_SQL),
    (jobs.monthly_profit, sql.MONTHLY_PROFIT_SQL),
    (jobs.best_month, sql.BEST_MONTH_SQL),
    (jobs.month_over_month, sql.MONTH_OVER_MONTH_SQL),
    (jobs.cumulative_revenue, sql.CUMULATIVE_REVENUE_SQL),
    (jobs.monthly_channel_revenue, sql.MONTHLY_CHANNEL_REVENUE_SQL),
    (jobs.quarterly_revenue_profit, sql.QUARTERLY_REVENUE_PROFIT_SQL),
    (jobs.revenue_by_currency, sql.REVENUE_BY_CURRENCY_SQL),
    (jobs.warehouse_delay_bands, sql.WAREHOUSE_DELAY_BANDS_SQL),
    (jobs.customer_scorecard, sql.CUSTOMER_SCORECARD_SQL),
    (jobs.product_monthly_sales, sql.PRODUCT_MONTHLY_SALES_SQL),
    (jobs.customer_monthly_retention, sql.CUSTOMER_MONTHLY_RETENTION_SQL),
    (jobs.monthly_dollar_revenue, sql.MONTHLY_DOLLAR_REVENUE_SQL),
    (jobs.sales_cube, sql.SALES_CUBE_SQL),
    (jobs.unusual_unit_revenue, sql.UNUSUAL_UNIT_REVENUE_SQL),
    (jobs.enriched_view, sql.ENRICHED_VIEW_SQL),
    (jobs.view_total_cost, sql.VIEW_TOTAL_COST_SQL),
    (jobs.view_profit, sql.VIEW_PROFIT_SQL),
    (jobs.view_literal_profit, sql.VIEW_LITERAL_PROFIT_SQL),
    (jobs.view_profit_margin, sql.VIEW_PROFIT_MARGIN_SQL),
    (jobs.view_shipping_delay, sql.VIEW_SHIPPING_DELAY_SQL),
    (jobs.view_month_start, sql.VIEW_MONTH_START_SQL),
    (jobs.view_year_quarter, sql.VIEW_YEAR_QUARTER_SQL),
    (jobs.imported_row_count, sql.IMPORTED_ROW_COUNT_SQL),
    (jobs.order_date_range, sql.ORDER_DATE_RANGE_SQL),
    (jobs.view_preview, sql.VIEW_PREVIEW_SQL),
]

# Reports whose rows have no order; all others are fully ordered by their sort.
UNORDERED = {jobs.enriched_view, jobs.sales_cube, jobs.unusual_unit_revenue, *[job for job, _ in CASES if job.__name__.startswith("view_") and job is not jobs.view_preview]}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[job.__name__ for job, _ in CASES])
def test_report_matches_sql(spark, data_root, folder_name, job, query):
    folder = os.path.join(data_root, folder_name)
    frame = job(spark, folder)
    ours = [tuple(row) for row in frame.collect()]
    names, expected = duckdb_result(folder, query)
    assert frame.columns == names
    if job in UNORDERED:
        ours, expected = sorted(ours, key=str), sorted(expected, key=str)
    assert ours == expected
