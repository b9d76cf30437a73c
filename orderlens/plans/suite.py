"""All forty business reports from one pass over the stored order table.

The reports group the same orders by eight groupings: none, customer, product, channel,
warehouse, region, month and shipping-delay band. ``run_analysis_suite`` computes the base
aggregates of all eight with one scan and one shuffle (``GroupedTotals``), checkpoints those
small totals, and finishes every report from them, writing each to its own folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators import reports
from orderlens.operators.enrich import sales_view
from orderlens.operators.measures import GroupedTotals

SUITE_GROUPINGS = (
    (),
    ("customer_id",),
    ("product_id",),
    ("channel",),
    ("warehouse_code",),
    ("region_id",),
    ("sales_month",),
    ("_band", "delay_bucket"),
)

# The forty reports, in the order of their business sections.
SUITE_REPORTS = (
    ("total_revenue", reports.total_revenue),
    ("total_orders", reports.total_orders),
    ("average_order_value", reports.average_order_value),
    ("total_profit", reports.total_profit),
    ("overall_margin", reports.overall_margin),
    ("top_customers_by_revenue", reports.top_customers_by_revenue),
    ("top_customers_by_profit", reports.top_customers_by_profit),
    ("customer_lifetime_value", reports.customer_lifetime_value),
    ("high_revenue_low_margin", reports.high_revenue_low_margin),
    ("lapsed_customers", reports.lapsed_customers),
    ("top_products_by_revenue", reports.top_products_by_revenue),
    ("top_products_by_profit", reports.top_products_by_profit),
    ("top_products_by_quantity", reports.top_products_by_quantity),
    ("highest_margin_products", reports.highest_margin_products),
    ("lowest_margin_products", reports.lowest_margin_products),
    ("channel_revenue", reports.channel_revenue),
    ("channel_profit", reports.channel_profit),
    ("channel_order_value", reports.channel_order_value),
    ("channel_margin", reports.channel_margin),
    ("channel_revenue_share", reports.channel_revenue_share),
    ("warehouse_orders", reports.warehouse_orders),
    ("warehouse_revenue", reports.warehouse_revenue),
    ("warehouse_profit", reports.warehouse_profit),
    ("warehouse_shipping_time", reports.warehouse_shipping_time),
    ("slowest_warehouses", reports.slowest_warehouses),
    ("shipping_delay_summary", reports.shipping_delay_summary),
    ("slowest_regions", reports.slowest_regions),
    ("slowest_customers", reports.slowest_customers),
    ("warehouse_delay_spread", reports.warehouse_delay_spread),
    ("order_value_by_delay", reports.order_value_by_delay),
    ("top_regions_by_revenue", reports.top_regions_by_revenue),
    ("top_regions_by_profit", reports.top_regions_by_profit),
    ("top_regions_by_orders", reports.top_regions_by_orders),
    ("top_regions_by_order_value", reports.top_regions_by_order_value),
    ("top_regions_by_margin", reports.top_regions_by_margin),
    ("monthly_revenue", reports.monthly_revenue),
    ("monthly_profit", reports.monthly_profit),
    ("best_month", reports.best_month),
    ("month_over_month", reports.month_over_month),
    ("cumulative_revenue", reports.cumulative_revenue),
)


def suite_totals(orders: DataFrame) -> GroupedTotals:
    """Base aggregates of every suite grouping, from one scan of ``orders``."""
    view = reports.with_delay_band(reports.with_sales_month(sales_view(orders)))
    return GroupedTotals(view, SUITE_GROUPINGS)


def run_analysis_suite(orders: DataFrame, output_root: str, concurrent_jobs: int = 8) -> DataFrame:
    """Write all forty reports under ``output_root/<report>``; return report, rows and path.

    After the one scan, each report is a small job over the checkpointed totals; up to
    ``concurrent_jobs`` of them are submitted at once so the cluster is not idle between them.
    Reports are written as planned, not merged into one file: top-k reports already come out
    of one task, while a report over every customer stays spread over range-ordered part files.
    """
    spark = orders.sparkSession
    totals = suite_totals(orders)

    def write(item):
        name, report = item
        path = f"{output_root}/{name}"
        report(totals).write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=concurrent_jobs) as pool:
        written = list(pool.map(write, SUITE_REPORTS))
    index = None
    for position, (name, path) in enumerate(written):
        counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(position + 1).alias("position"), F.lit(name).alias("report"), "rows", F.lit(path).alias("path")
        )
        index = counted if index is None else index.unionByName(counted)
    return index.orderBy("position")
