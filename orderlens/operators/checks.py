"""Checks run after a load: row count, order-date range and a preview of the enriched view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREVIEW_ROWS = 5


def row_count(orders: DataFrame) -> DataFrame:
    """One row: imported_rows, the number of stored rows (0 for an empty table)."""
    return orders.agg(F.count(F.lit(1)).alias("imported_rows"))


def order_date_range(orders: DataFrame) -> DataFrame:
    """One row: first_order_date and last_order_date (both NULL for an empty table)."""
    return orders.agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))


def preview(view: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The enriched rows with the smallest order numbers in binary text order."""
    return view.orderBy("order_number").limit(rows)
