"""Readers for the Parquet tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``). Readers select the
declared columns by name, so Catalyst prunes the scan to what a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.schema import BATCH_SCHEMA, BATCH_TABLE, EXTRACT_LINE_SCHEMA, EXTRACT_TABLE, ORDER_COLUMNS, ORDER_TABLE


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The stored order table (14 columns)."""
    return read_table(spark, folder, ORDER_TABLE).select(*ORDER_COLUMNS)


def read_extract_lines(spark: SparkSession, folder: str, name: str = EXTRACT_TABLE) -> DataFrame:
    """Delivered extract lines: batch_id, line_number, the 13 text fields and corrupt_line."""
    return read_table(spark, folder, name).select(*EXTRACT_LINE_SCHEMA.fieldNames())


def read_batches(spark: SparkSession, folder: str, name: str = BATCH_TABLE) -> DataFrame:
    """One row per delivered file: batch_id, file_name, extract_date, received_at, declared_rows."""
    return read_table(spark, folder, name).select(*BATCH_SCHEMA.fieldNames())
