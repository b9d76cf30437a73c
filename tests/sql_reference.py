"""Run reference SQL in DuckDB over a folder of Parquet tables."""

from __future__ import annotations

import duckdb

TABLES = ("order_book", "order_extract", "load_batches", "pending_extract", "pending_batches", "exchange_rates")


def duckdb_result(folder: str, query: str):
    """Column names and rows of ``query`` with the folder's tables registered as views."""
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cursor = con.execute(query)
    names = [column[0] for column in cursor.description]
    return names, [tuple(row) for row in cursor.fetchall()]


def rows_of(frame, columns=None):
    selected = frame.select(*columns) if columns else frame
    return [tuple(row) for row in selected.collect()]
