"""Extract typing, validation, deduplication and loads equal their reference SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from orderlens.operators import ingest_sql as sql
from orderlens.plans import ingest_jobs as jobs
from orderlens.schema import ORDER_VALUE_COLUMNS
from tests.sql_reference import duckdb_result, rows_of

FOLDERS = ["sf0.01", "odd"]

# Job -> (reference SQL, columns compared, whether rows compare in order).
CASES = {
    "trimmed_text": (jobs.trimmed_text, sql.TRIMMED_TEXT_SQL, None, False),
    "typed_dates": (jobs.typed_dates, sql.TYPED_DATES_SQL, None, False),
    "typed_integers": (jobs.typed_integers, sql.TYPED_INTEGERS_SQL, None, False),
    "typed_amounts": (jobs.typed_amounts, sql.TYPED_AMOUNTS_SQL, None, False),
    "validated_lines": (jobs.validated_lines, sql.VALID_LINES_SQL, None, False),
    "rejected_lines": (jobs.rejected_lines, sql.REJECTED_LINE_KEYS_SQL, ["batch_id", "line_number", "order_number"], False),
    "unique_orders": (jobs.unique_orders, sql.UNIQUE_ORDERS_SQL, None, False),
    "refresh_table": (jobs.refresh_table, sql.UNIQUE_ORDERS_SQL, list(ORDER_VALUE_COLUMNS), False),
    "full_load": (jobs.full_load, sql.UNIQUE_ORDERS_SQL, list(ORDER_VALUE_COLUMNS), False),
    "merged_orders": (jobs.merged_orders, sql.MERGED_ORDERS_SQL, list(ORDER_VALUE_COLUMNS), False),
    "batch_check": (jobs.batch_check, sql.BATCH_CHECK_SQL, None, True),
    "rejected_reasons": (jobs.rejected_reasons, sql.REJECTED_REASONS_SQL, None, True),
    "late_lines": (jobs.late_lines, sql.LATE_LINES_SQL, None, True),
    "resent_changes": (jobs.resent_changes, sql.RESENT_ORDER_CHANGES_SQL, None, True),
    "resumable_load": (jobs.resumable_load, sql.LOAD_LOG_SQL, None, True),
    "redelivery_differences": (jobs.redelivery_differences, sql.REDELIVERY_DIFFERENCES_SQL, None, False),
    "corrected_orders": (jobs.corrected_orders, sql.CORRECTED_ORDERS_SQL, None, False),
    "restated_months": (jobs.restated_months, sql.RESTATED_MONTHS_SQL, None, True),
    "shared_load": (jobs.shared_load, sql.SHARED_LOAD_SQL, None, False),
    "order_history": (jobs.order_history, sql.ORDER_HISTORY_SQL, None, False),
    "incremental_summary": (jobs.incremental_summary, sql.MERGED_MONTHLY_SUMMARY_SQL, None, True),
}


def _key(row):
    return tuple((value is None, str(value)) for value in row)


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("case", list(CASES))
def test_job_matches_sql(spark, data_root, folder_name, case):
    job, query, columns, ordered = CASES[case]
    folder = os.path.join(data_root, folder_name)
    frame = job(spark, folder)
    names, expected = duckdb_result(folder, query)
    if columns is None:
        assert frame.columns == names
        columns = names
    else:
        expected = [tuple(row[names.index(c)] for c in columns) for row in expected]
    ours = rows_of(frame, columns)
    if not ordered:
        ours, expected = sorted(ours, key=_key), sorted(expected, key=_key)
    assert len(ours) == len(expected)
    assert ours == expected


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_loaded_rows_share_one_load_time(spark, data_root, folder_name):
    table = jobs.full_load(spark, os.path.join(data_root, folder_name))
    stamps = table.select("created_at").distinct().collect()
    assert len(stamps) == 1 and stamps[0].created_at is not None
