"""Ingest jobs over a data folder holding ``order_extract``, ``load_batches`` and ``order_book``.

Jobs that only type or check lines return DataFrames. Jobs that store data write under a new
folder of the session's shared checkpoint folder (``plans.workspace``) and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import deliveries, validate
from orderlens.operators.batches import batch_completeness, late_lines_by_file, rejection_summary
from orderlens.operators.dedupe import first_line_per_order, first_valid_line_per_order, resent_order_changes
from orderlens.operators.joins import keys_not_in
from orderlens.operators.mistyped import mistyped_order_numbers
from orderlens.plans.load import (
    load_latest_deliveries,
    load_order_extract,
    merge_new_orders,
    quarantine_lines,
    stage_lines,
    staged_valid,
    write_quarantine,
)
from orderlens.plans.resume import BatchLoader, Feed, load_in_turns
from orderlens.plans.storage import OrderTable, part_name, replace_table, write_date_layout
from orderlens.plans.load import stamp
from orderlens.plans.summary import apply_new_orders, create_summary
from orderlens.plans.workspace import new_run_folder
from orderlens.schema import ORDER_COLUMNS, ORDER_TABLE, ORDER_VALUE_COLUMNS, PENDING_BATCH_TABLE, PENDING_EXTRACT_TABLE
from orderlens.sources.tables import read_batches, read_extract_lines, read_orders, table_path


def trimmed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.trimmed_text_fields(read_extract_lines(spark, tables_dir))


def typed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.parsed_dates(read_extract_lines(spark, tables_dir))


def typed_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.parsed_integers(read_extract_lines(spark, tables_dir))


def typed_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.parsed_amounts(read_extract_lines(spark, tables_dir))


def validated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed lines (repeats included); invalid ones are written to a quarantine first."""
    run = new_run_folder(spark, "validate")
    staged = stage_lines(read_extract_lines(spark, tables_dir), f"{run}/stage")
    write_quarantine(staged, f"{run}/quarantine")
    return staged_valid(staged)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid line with its reasons, written to a quarantine folder and read back."""
    return quarantine_lines(read_extract_lines(spark, tables_dir), f"{new_run_folder(spark, 'quarantine')}/quarantine")


def unique_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First valid line per order number, with the batch_id and line_number kept."""
    lines = read_extract_lines(spark, tables_dir)
    kept = first_valid_line_per_order(validate.typed_lines(lines), read_batches(spark, tables_dir))
    return kept.select(*ORDER_VALUE_COLUMNS, "batch_id", "line_number")


def refresh_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a stored order table with the kept extract orders, stamped with the load time."""
    run = new_run_folder(spark, "refresh")
    lines = read_extract_lines(spark, tables_dir)
    staged = stage_lines(lines, f"{run}/stage")
    write_quarantine(staged, f"{run}/quarantine")
    kept = first_line_per_order(staged_valid(staged), read_batches(spark, tables_dir))
    return replace_table(stamp(kept, dt.datetime.now()), f"{run}/{ORDER_TABLE}")


def table_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored order table rewritten grouped by year and sorted by date, read back."""
    run = new_run_folder(spark, "layout")
    return write_date_layout(read_orders(spark, tables_dir), f"{run}/{ORDER_TABLE}")


def full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, quarantine, keep first lines, replace the table; return the stored table."""
    run = new_run_folder(spark, "load")
    result = load_order_extract(
        read_extract_lines(spark, tables_dir),
        read_batches(spark, tables_dir),
        table_path=f"{run}/{ORDER_TABLE}",
        quarantine_path=f"{run}/quarantine",
        stage_path=f"{run}/stage",
    )
    return result.table


def stored_table(spark: SparkSession, tables_dir: str, run: str) -> OrderTable:
    """The folder's order table as the read-only base of a table that grows under ``run``."""
    return OrderTable(spark, parts_root=f"{run}/{ORDER_TABLE}_parts", base_paths=[table_path(tables_dir, ORDER_TABLE)])


def merged_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table after upserting new valid extract orders; stored orders stay unchanged."""
    run = new_run_folder(spark, "merge")
    table = stored_table(spark, tables_dir, run)
    return merge_new_orders(
        table,
        read_extract_lines(spark, tables_dir),
        read_batches(spark, tables_dir),
        part=part_name(run, 1),
        quarantine_path=f"{run}/quarantine",
        stage_path=f"{run}/stage",
    )


def resumable_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-by-file load in arrival order; returns the per-file load log."""
    run = new_run_folder(spark, "resume")
    loader = BatchLoader(stored_table(spark, tables_dir, run), f"{run}/work")
    return loader.run(read_extract_lines(spark, tables_dir), read_batches(spark, tables_dir)).orderBy("batch_id")


def batch_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_completeness(read_extract_lines(spark, tables_dir), read_batches(spark, tables_dir))


def rejected_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file and failed rule, the count of rejected lines (feedback for the sender)."""
    typed = validate.typed_lines(read_extract_lines(spark, tables_dir))
    return rejection_summary(typed, read_batches(spark, tables_dir))


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, valid lines ordered months before the file's extract date, and their revenue."""
    typed = validate.typed_lines(read_extract_lines(spark, tables_dir))
    return late_lines_by_file(typed, read_batches(spark, tables_dir))


def resent_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid extract lines re-sending a stored order with different values, with the fields that differ."""
    typed = validate.typed_lines(read_extract_lines(spark, tables_dir))
    return resent_order_changes(typed, read_orders(spark, tables_dir))


def mistyped_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered order numbers that are one typing slip away from a stored order of the same customer."""
    return mistyped_order_numbers(read_extract_lines(spark, tables_dir), read_orders(spark, tables_dir))


def incremental_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly summary of the stored table, then refreshed for the orders one merge adds."""
    run = new_run_folder(spark, "summary")
    table = stored_table(spark, tables_dir, run)
    summary_path = f"{run}/monthly_summary"
    create_summary(table.read(), summary_path)
    part = part_name(run, 1)
    merge_new_orders(
        table,
        read_extract_lines(spark, tables_dir),
        read_batches(spark, tables_dir),
        part=part,
        quarantine_path=f"{run}/quarantine",
        stage_path=f"{run}/stage",
    )
    added = table.appended().filter(F.col("part") == part).select(*ORDER_COLUMNS)
    return apply_new_orders(added, summary_path, refresh=1)


def _all_deliveries(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Lines and list of all delivered files, those that wait to be loaded included."""
    lines = read_extract_lines(spark, tables_dir).unionByName(read_extract_lines(spark, tables_dir, PENDING_EXTRACT_TABLE))
    return lines, read_batches(spark, tables_dir).unionByName(read_batches(spark, tables_dir, PENDING_BATCH_TABLE))


def redelivery_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines in which each re-delivery differs from the delivery of the same file before it."""
    return deliveries.redelivery_differences(*_all_deliveries(spark, tables_dir))


def corrected_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table with superseded deliveries replaced by the latest ones of the same files."""
    run = new_run_folder(spark, "corrections")
    lines, batches = _all_deliveries(spark, tables_dir)
    return load_latest_deliveries(
        stored_table(spark, tables_dir, run), lines, batches, part_name(run, 1), f"{run}/quarantine", f"{run}/stage"
    )


def restated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose reported orders or revenue change once the waiting, corrected files replace the earlier ones.

    The orders behind the changes and the invalid lines are written to a new run folder.
    """
    run = new_run_folder(spark, "restated")
    staged = stage_lines(_all_deliveries(spark, tables_dir)[0], f"{run}/stage")
    write_quarantine(staged, f"{run}/quarantine")
    delivered, waiting = read_batches(spark, tables_dir), read_batches(spark, tables_dir, PENDING_BATCH_TABLE)
    orders = deliveries.orders_before_and_after(staged_valid(staged), delivered, waiting).checkpoint()
    stored = read_orders(spark, tables_dir)
    unstored = keys_not_in(orders, stored, "order_number")
    deliveries.restating_orders(unstored).write.parquet(f"{run}/restating_orders")
    return deliveries.restated_months(unstored, stored)


def shared_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two loaders, one for delivered and one for waiting files, take turns on one order table; returns their log."""
    run = new_run_folder(spark, "shared")
    table = stored_table(spark, tables_dir, run)
    waiting = read_extract_lines(spark, tables_dir, PENDING_EXTRACT_TABLE), read_batches(spark, tables_dir, PENDING_BATCH_TABLE)
    return load_in_turns(
        [
            Feed(BatchLoader(table, f"{run}/delivered"), read_extract_lines(spark, tables_dir), read_batches(spark, tables_dir)),
            Feed(BatchLoader(table, f"{run}/waiting"), *waiting),
        ]
    )


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each order with the time it held, written as a table and read back."""
    run = new_run_folder(spark, "history")
    staged = stage_lines(read_extract_lines(spark, tables_dir), f"{run}/stage")
    write_quarantine(staged, f"{run}/quarantine")
    versions = deliveries.order_versions(staged_valid(staged), read_batches(spark, tables_dir), read_orders(spark, tables_dir))
    versions.write.parquet(f"{run}/order_versions")
    return spark.read.schema(versions.schema).parquet(f"{run}/order_versions")
