"""Loading delivered extract lines into the stored order table.

A load runs in three passes over written tables, each one readable by every executor:

1. ``stage_lines`` types and validates every line once and writes the result partitioned by
   validity, which also cuts the lineage of the parse.
2. The invalid partition is written to the quarantine with its reasons.
3. The valid partition is reduced to the first line per order number (earliest received file,
   then lowest line) and written to the order table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from orderlens.operators.checks import order_date_range, row_count
from orderlens.operators.dedupe import first_line_per_order
from orderlens.operators.deliveries import latest_deliveries
from orderlens.operators.enrich import register_view
from orderlens.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, keys_not_in
from orderlens.operators.validate import is_valid, rejected_lines, typed_lines, valid_lines
from orderlens.plans.storage import OrderTable, replace_table
from orderlens.schema import ORDER_COLUMNS, ORDER_VALUE_COLUMNS

# Stage partition column: 'valid' or 'rejected' (text, as partition folders are read back as text).
LINE_STATUS = "line_status"


def stage_lines(lines: DataFrame, stage_path: str) -> DataFrame:
    """Type and validate every line once; write and return them, partitioned by validity."""
    status = F.when(is_valid(), F.lit("valid")).otherwise(F.lit("rejected"))
    typed = typed_lines(lines).withColumn(LINE_STATUS, status)
    typed.write.mode("overwrite").partitionBy(LINE_STATUS).parquet(stage_path)
    # A delivery without lines leaves no file to take the schema from.
    return lines.sparkSession.read.schema(typed.schema).parquet(stage_path)


def staged_valid(staged: DataFrame) -> DataFrame:
    return valid_lines(staged.filter(F.col(LINE_STATUS) == "valid"))


def write_quarantine(staged: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the invalid staged lines with their reasons; return them read back."""
    rejected = rejected_lines(staged.filter(F.col(LINE_STATUS) == "rejected"))
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return staged.sparkSession.read.schema(rejected.schema).parquet(quarantine_path)


def quarantine_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Type every line once, write only the invalid ones with their reasons and return them read back.

    The task number in the condition keeps the filter above the typing; below it, every line would be typed for
    the filter first, before the lines are spread over all cores.
    """
    typed = typed_lines(lines).withColumn("_task", F.spark_partition_id())
    rejected = rejected_lines(typed.filter(~is_valid() & (F.col("_task") >= 0)))
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return lines.sparkSession.read.schema(rejected.schema).parquet(quarantine_path)


def orders_not_stored(staged: DataFrame, batches: DataFrame, stored: DataFrame, few_lines: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The first valid staged line of every order that ``stored`` does not hold.

    The orders of many lines go straight from the choice of the first line into the join with the stored ones,
    as both steps need them dealt out and sorted by order number. Those of a few lines are written
    once before, because ``keys_not_in`` reads them more than once to spare the stored table a shuffle.
    """
    kept = first_line_per_order(staged_valid(staged), batches)
    if staged.filter(F.col(LINE_STATUS) == "valid").count() > few_lines:
        return kept.join(broadcast_if_small(stored.select("order_number"), few_lines), "order_number", "left_anti")
    return keys_not_in(kept.checkpoint(eager=True), stored, "order_number")


def stamp(rows: DataFrame, at: dt.datetime) -> DataFrame:
    """Set ``created_at`` to one load time for every row of the run."""
    return rows.withColumn("created_at", F.lit(at).cast(TimestampNTZType()))


@dataclass
class LoadResult:
    table: DataFrame
    quarantine: DataFrame
    view: DataFrame
    imported_rows: DataFrame
    date_range: DataFrame


def load_order_extract(
    lines: DataFrame,
    batches: DataFrame,
    table_path: str,
    quarantine_path: str,
    stage_path: str,
    load_time: dt.datetime | None = None,
) -> LoadResult:
    """Full load: validate, quarantine, keep the first valid line per order, replace the table.

    Also defines the enriched view over the new table and returns the row-count and date-range
    checks.
    """
    at = load_time or dt.datetime.now()
    staged = stage_lines(lines, stage_path)
    quarantine = write_quarantine(staged, quarantine_path)
    kept = first_line_per_order(staged_valid(staged), batches)
    table = replace_table(stamp(kept, at), table_path)
    view = register_view(lines.sparkSession, table)
    return LoadResult(table, quarantine, view, row_count(table), order_date_range(table))


def merge_new_orders(
    table: OrderTable,
    lines: DataFrame,
    batches: DataFrame,
    part: str,
    quarantine_path: str,
    stage_path: str,
    merge_time: dt.datetime | None = None,
) -> DataFrame:
    """Append the first valid line of every order the table does not hold yet, as part ``part``.

    Stored orders are never rewritten. Existing order numbers are found with
    ``keys_not_in``, which scans but never shuffles the stored table when the new orders are
    few. Returns the table after the merge (14 columns).
    """
    at = merge_time or dt.datetime.now()
    staged = stage_lines(lines, stage_path)
    write_quarantine(staged, quarantine_path)
    new_orders = orders_not_stored(staged, batches, table.read(without_part=part))
    table.write_part(stamp(new_orders, at), part)
    return table.read()


def load_latest_deliveries(
    table: OrderTable,
    lines: DataFrame,
    batches: DataFrame,
    part: str,
    quarantine_path: str,
    stage_path: str,
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """Load deliveries as if those that a later one of the same file supersedes had never come.

    ``table`` is a new version of the stored table that has the base, but no appended orders yet. Orders that
    only superseded deliveries held are therefore gone from it, and lines that had lost to a superseded
    one are back. Returns the table's values with the ``batch_id`` of each order, NULL for those of the base.
    """
    counting = latest_deliveries(batches)
    merge_new_orders(table, lines.join(counting, "batch_id", "left_semi"), counting, part, quarantine_path, stage_path, load_time)
    added = table.appended().select(*ORDER_VALUE_COLUMNS, "batch_id")
    return table.base().select(*ORDER_VALUE_COLUMNS, F.lit(None).cast("bigint").alias("batch_id")).unionByName(added)


def order_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*ORDER_COLUMNS)
