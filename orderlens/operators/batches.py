"""Delivered-file bookkeeping: line counts against declared counts, and re-deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.joins import broadcast_if_small


def batch_completeness(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per delivered file with the lines read, the declared count and any earlier copy.

    ``lines_read`` counts the file's extract lines (0 when none arrived); ``matches`` compares it
    with ``declared_rows`` (NULL when nothing was declared); ``redelivery_of`` is the batch id of
    the earliest received file with the same name that arrived before this one.
    """
    counts = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines_read"))
    by_name = Window.partitionBy("file_name").orderBy("received_at", "batch_id")
    first_copy = F.first("batch_id").over(by_name)
    return (
        batches.join(counts, "batch_id", "left")
        .select(
            "batch_id",
            "file_name",
            "declared_rows",
            F.coalesce("lines_read", F.lit(0)).alias("lines_read"),
            "received_at",
            first_copy.alias("_first_copy"),
        )
        .select(
            "batch_id",
            "file_name",
            "declared_rows",
            "lines_read",
            (F.col("declared_rows") == F.col("lines_read")).alias("matches"),
            F.when(F.col("_first_copy") != F.col("batch_id"), F.col("_first_copy")).alias("redelivery_of"),
        )
        .orderBy("batch_id")
    )


def rejection_summary(typed: DataFrame, batches: DataFrame) -> DataFrame:
    """Per delivered file and failed rule, the number of rejected lines breaking that rule.

    ``typed`` holds every typed line with its ``reasons`` (``operators.validate.typed_lines``). A
    line that breaks several rules counts once under each. Counts are partial per task before the
    shuffle on (file, rule), so a file that is mostly rejected is never gathered in one task; the
    file names are attached to the few aggregated rows. ``explode_outer`` gives valid lines (no
    reasons) one NULL reason, dropped after the generator: a plain ``explode`` would make Catalyst
    infer a non-empty filter and push the whole validation expression below the typing
    projection, evaluating it twice.
    """
    per_rule = (
        typed.select("batch_id", F.explode_outer("reasons").alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("batch_id", "reason")
        .agg(F.count(F.lit(1)).alias("rejected_lines"))
    )
    return (
        per_rule.join(batches.select("batch_id", "file_name"), "batch_id")
        .select("batch_id", "file_name", "reason", "rejected_lines")
        .orderBy("batch_id", "reason")
    )


# Months an order may precede its file's extract date before the line counts as reported late.
LATE_AFTER_MONTHS = 2


def late_lines_by_file(typed: DataFrame, batches: DataFrame, months: int = LATE_AFTER_MONTHS) -> DataFrame:
    """Per delivered file: valid lines ordered long before the file was cut, and lines dated after it.

    ``typed`` holds every typed line with its ``reasons``; only valid lines (no reasons) count. A
    line is late when its order date lies more than ``months`` calendar months before the file's
    extract date; ``late_revenue`` sums their revenue. ``future_lines`` counts order dates after the
    extract date, which point at a misread year. Every delivered file appears, with zeros when it
    has no valid lines. ``batches`` is the file list; it is broadcast only after its size is checked.
    Validity is a condition inside the aggregates rather than a filter, so the validation
    expression is evaluated once, after the typing projection.
    """
    files = broadcast_if_small(batches.select("batch_id", "extract_date"))
    dated = typed.select(
        "batch_id", (F.size("reasons") == 0).alias("_valid"), "order_date", "total_revenue"
    ).join(files, "batch_id")
    valid = F.col("_valid")
    late = valid & (F.col("order_date") < F.add_months("extract_date", -months))
    per_file = dated.groupBy("batch_id").agg(
        F.count(F.when(valid, 1)).alias("valid_lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.sum(F.when(late, F.col("total_revenue"))).alias("late_revenue"),
        F.min(F.when(valid, F.col("order_date"))).alias("oldest_order_date"),
        F.count(F.when(valid & (F.col("order_date") > F.col("extract_date")), 1)).alias("future_lines"),
    )
    revenue_type = per_file.schema["late_revenue"].dataType
    return (
        batches.select("batch_id", "file_name", "extract_date")
        .join(per_file, "batch_id", "left")
        .select(
            "batch_id",
            "file_name",
            "extract_date",
            F.coalesce("valid_lines", F.lit(0)).alias("valid_lines"),
            F.coalesce("late_lines", F.lit(0)).alias("late_lines"),
            F.coalesce("late_revenue", F.lit(0).cast(revenue_type)).alias("late_revenue"),
            "oldest_order_date",
            F.coalesce("future_lines", F.lit(0)).alias("future_lines"),
        )
        .orderBy("batch_id")
    )
