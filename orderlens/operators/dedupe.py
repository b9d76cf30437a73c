"""First-wins deduplication of valid extract lines.

Among valid lines, each order number (exact text) keeps the line of the earliest received file
(``received_at``, then ``batch_id``) and, within it, the lowest line number. The winner is chosen
with ``min_by``, which Spark plans as a sort aggregate: duplicates collapse map-side before the
shuffle on the order number, and no group is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import broadcast_if_small
from orderlens.schema import ORDER_VALUE_COLUMNS


def with_arrival(valid: DataFrame, batches: DataFrame) -> DataFrame:
    """Attach each line's file arrival time. The file list has one row per delivered file."""
    arrival = batches.select("batch_id", "received_at")
    return valid.join(broadcast_if_small(arrival), "batch_id", "left")


def arrival_order_key(*leading: F.Column) -> F.Column:
    """Load order of a line: files by arrival (unknown files last), then batch id, then line."""
    return F.struct(
        *leading,
        F.col("received_at").isNull().alias("arrival_unknown"),
        F.col("received_at"),
        F.col("batch_id"),
        F.col("line_number"),
    )


def first_line_per_order(valid: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per order number: its 13 typed values plus the batch_id and line_number kept."""
    return first_per_order(with_arrival(valid, batches), arrival_order_key())


def first_per_order(valid: DataFrame, order: F.Column, *carried: str) -> DataFrame:
    """The first line of each order number in ``order``, with the ``carried`` columns added."""
    payload = F.struct(*[F.col(c) for c in ORDER_VALUE_COLUMNS if c != "order_number"], "batch_id", "line_number", *carried)
    return valid.groupBy("order_number").agg(F.min_by(payload, order).alias("kept")).select("order_number", "kept.*")


def first_valid_line_per_order(typed: DataFrame, batches: DataFrame) -> DataFrame:
    """Like ``first_line_per_order`` but from typed lines that still include invalid ones.

    Invalid lines sort after every valid line of their order number inside the aggregate, and
    groups whose winner is invalid are dropped afterwards. Filtering the typed lines first
    would let Catalyst push the whole validation expression below the typing projection and
    evaluate it twice.
    """
    invalid = F.size("reasons") > 0
    payload = F.struct(
        invalid.alias("_invalid"),
        *[F.col(c) for c in ORDER_VALUE_COLUMNS if c != "order_number"],
        "batch_id",
        "line_number",
    )
    winners = (
        with_arrival(typed, batches)
        .groupBy("order_number")
        .agg(F.min_by(payload, arrival_order_key(invalid.alias("_invalid"))).alias("kept"))
    )
    return winners.filter(~F.col("kept._invalid")).select("order_number", "kept.*").drop("_invalid")


def resent_order_changes(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid lines that repeat a stored order number with different values, and which values differ.

    First-wins loading keeps the stored row, so a corrected re-send is dropped without trace; this
    lists every such line (batch_id, line_number, order_number) with ``changed_fields``, the
    stored columns whose value differs (NULL-safe), in column order. ``typed`` holds every typed
    line with its ``reasons``; invalid lines and lines identical to the stored row are left out.
    The join is on the order number, which the stored table holds once, so no key fans out.
    Validity is folded into ``changed_fields`` rather than filtered on its own, so Catalyst cannot
    push the validation expression below the typing projection and evaluate it twice.
    """
    compared = [c for c in ORDER_VALUE_COLUMNS if c != "order_number"]
    stored_values = stored.select("order_number", *[F.col(c).alias(f"_stored_{c}") for c in compared])
    lines = typed.select(
        "batch_id", "line_number", "order_number", *compared, (F.size("reasons") == 0).alias("_valid")
    )
    differing = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_stored_{c}")), F.lit(c)) for c in compared])
    )
    changes = F.when(F.col("_valid"), differing)
    return (
        lines.join(stored_values, "order_number")
        .select("batch_id", "line_number", "order_number", changes.alias("changed_fields"))
        .filter(F.size("changed_fields") > 0)
        .orderBy("batch_id", "line_number")
    )
