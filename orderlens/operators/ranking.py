"""Exact global ranking without moving all rows into one partition.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) sorts every row in a single
task. ``global_positions`` instead range-partitions the rows on the sort order, sorts each range
in parallel, numbers rows within their range, and adds the number of rows in all earlier ranges.
The per-range offsets table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits of ``monotonically_increasing_id`` that hold the row's index within its partition.
_ROW_INDEX_BITS = 33


def global_positions(
    df: DataFrame, order: Sequence[Column], partitions: int | None = None, position: str = "position"
) -> DataFrame:
    """Add the 1-based position of each row in ``order``.

    ``order`` must be a strict total order (end it with a unique key) so positions are
    deterministic. The numbered rows are checkpointed to the session's checkpoint folder so the
    per-range counts and the rows they number come from the same materialized partitions.
    """
    spark = df.sparkSession
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(count, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_row_id", _ROW_INDEX_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first")
    )
    offsets = sizes.select(
        "_part",
        "_first",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"),
    )
    return (
        numbered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(position, F.col("_before") + F.col("_row_id") - F.col("_first") + 1)
        .drop("_row_id", "_part", "_first", "_before")
    )
