"""Reader for delivered CSV extract files.

Each file has a header line and then one order per line: 13 comma-separated fields bound by
position, quoted with doubled inner quotes when a field holds a comma or a quote. The reader
returns every data line with its file, its line number (the header is line 1) and the 13 fields
as text exactly as delivered. A line with another number of fields keeps NULL or partial fields
and its raw text in ``corrupt_line``.

Line numbers are computed without moving a file into one task: files are read as text splits,
rows are numbered within each split, and each split's offset is the number of lines in the
earlier splits of the same file (one small row per split). How files are split depends on the
cores at hand, so the lines are stored with their numbers before the offsets are worked out:
executors that come or go during the read change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.joins import broadcast_if_small
from orderlens.plans.workspace import stored
from orderlens.schema import EXTRACT_FIELD_NAMES

# Bits of ``monotonically_increasing_id`` that hold the row's index within its partition.
_ROW_INDEX_BITS = 33

_CORRUPT = "_corrupt_line"

# from_csv options: RFC 4180 quoting, text kept as delivered, wrong field counts flagged.
CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _fields_ddl() -> str:
    return ", ".join(f"`{name}` STRING" for name in EXTRACT_FIELD_NAMES) + f", `{_CORRUPT}` STRING"


def numbered_lines(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Every text line of the files: source_file, line_number (1-based within its file), line.

    Reads the files once, at the call, into a new folder under the session's checkpoint folder.
    """
    raw = stored(
        spark.read.option("lineSep", "\n")
        .text(paths)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("_block_start"),
            F.monotonically_increasing_id().alias("_row_id"),
        )
        .withColumn("_split", F.shiftright("_row_id", _ROW_INDEX_BITS)),
        "lines",
    )
    splits = raw.groupBy("source_file", "_split").agg(
        F.min("_block_start").alias("_start"), F.min("_row_id").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy("source_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "source_file", "_split", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    return raw.join(broadcast_if_small(offsets), ["source_file", "_split"]).select(
        "source_file",
        (F.col("_before") + F.col("_row_id") - F.col("_first") + 1).alias("line_number"),
        "line",
    )


def read_extract_files(
    spark: SparkSession, paths: Sequence[str] | str, file_batches: DataFrame | None = None
) -> DataFrame:
    """Data lines of delivered extract files, header skipped.

    Columns: source_file (or batch_id when ``file_batches`` maps ``file_path`` to ``batch_id``),
    line_number, the 13 text fields, corrupt_line.
    """
    data = numbered_lines(spark, paths).filter(F.col("line_number") > 1)
    parsed = data.select(
        "source_file", "line_number", "line", F.from_csv("line", _fields_ddl(), CSV_OPTIONS).alias("fields")
    ).select(
        "source_file",
        "line_number",
        *[F.col(f"fields.{name}").alias(name) for name in EXTRACT_FIELD_NAMES],
        F.when(F.col(f"fields.{_CORRUPT}").isNotNull(), F.col("line")).alias("corrupt_line"),
    )
    if file_batches is None:
        return parsed
    mapping = file_batches.select(F.col("file_path").alias("source_file"), "batch_id")
    return parsed.join(broadcast_if_small(mapping), "source_file").select(
        "batch_id", "line_number", *EXTRACT_FIELD_NAMES, "corrupt_line"
    )
