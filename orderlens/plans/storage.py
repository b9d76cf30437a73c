"""Stored tables: the order table, its layout, and append-only parts.

An ``OrderTable`` is a read-only base (the table an earlier load wrote) plus appended parts, one
sub-folder per part under ``parts_root``. Writing a part overwrites only that part's folder, so a
job that repeats a part after a failure leaves exactly one copy of it. Appended rows keep the
``batch_id`` and ``line_number`` of the extract line they came from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderlens.schema import ORDER_COLUMNS, ORDER_SCHEMA

PART_COLUMN = "part"

APPENDED_SCHEMA = StructType(
    list(ORDER_SCHEMA.fields)
    + [StructField("batch_id", LongType()), StructField("line_number", LongType()), StructField(PART_COLUMN, StringType())]
)


def part_name(loader: str, number: int) -> str:
    """The name of a loader's part: no two loaders share one, and a loader's own sort by number.

    ``loader`` must tell apart all that write to a table; the work folder of a load or a stream does.
    """
    return f"{hashlib.sha256(loader.encode()).hexdigest()[:16]}-{number:012d}"


@dataclass
class OrderTable:
    """A stored order table made of a read-only base and appended parts."""

    spark: SparkSession
    parts_root: str
    base_paths: Sequence[str] = field(default_factory=tuple)

    def base(self) -> DataFrame:
        """The rows of the read-only base (14 columns)."""
        if not self.base_paths:
            return self.spark.createDataFrame([], ORDER_SCHEMA)
        return self.spark.read.parquet(*self.base_paths).select(*ORDER_COLUMNS)

    def _appended(self) -> DataFrame:
        try:
            return self.spark.read.schema(APPENDED_SCHEMA).parquet(self.parts_root)
        except Exception as error:
            if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
                return self.spark.createDataFrame([], APPENDED_SCHEMA)
            raise

    def appended(self, without_part: str | None = None) -> DataFrame:
        """Appended rows with their source batch_id, line_number and part name."""
        rows = self._appended()
        if without_part is not None:
            rows = rows.filter(F.col(PART_COLUMN) != without_part)
        return rows

    def read(self, without_part: str | None = None) -> DataFrame:
        """All stored rows (14 columns), optionally leaving out one part.

        A job that is repeating the writing of a part compares against the table without that
        part, so the repeat sees exactly what the first attempt saw.
        """
        return self.base().unionByName(self.appended(without_part).select(*ORDER_COLUMNS))

    def write_part(self, rows: DataFrame, name: str) -> None:
        """Write ``rows`` (14 columns + batch_id + line_number) as part ``name``, replacing it."""
        columns = [*ORDER_COLUMNS, "batch_id", "line_number"]
        rows.select(*columns).write.mode("overwrite").parquet(f"{self.parts_root}/{PART_COLUMN}={name}")

    def write_parts(self, rows: DataFrame) -> None:
        """Write ``rows``, which name their part in the column ``part``, replacing the parts that they name."""
        columns = [*ORDER_COLUMNS, "batch_id", "line_number", PART_COLUMN]
        replace_folders(rows.select(*columns).hint("rebalance", PART_COLUMN), PART_COLUMN, self.parts_root)

    def empty_parts(self, names: Sequence[str]) -> None:
        """Empty those of the named parts that hold rows, such as what a stopped run has left."""
        for row in self._appended().filter(F.col(PART_COLUMN).isin(*names)).select(PART_COLUMN).distinct().collect():
            self.write_part(self.spark.createDataFrame([], APPENDED_SCHEMA), row[PART_COLUMN])


def replace_folders(rows: DataFrame, column: str, path: str) -> None:
    """Write one folder for each value of ``column`` under ``path``; folders of other values stay as they are."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the stored order table at ``path`` with ``rows`` and return it read back."""
    orders = rows.select(*ORDER_COLUMNS)
    orders.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(orders.schema).parquet(path)


# Columns given Parquet bloom filters, so equality reads skip row groups without the value.
BLOOM_FILTER_COLUMNS = ("customer_name_index", "product_description_index", "delivery_region_index", "warehouse_code")


def write_date_layout(orders: DataFrame, path: str, files_per_year: int | None = None) -> DataFrame:
    """Rewrite the order table grouped by order year, sorted by order date within each file.

    Rows are range-partitioned on ``order_date`` and then the order number, which spreads a busy
    day over several tasks, sorted within each task, and written under one ``order_year=``
    folder per year. The year leads the sort: the writer needs its rows by folder and would otherwise
    sort them again, which loses the order of the dates as soon as that sort spills. Reads filtered on the year skip whole folders; reads filtered on the date
    skip row groups by their min/max statistics; reads filtered on a customer, product, region
    or warehouse skip row groups by their bloom filters. Returns the table read back, 14 columns.
    """
    spark = orders.sparkSession
    tasks = files_per_year or int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        orders.select(*ORDER_COLUMNS)
        .withColumn("order_year", F.year("order_date"))
        .repartitionByRange(tasks, "order_date", "order_number")
        .sortWithinPartitions("order_year", "order_date")
        .write.mode("overwrite")
        .partitionBy("order_year")
    )
    for column in BLOOM_FILTER_COLUMNS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(path)
    return spark.read.parquet(path).select(*ORDER_COLUMNS)
