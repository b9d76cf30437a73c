"""A stored monthly summary refreshed by adding only what new orders change.

The summary is stored partitioned by ``sales_month``. A refresh aggregates just the new orders
per month, adds them to the stored rows of those months and rewrites only those month
partitions (dynamic partition overwrite); other months are not read or written. The orders of
one refresh are disjoint from the stored ones (new order numbers only), so adding the counts and
sums gives exactly the totals over all orders.

Each month row records, for every writer, the number of its last refresh applied to the month. A refresh
repeated after a failure skips months that already carry its number, so a month is never counted twice,
and several writers can refresh one summary by turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, MapType, StringType, StructField, StructType

from orderlens.functions.calendar import sales_month
from orderlens.operators.enrich import row_profit

SUMMARY_COLUMNS = ("sales_month", "total_orders", "monthly_revenue", "monthly_profit")

# Read with a declared schema so the month folders stay text ('2019-08'), never a guessed type.
STORED_SUMMARY_SCHEMA = StructType(
    [
        StructField("total_orders", LongType()),
        StructField("monthly_revenue", DecimalType(26, 2)),
        StructField("monthly_profit", DecimalType(36, 2)),
        StructField("refreshes", MapType(StringType(), IntegerType())),
        StructField("sales_month", StringType()),
    ]
)


def monthly_totals(orders: DataFrame, unique_orders: bool = True) -> DataFrame:
    """sales_month, total_orders, monthly_revenue, monthly_profit of a set of stored orders."""
    counted = F.count("order_number") if unique_orders else F.count_distinct("order_number")
    return (
        orders.withColumn("sales_month", sales_month("order_date"))
        .withColumn("_profit", row_profit())
        .groupBy("sales_month")
        .agg(
            counted.alias("total_orders"),
            F.sum("total_revenue").alias("monthly_revenue"),
            F.sum("_profit").alias("monthly_profit"),
        )
    )


def _no_refreshes() -> Column:
    return F.create_map().cast("map<string,int>")


def _write_months(rows: DataFrame, path: str) -> None:
    (
        rows.select(*SUMMARY_COLUMNS, "refreshes")
        .repartition("sales_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sales_month")
        .parquet(path)
    )


def create_summary(orders: DataFrame, path: str) -> DataFrame:
    """Write the summary of ``orders``, not refreshed by any writer yet, and return it."""
    _write_months(monthly_totals(orders).withColumn("refreshes", _no_refreshes()), path)
    return read_summary(orders.sparkSession, path)


def _read_stored(spark, path: str) -> DataFrame:
    return spark.read.schema(STORED_SUMMARY_SCHEMA).parquet(path)


def read_summary(spark, path: str) -> DataFrame:
    """The summary, one row per month with orders, in month order."""
    return _read_stored(spark, path).select(*SUMMARY_COLUMNS).orderBy("sales_month")


def apply_new_orders(new_orders: DataFrame, path: str, refresh: int, writer: str = "merge") -> DataFrame:
    """Add ``new_orders`` to the months they touch; rewrite those months only.

    ``refresh`` numbers must grow from one refresh of ``writer`` to its next. Writers must take turns.
    """
    spark = new_orders.sparkSession
    delta = monthly_totals(new_orders)
    stored = _read_stored(spark, path)
    touched = delta.join(stored.select("sales_month", "refreshes", *SUMMARY_COLUMNS[1:]).withColumnsRenamed(
        {"total_orders": "_orders", "monthly_revenue": "_revenue", "monthly_profit": "_profit"}
    ), "sales_month", "left")
    known = F.coalesce("refreshes", _no_refreshes())
    pending = touched.filter(F.coalesce(F.try_element_at(known, F.lit(writer)), F.lit(0)) < refresh)
    updated = pending.select(
        "sales_month",
        (F.coalesce("_orders", F.lit(0)) + F.col("total_orders")).alias("total_orders"),
        (F.coalesce("_revenue", F.lit(0)) + F.col("monthly_revenue")).cast(DecimalType(26, 2)).alias("monthly_revenue"),
        (F.coalesce("_profit", F.lit(0)) + F.col("monthly_profit")).cast(DecimalType(36, 2)).alias("monthly_profit"),
        F.map_concat(
            F.map_filter(known, lambda name, _: name != writer), F.create_map(F.lit(writer), F.lit(refresh))
        ).alias("refreshes"),
    )
    # The touched months are few; checkpointing them cuts the read of the summary out of the
    # write that replaces those months.
    _write_months(updated.checkpoint(eager=True), path)
    return read_summary(spark, path)
