"""Stored summaries of each day's customers, from which any period's distinct customers can be counted.

A summary is a sketch of fixed size; the sketches of several days merge into that of the period, in which a customer
with orders on many days counts once. Each load writes one part with the sketches of its own days and leaves all
else alone; reading merges the parts of a day. A part is named by its load, so a load that is repeated after a failure
replaces it, and merging the same orders twice would change nothing either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.plans.storage import PART_COLUMN

#: Base-2 logarithm of a sketch's registers. With 14, counts are within 1% of the truth two times in three.
SKETCH_SIZE = 14
_STORED = "order_date date, customers binary"


def add_customer_days(orders: DataFrame, path: str, part: str) -> DataFrame:
    """Write the summaries of the days of ``orders`` as part ``part`` and return those of all days."""
    sketches = orders.groupBy("order_date").agg(F.hll_sketch_agg("customer_name_index", F.lit(SKETCH_SIZE)).alias("customers"))
    sketches.write.mode("overwrite").parquet(f"{path}/{PART_COLUMN}={part}")
    return read_customer_days(orders.sparkSession, path)


def read_customer_days(spark: SparkSession, path: str) -> DataFrame:
    """One summary for each day with orders: order_date and customers, the sketch."""
    return spark.read.schema(_STORED).parquet(path).groupBy("order_date").agg(F.hll_union_agg("customers").alias("customers"))


def customers_between(days: DataFrame, first: str, last: str) -> int:
    """Distinct customers from the day ``first`` to the day ``last``, about."""
    merged = days.where(F.col("order_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(F.hll_union_agg("customers").alias("all"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("all"), F.lit(0)).alias("n")).first().n


def customers_of_periods(days: DataFrame) -> DataFrame:
    """Distinct customers, about, of every period from one month with orders to the same or a later one.

    Each month's sketch is merged into those before it, once for each month in which a period can start.
    """
    months = days.groupBy(F.date_format("order_date", "yyyy-MM").alias("to_month")).agg(F.hll_union_agg("customers").alias("customers"))
    so_far = Window.orderBy("to_month")
    started = months.withColumn("starts", F.collect_list("to_month").over(so_far)).withColumn("from_month", F.explode("starts"))
    period = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = started.select("from_month", "to_month", F.hll_union_agg("customers").over(period).alias("customers"))
    return merged.select("from_month", "to_month", F.hll_sketch_estimate("customers").alias("active_customers"))
