"""Orders placed but not yet shipped, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def open_orders_by_day(view: DataFrame) -> DataFrame:
    """Open orders of each warehouse on every day that has any, and the revenue waiting in them.

    An order is open from its order date to the day before it ships; one shipped on its order date or earlier
    never is. Orders aren't repeated for each day they wait: each adds one on its first day and takes one off on its ship
    date, and a running sum over the few days with changes gives the level until the next change.
    """
    change = lambda day, sign: F.struct(F.col(day).alias("day"), F.lit(sign).alias("orders"), (sign * F.col("total_revenue")).alias("revenue"))
    days = (
        view.where("ship_date > order_date")
        .select("warehouse_code", F.inline(F.array(change("order_date", 1), change("ship_date", -1))))
        .groupBy("warehouse_code", "day")
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    in_order = Window.partitionBy("warehouse_code").orderBy("day")
    levels = days.select(
        "warehouse_code",
        "day",
        F.date_sub(F.lead("day").over(in_order), 1).alias("until"),
        F.sum("orders").over(in_order).alias("open_orders"),
        F.sum("revenue").over(in_order).cast("decimal(26,2)").alias("open_revenue"),
    )
    return levels.where("open_orders > 0").select(
        "warehouse_code", F.explode(F.sequence("day", "until")).alias("open_date"), "open_orders", "open_revenue"
    )
