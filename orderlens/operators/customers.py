"""How customers come back: buying episodes and the time to the next order.

All reports first reduce the orders to one row per customer and day, so a customer with a large share of all
orders has at most as many rows as the calendar has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def buying_episodes(view: DataFrame, most_days: int = 30) -> DataFrame:
    """Each customer's orders in episodes: an order at most ``most_days`` after the one before is of the same episode.

    One row per customer and episode with its first and last day, orders and revenue.
    """
    days = view.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_revenue").alias("revenue"))
    # Half a day more than the allowed gap, so neither a session's open end nor a change of clocks matters.
    episode = F.session_window(F.col("order_date").cast("timestamp"), f"{24 * most_days + 12} hours")
    return (
        days.groupBy("customer_id", episode)
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("orders").alias("total_orders"),
            F.sum("revenue").cast("decimal(26,2)").alias("total_revenue"),
        )
        .drop("session_window")
    )


def time_to_next_order(view: DataFrame) -> DataFrame:
    """Share of customers who order again within so many days of their first order, by the Kaplan-Meier estimate.

    Customers without a later order are still waiting: they count up to the latest order date of all and
    then drop out, neither as returned nor as lost. One row per number of days after which a customer came back.
    """
    dates = Window.partitionBy("customer_id").orderBy("order_date")
    first = (
        view.select("customer_id", "order_date")
        .distinct()
        .select("order_date", F.lead("order_date").over(dates).alias("next_date"), F.row_number().over(dates).alias("n"))
        .where("n = 1")
    )
    end = view.agg(F.max("order_date").alias("end")).scalar()
    waits = first.select(F.date_diff(F.coalesce("next_date", end), "order_date").alias("days"), F.col("next_date").isNotNull().alias("back"))
    # One row per number of days from here on.
    per_wait = waits.groupBy("days").agg(F.count(F.lit(1)).alias("ended"), F.count_if("back").alias("returned"))
    longer = Window.orderBy(F.col("days").desc())
    still_away = F.product(1 - F.col("returned") / F.col("waiting")).over(Window.orderBy("days"))
    return (
        per_wait.withColumn("waiting", F.sum("ended").over(longer))
        .where("returned > 0")
        .select("days", "waiting", "returned", (1 - still_away).alias("share_returned"))
        .orderBy("days")
    )
