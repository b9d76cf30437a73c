"""Chance that a customer orders again, learnt from what customers did a year before.

A customer is described by what the orders up to a day tell: how many there were in the last year and before it, and
how long the last one is ago. A logistic regression learns from the customers of the same day one year
earlier, whose next orders are known. The same season a year back carries the year-end peak; growth shows in the
customers' own order counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR = dt.timedelta(365)


def customers_on(view: DataFrame, day: dt.date, days: int) -> DataFrame:
    """Every customer with an order up to ``day``: ``features`` as of that day, and whether one follows within ``days``."""
    date, end = F.col("order_date"), day + dt.timedelta(days)
    counts = view.groupBy("customer_id").agg(
        F.max(F.when(date <= day, date)).alias("last"),
        F.count_if(date.between(day - YEAR + dt.timedelta(1), day)).alias("recent"),
        F.count_if(date <= day - YEAR).alias("older"),
        (F.count_if((date > day) & (date <= end)) > 0).alias("returned"),
    )
    features = F.array(F.log1p("recent"), F.log1p("older"), F.log1p(F.date_diff(F.lit(day), "last")))
    return counts.where("last is not null").select("customer_id", array_to_vector(features).alias("features"), "returned")


def return_chances(view: DataFrame, day: dt.date, days: int = 90) -> DataFrame:
    """customer_id, return_chance (an order within ``days`` after ``day``) and returned, for all customers up to ``day``.

    Orders after ``day`` show in ``returned`` only. Where the year before has no customers, or all of them did the
    same, there is nothing to tell customers apart: all get the share that came back, one half if there were none.
    """
    now = customers_on(view, day, days)
    known = customers_on(view, day - YEAR, min(days, YEAR.days)).withColumn("label", F.col("returned").cast("double"))
    n, back = known.agg(F.count("label"), F.sum("label")).first()
    if not n or back in (0, n):
        return now.select("customer_id", F.lit(back / n if n else 0.5).alias("return_chance"), "returned")
    # A slight penalty keeps the weights finite when few customers can be told apart without error.
    model = LogisticRegression(regParam=0.01).fit(known.select("features", "label"))
    chance = vector_to_array("probability")[1]
    return model.transform(now).select("customer_id", chance.alias("return_chance"), "returned")
