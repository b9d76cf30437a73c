"""Days on which a warehouse's daily revenue moved to a lastingly higher or lower level.

The days of a warehouse are divided into stretches so that the ranks of their revenue vary least within each, plus
a price for every stretch. Ranks keep single huge orders from passing for a new level. The best
division is found exactly, day by day, from the best divisions of the days before.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import WHOLE_NUMBER, exact_ratio


def mean_ranks(values: np.ndarray) -> np.ndarray:
    """Twice the rank of each value, from 2 on; equal values share their mean rank."""
    _, group, size = np.unique(values, return_inverse=True, return_counts=True)
    last = np.cumsum(size)
    return (2 * last - size + 1)[group]


def stretch_starts(ranks: np.ndarray, shortest: int, price: float) -> list[int]:
    """First days of the stretches of the cheapest division: squared deviations from their means, and ``price`` for each further stretch."""
    n, variance = len(ranks), ranks.var()
    if variance == 0 or n < 2 * shortest:
        return [0]
    # Around their mean, the sums stay small and exact enough for any calendar.
    centred = ranks - ranks.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -price * variance
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        within = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        cost = best[begin] + within + price * variance
        start[end] = int(cost.argmin())
        best[end] = cost[start[end]]
    found, end = [], n
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def revenue_level_shifts(view: DataFrame, shortest: int = 14, weight: float = 3.0) -> DataFrame:
    """The first day of every new level, with the mean daily revenue before and after.

    All warehouses are judged over the same days, from the first to the last order date of the table; days without orders
    have revenue 0. A level lasts at least ``shortest`` days; a further one must lower the squared
    deviations by ``weight`` variances for each e-fold of days. Only daily totals leave Spark's
    aggregation, so a warehouse is at most as many rows as the calendar has days.
    """
    ends = view.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).first()

    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        n = (ends.last - ends.first).days + 1
        revenue = np.full(n, Decimal(0), object)
        revenue[[(date - ends.first).days for date in days["order_date"]]] = days["revenue"]
        starts = [*stretch_starts(mean_ranks(revenue), shortest, weight * math.log(n)), n]
        levels = [(revenue[a:b].sum(), b - a) for a, b in pairwise(starts)]
        rows = [
            (days["warehouse_code"].iloc[0], ends.first + dt.timedelta(at), *before, *after)
            for at, (before, after) in zip(starts[1:], pairwise(levels), strict=False)
        ]
        return pd.DataFrame(rows, columns=["warehouse_code", "shift_date", "sum_before", "days_before", "sum_after", "days_after"])

    kind = "warehouse_code string, shift_date date, sum_before decimal(36,2), days_before long, sum_after decimal(36,2), days_after long"
    daily = view.groupBy("warehouse_code", "order_date").agg(F.sum("total_revenue").alias("revenue"))
    found = daily.groupBy("warehouse_code").applyInPandas(shifts, kind)
    mean = lambda side: exact_ratio(F.col(f"sum_{side}"), F.col(f"days_{side}").cast(WHOLE_NUMBER)).alias(f"revenue_{side}")
    return found.select("warehouse_code", "shift_date", mean("before"), mean("after"))

