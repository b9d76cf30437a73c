"""Monthly demand forecasts for products.

All products together have enough orders to show growth and season, a single one mostly not. So the units
of a coming month are forecast for all products and shared out by each product's part of past units.
Months are counted as year * 12 + month - 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def monthly_units(view: DataFrame) -> DataFrame:
    """Units ordered of each product in each month with orders."""
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    return view.groupBy("product_id", month.alias("month")).agg(F.sum("order_quantity").alias("units"))


def units_by_month(units: DataFrame) -> dict[int, int]:
    """Units of all products by month: one entry per calendar month with orders."""
    return {row.month: row.units for row in units.groupBy("month").agg(F.sum("units").alias("units")).collect()}


def expected_totals(history: dict[int, int], first: int, months: int) -> list[float]:
    """Units of all products expected in ``months`` months from ``first``, from those before ``first``.

    The mean month of the last twelve, times its growth over the twelve before, times the mean share that
    the calendar month had of its year. Months without any orders don't count for the season. With less than
    a year of history every month is expected to be like the mean one.
    """
    past = {month: units for month, units in history.items() if month < first}
    if not past:
        return [0.0] * months
    years = (first - min(past)) // 12
    if not years:
        return [sum(past.values()) / (first - min(past))] * months
    means = [sum(past.get(first - 12 * back + i, 0) for i in range(12)) / 12 for back in range(1, years + 1)]
    growth = means[0] / means[1] if years > 1 and means[1] else 1.0
    expected = []
    for i in range(months):
        same = [past.get(first - 12 * back + i % 12, 0) / mean for back, mean in enumerate(means, 1) if mean]
        seen = [share for share in same if share]
        expected.append(means[0] * growth * (sum(seen) / len(seen) if seen else 1.0))
    return expected


def forecast_units(units: DataFrame, history: dict[int, int], first: int, months: int = 6) -> DataFrame:
    """Forecast, actual and year-earlier units of every product with orders before month ``first``.

    One row per product and month, for ``months`` months from ``first``; units from ``first`` on only show
    in ``actual_units``.
    """
    total = sum(n for month, n in history.items() if month < first)

    def ordered(month: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("month") == month, F.col("units"))), F.lit(0))

    coming = range(first, first + months)
    per_product = units.groupBy("product_id").agg(
        F.sum(F.when(F.col("month") < first, F.col("units"))).alias("past"),
        *[ordered(m).alias(f"actual_{m}") for m in coming],
        *[ordered(m - 12).alias(f"naive_{m}") for m in coming],
    )
    rows = [
        F.struct(
            F.lit(f"{m // 12:04d}-{m % 12 + 1:02d}").alias("sales_month"),
            (F.col("past") * F.lit(expected / total if total else 0.0)).alias("forecast_units"),
            F.col(f"actual_{m}").alias("actual_units"),
            F.col(f"naive_{m}").alias("naive_units"),
        )
        for m, expected in zip(coming, expected_totals(history, first, months), strict=True)
    ]
    return per_product.where("past is not null").select("product_id", F.inline(F.array(*rows)))
