"""Business measures over the enriched view, defined once and shared by every report.

``summarize`` groups the view (or aggregates it whole) and computes only the aggregates the
requested measures need, so each report scans only the columns it uses. Sums are exact decimals;
ratios and means are exact decimals rounded once, half away from zero, and NULL on a zero
denominator. Spark plans a partial (map-side) aggregate before the shuffle on the group keys, so
a hot key, such as one customer holding a tenth of all rows, reaches the shuffle as one partial
row per task.

Order counts: the stored order table is keyed by ``order_number`` (one row per order, which every
loader in this package guarantees), so the number of distinct orders equals the row count and is
computed without a second shuffle. Pass ``unique_orders=False`` for input without that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import exact_ratio, mean_of_whole


def _base_aggregates(unique_orders: bool) -> dict[str, Column]:
    return {
        "_orders": (F.count("order_number") if unique_orders else F.count_distinct("order_number")),
        "_revenue": F.sum("total_revenue"),
        "_profit": F.sum("profit"),
        "_quantity": F.sum("order_quantity"),
        "_rows": F.count(F.lit(1)),
        "_delay_sum": F.sum("shipping_delay_days"),
        "_delay_min": F.min("shipping_delay_days"),
        "_delay_max": F.max("shipping_delay_days"),
        "_last_order": F.max("order_date"),
    }


def _measures() -> dict[str, tuple[tuple[str, ...], Column]]:
    """Measure name -> (aggregates it needs, expression over those aggregates)."""
    whole = "decimal(20,0)"
    return {
        "orders": (("_orders",), F.col("_orders")),
        "rows": (("_rows",), F.col("_rows")),
        "revenue": (("_revenue",), F.col("_revenue")),
        "profit": (("_profit",), F.col("_profit")),
        "quantity": (("_quantity",), F.col("_quantity")),
        "order_value": (("_revenue", "_orders"), exact_ratio(F.col("_revenue"), F.col("_orders").cast(whole))),
        "row_mean_revenue": (("_revenue", "_rows"), exact_ratio(F.col("_revenue"), F.col("_rows").cast(whole))),
        "margin_pct": (("_profit", "_revenue"), exact_ratio(F.lit(100) * F.col("_profit"), F.col("_revenue"))),
        "mean_delay": (("_delay_sum", "_rows"), mean_of_whole(F.col("_delay_sum"), F.col("_rows"))),
        "min_delay": (("_delay_min",), F.col("_delay_min")),
        "max_delay": (("_delay_max",), F.col("_delay_max")),
        "last_order_date": (("_last_order",), F.col("_last_order")),
    }


class GroupedTotals:
    """Base aggregates of the enriched view for several groupings at once.

    One scan and one shuffle produce every grouping (``groupingSets``); reports then finish
    their measures from these small per-group totals instead of rescanning the orders. Pass a
    ``GroupedTotals`` wherever a report takes the view, for the groupings it was built with.
    """

    def __init__(self, view: DataFrame, groupings: Sequence[Sequence[str]], unique_orders: bool = True):
        self.keys = sorted({key for grouping in groupings for key in grouping})
        self.groupings = [tuple(grouping) for grouping in groupings]
        base = _base_aggregates(unique_orders)
        self.aggregates = list(base)
        self.frame = (
            view.groupingSets([list(g) for g in self.groupings], *self.keys)
            .agg(*[agg.alias(name) for name, agg in base.items()], F.grouping_id().alias("_grouping"))
            .checkpoint(eager=True)
        )

    def _grouping_id(self, keys: Sequence[str]) -> int:
        width = len(self.keys)
        return sum(1 << (width - 1 - i) for i, key in enumerate(self.keys) if key not in keys)

    def totals(self, keys: Sequence[str]) -> DataFrame:
        """Keys + base aggregates of one grouping; the empty grouping gives exactly one row."""
        if tuple(keys) not in self.groupings:
            raise ValueError(f"grouping {tuple(keys)} was not computed")
        rows = self.frame.filter(F.col("_grouping") == self._grouping_id(keys)).drop("_grouping")
        aggregates = self.aggregates
        if keys:
            return rows.select(*keys, *aggregates)
        single = rows.sparkSession.range(1).join(rows.select(*aggregates), how="left")
        counts = ("_orders", "_rows")
        return single.select(*[F.coalesce(c, F.lit(0)).alias(c) if c in counts else F.col(c) for c in aggregates])


def summarize(
    view: DataFrame | GroupedTotals,
    keys: Sequence[str],
    outputs: Sequence[tuple[str, str]],
    unique_orders: bool = True,
) -> DataFrame:
    """Group ``view`` by ``keys`` (all rows when empty) and return keys + ``(column, measure)`` outputs.

    A global summary returns one row even for empty input (sums NULL, counts 0).
    """
    base = _base_aggregates(unique_orders)
    measures = _measures()
    needed: list[str] = []
    for _, measure in outputs:
        for agg_name in measures[measure][0]:
            if agg_name not in needed:
                needed.append(agg_name)
    if isinstance(view, GroupedTotals):
        grouped = view.totals(keys)
    else:
        aggregates = [base[name].alias(name) for name in needed]
        grouped = view.groupBy(*keys).agg(*aggregates) if keys else view.agg(*aggregates)
    return grouped.select(*keys, *[measures[m][1].alias(name) for name, m in outputs])


def top(df: DataFrame, order: Sequence[Column], limit: int | None) -> DataFrame:
    """Sort and optionally keep the first ``limit`` rows (planned as a distributed top-k)."""
    ordered = df.orderBy(*order)
    return ordered.limit(limit) if limit is not None else ordered
