"""Monthly customer retention equals a brute-force count over small made-up orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.operators import reports


def _brute_force(orders):
    months = {}
    for customer, day in orders:
        months.setdefault((day.year, day.month), set()).add(customer)
    rows = []
    for (year, month), customers in sorted(months.items()):
        before = (year, month - 1) if month > 1 else (year - 1, 12)
        previous = months.get(before, set())
        returning = len({c for c in customers if c is not None and c in previous})
        pct = None
        if previous:
            pct = (Decimal(100 * returning) / Decimal(len(previous))).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        rows.append((f"{year:04d}-{month:02d}", len(customers), returning, len(previous), pct))
    return rows


def test_made_up_orders(spark):
    # Made-up orders: repeats within a month, a month without orders, a year boundary, a NULL customer.
    orders = [
        (1, dt.date(2019, 6, 3)), (1, dt.date(2019, 6, 20)), (2, dt.date(2019, 6, 9)), (None, dt.date(2019, 6, 1)),
        (1, dt.date(2019, 7, 31)), (3, dt.date(2019, 7, 1)), (None, dt.date(2019, 7, 2)),
        (1, dt.date(2019, 9, 1)), (3, dt.date(2019, 9, 30)),
        (1, dt.date(2019, 12, 31)), (4, dt.date(2019, 12, 5)), (5, dt.date(2019, 12, 5)),
        (1, dt.date(2020, 1, 1)), (4, dt.date(2020, 1, 31)), (6, dt.date(2020, 1, 15)),
    ]
    view = spark.createDataFrame(
        [(f"SO-{i}", c, d) for i, (c, d) in enumerate(orders)], "order_number string, customer_id int, order_date date"
    )
    ours = [tuple(r) for r in reports.customer_monthly_retention(view).collect()]
    assert ours == _brute_force(orders)
    assert ours[1] == ("2019-07", 3, 1, 3, Decimal("33.33"))
    assert ours[2][3] == 0 and ours[2][4] is None
