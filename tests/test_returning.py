"""Return forecasts beat one chance for all customers and never see the days they forecast. Made-up orders but for the stored ones."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from orderlens.operators.returning import return_chances
from orderlens.plans import report_jobs

ORDERS = "customer_id int, order_date date"
DAY = dt.date(2020, 6, 30)


def chances(spark, rows):
    return {r.customer_id: (r.return_chance, r.returned) for r in return_chances(spark.createDataFrame(rows, ORDERS), DAY).collect()}


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "sf0.1"])
def test_better_than_one_chance_for_all(spark, data_root, folder_name):
    rows = report_jobs.customer_return_forecast(spark, os.path.join(data_root, folder_name)).collect()
    assert len(rows) == len({r.customer_id for r in rows}) and all(0 <= r.return_chance <= 1 for r in rows)
    share = sum(r.returned for r in rows) / len(rows)
    missed = sum((r.return_chance - r.returned) ** 2 for r in rows)
    assert missed < 0.8 * len(rows) * share * (1 - share)


def test_later_orders_do_not_influence_the_chance(spark):
    draw = random.Random(2)
    past = [(c, DAY - dt.timedelta(draw.randint(0, 900))) for c in range(40) for _ in range(1 + c // 4)]
    quiet = chances(spark, past)
    busy = chances(spark, past + [(c, DAY + dt.timedelta(1 + c)) for c in range(0, 40, 2)] + [(99, DAY + dt.timedelta(1)), (1, DAY + dt.timedelta(91))])
    assert quiet.keys() == busy.keys() == set(range(40))
    assert all(quiet[c][0] == pytest.approx(busy[c][0]) for c in quiet)
    assert not any(back for _, back in quiet.values()) and {c for c in busy if busy[c][1]} == set(range(0, 40, 2))


def test_without_a_year_of_orders(spark):
    assert chances(spark, []) == {}
    assert chances(spark, [(1, DAY), (2, DAY + dt.timedelta(1))]) == {1: (0.5, False)}
    year_ago = DAY - dt.timedelta(400)
    assert chances(spark, [(1, year_ago), (2, year_ago)]) == {1: (0.0, False), 2: (0.0, False)}
