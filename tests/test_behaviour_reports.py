"""Reports on returning customers, backlog, product pairs, mistyped numbers and revenue levels.

They equal their reference SQL over whole tables; small made-up orders cover limits and heavy buyers.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators import behaviour_sql as sql
from orderlens.operators import bought_together
from orderlens.operators.bought_together import products_bought_together
from orderlens.operators.customers import buying_episodes
from orderlens.operators.level_shifts import mean_ranks, revenue_level_shifts, stretch_starts
from orderlens.plans import ingest_jobs, report_jobs
from orderlens.plans.customer_days import add_customer_days, customers_between, customers_of_periods
from orderlens.sources.tables import read_orders
from tests.sql_reference import duckdb_result

CASES = [
    (report_jobs.buying_episodes, sql.BUYING_EPISODES_SQL),
    (report_jobs.time_to_next_order, sql.TIME_TO_NEXT_ORDER_SQL),
    (report_jobs.open_orders_by_day, sql.OPEN_ORDERS_BY_DAY_SQL),
    (report_jobs.products_bought_together, sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (ingest_jobs.mistyped_numbers, sql.MISTYPED_ORDER_NUMBERS_SQL),
]
DAY = dt.date(2020, 1, 1)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, data_root, folder_name, job, query):
    folder = os.path.join(data_root, folder_name)
    frame = job(spark, folder)
    plain = lambda row: tuple(round(x, 9) if isinstance(x, float) else x for x in row)
    names, expected = duckdb_result(folder, query)
    assert frame.columns == names and expected
    assert sorted(map(plain, frame.collect())) == sorted(map(plain, expected))


def test_episodes_at_the_limit(spark):
    rows = [(1, DAY + dt.timedelta(day), Decimal(day)) for day in (0, 0, 30, 61, 91, 92, 400)]
    got = buying_episodes(spark.createDataFrame(rows, "customer_id int, order_date date, total_revenue decimal(16,2)")).collect()
    found = sorted(((r.first_order_date - DAY).days, (r.last_order_date - DAY).days, r.total_orders, int(r.total_revenue)) for r in got)
    assert found == [(0, 30, 3, 30), (61, 92, 3, 244), (400, 400, 1, 400)]


@pytest.mark.parametrize("heavy", [0, 3, 6])
def test_pairs_with_heavy_buyers(spark, heavy):
    """Against all pairs of each customer; some customers buy nearly everything all the time."""
    draw = random.Random(heavy)
    liked = lambda c: draw.randint(1, 25) if draw.random() < 0.2 else c % 5 * 5 + draw.randint(1, 5)
    rows = [(c, liked(c), draw.randint(0, 200)) for c in range(60) for _ in range(12)]
    rows += [(100 + c, draw.randint(1, 25), draw.randint(0, 200)) for c in range(heavy) for _ in range(500)]
    orders = spark.createDataFrame([(c, p, DAY + dt.timedelta(d)) for c, p, d in rows], "customer_id int, product_id int, order_date date")
    of, shared = {}, {}
    for c, p, _ in rows:
        of.setdefault(p, set()).add(c)
    for (c, p, d), (c2, q, d2) in combinations(rows, 2):
        if c == c2 and p != q and abs(d - d2) <= 30:
            shared.setdefault((min(p, q), max(p, q)), set()).add(c)
    n = len({c for c, _, _ in rows})
    want = {pair: len(s) for pair, s in shared.items() if len(s) >= 5 and len(s) * n > len(of[pair[0]]) * len(of[pair[1]])}
    assert {(r.product_a, r.product_b): r.shared_customers for r in products_bought_together(orders).collect()} == want and want


def test_heavy_buyers_are_asked_about_few_pairs(spark, monkeypatch):
    """Of nine customers one buys all the time; eight share the products 1 and 2, and each has a pair of its own."""
    asked, shared_by = [], bought_together._shared_by
    monkeypatch.setattr(bought_together, "_shared_by", lambda pairs, *rest: asked.extend(pairs.collect()) or shared_by(pairs, *rest))
    rows = [(0, p, day) for p in range(1, 11) for day in range(0, 1000, 20)]
    for c in range(1, 9):
        rows += [(c, 1, 0), (c, 2, 0), (c, 1, 100 * c), *[(c, 2 + k, 100 * k) for k in range(1, 9)]]
    orders = spark.createDataFrame([(c, p, DAY + dt.timedelta(d)) for c, p, d in rows], "customer_id int, product_id int, order_date date")
    products_bought_together(orders).collect()
    assert [(r.product_a, r.product_b) for r in asked] == [(1, 2)]


def test_cheapest_division_against_all_divisions():
    draw = np.random.default_rng(5)
    for n in (3, 8, 11):
        for _ in range(20):
            values = draw.integers(0, 4, n) + 3 * (np.arange(n) > n // 2)
            ranks = mean_ranks(values)
            price = 0.4 * math.log(n)

            def cost(starts, ranks=ranks, price=price, n=n):
                parts = np.split(ranks, starts[1:])
                return sum(((p - p.mean()) ** 2).sum() for p in parts) + price * ranks.var() * (len(parts) - 1)

            inner = [(0, *cuts) for k in range(n) for cuts in combinations(range(1, n), k)]
            allowed = [s for s in inner if all(b - a >= 2 for a, b in zip(s, (*s[1:], n), strict=True))]
            assert cost(stretch_starts(ranks, 2, price)) == pytest.approx(min(map(cost, allowed)))


def test_planted_level_is_found_and_flat_days_stay_quiet(spark):
    draw = random.Random(1)
    rows = [("up", d, 100 + draw.randint(-20, 20) + 90 * (d >= 120)) for d in range(300)]
    rows += [("flat", d, 50) for d in range(300)] + [("noise", d, draw.randint(0, 900)) for d in range(300)] + [("gone", d, 70) for d in range(100)]
    frame = spark.createDataFrame([(w, DAY + dt.timedelta(d), Decimal(r)) for w, d, r in rows], "warehouse_code string, order_date date, total_revenue decimal(16,2)")
    got = {r.warehouse_code: r for r in revenue_level_shifts(frame).collect()}
    assert set(got) == {"up", "gone"} and (got["up"].shift_date - DAY).days == 120
    before = [r for w, d, r in rows if w == "up" and d < 120]
    assert float(got["up"].revenue_before) == round(sum(before) / 120 + 1e-9, 2)
    assert (got["gone"].shift_date, got["gone"].revenue_before, got["gone"].revenue_after) == (DAY + dt.timedelta(100), 70, 0)


def test_customer_summaries_count_any_period(spark, data_root, scratch):
    orders = read_orders(spark, f"{data_root}/sf0.1")
    new = F.col("order_date").between("2019-05-01", "2019-05-20") & (F.col("customer_name_index") % 2 == 0)
    add_customer_days(orders.where(~new), scratch, "first")
    before = {name: os.stat(os.path.join(scratch, "part=first", name)).st_mtime_ns for name in os.listdir(f"{scratch}/part=first")}
    for _ in range(2):
        days = add_customer_days(orders.where(new), scratch, "second")
    assert before == {name: os.stat(os.path.join(scratch, "part=first", name)).st_mtime_ns for name in os.listdir(f"{scratch}/part=first")}
    assert days.count() == orders.select("order_date").distinct().count()
    _, rows = duckdb_result(f"{data_root}/sf0.1", "SELECT DISTINCT strftime(order_date, '%Y-%m'), customer_name_index, order_date FROM order_book")
    months = {}
    for month, customer, _ in rows:
        months.setdefault(month, set()).add(customer)
    got = {(r.from_month, r.to_month): r.active_customers for r in customers_of_periods(days).collect()}
    assert len(got) == len(months) * (len(months) + 1) // 2
    for (first, last), about in got.items():
        exact = len(set().union(*(c for m, c in months.items() if first <= m <= last)))
        assert abs(about - exact) <= 0.05 * exact
    one = {c for _, c, day in rows if day == dt.date(2019, 5, 7)}
    assert abs(customers_between(days, "2019-05-07", "2019-05-07") - len(one)) <= 0.05 * len(one)
    assert customers_between(days, "2019-08-01", "2019-08-31") == 0
