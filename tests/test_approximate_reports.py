"""Approximate reports stay within their error bounds of the exact counts and ranks."""

from __future__ import annotations

import os

import pytest

from orderlens.plans import report_jobs as jobs
from tests.sql_reference import duckdb_result


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_active_customers_are_within_five_percent(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    _, exact = duckdb_result(
        folder, "SELECT strftime(order_date, '%Y-%m'), count(*), count(DISTINCT customer_name_index) FROM order_book GROUP BY 1 ORDER BY 1"
    )
    got = [tuple(row) for row in jobs.approx_monthly_active_customers(spark, folder).collect()]
    assert [row[:2] for row in got] == [row[:2] for row in exact]
    assert all(abs(ours[2] - theirs[2]) <= 0.05 * theirs[2] for ours, theirs in zip(got, exact, strict=True))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_revenue_quantiles_are_within_one_percent_of_their_rank(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    _, orders = duckdb_result(folder, "SELECT channel, total_revenue FROM order_book")
    by_channel = {}
    for channel, revenue in orders:
        by_channel.setdefault(channel, []).append(revenue)
    got = jobs.approx_channel_revenue_quantiles(spark, folder).collect()
    assert {row.channel: row.total_orders for row in got} == {channel: len(values) for channel, values in by_channel.items()}
    for row in got:
        values = by_channel[row.channel]
        for share, value in ((0.5, row.revenue_p50), (0.9, row.revenue_p90)):
            below, upto = sum(v < value for v in values), sum(v <= value for v in values)
            assert below - 0.01 * len(values) <= share * len(values) <= upto + 0.01 * len(values)
