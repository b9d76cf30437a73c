"""Eight hand-made orders with expected report values worked out by hand.

The orders cover a half cent of cost, zero revenue, every delay-band edge, a negative delay,
a loss, a leap day, an empty month and a 1999 order. All values are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from orderlens.operators import checks, reports
from orderlens.operators.enrich import sales_view
from orderlens.schema import ORDER_SCHEMA

# order, ordered, shipped, customer, channel, currency, warehouse, region, product, qty, price, cost, revenue
GOLDEN = [
    ("A01", "1999-12-31", "2000-01-03", 1, "Retail", "USD", "W1", 1, 1, 3, "3.00", "1.005", "9.00"),
    ("A02", "2000-01-01", "2000-01-05", 1, "Retail", "USD", "W1", 1, 2, 10, "10.00", "6.000", "100.00"),
    ("A03", "2000-01-15", "2000-01-22", 2, "Online", "EUR", "W2", 2, 2, 20, "50.00", "49.000", "1000.00"),
    ("A04", "2000-02-29", "2000-03-08", 3, "Online", "USD", "W2", 2, 1, 2, "100.00", "25.500", "200.00"),
    ("A05", "2000-04-01", "2000-04-15", 4, "Partner", "USD", "W3", 3, 3, 1, "0.00", "5.000", "0.00"),
    ("A06", "2000-05-01", "2000-05-16", 5, "Retail", "GBP", "W1", 1, 4, 4, "25.00", "30.000", "100.00"),
    ("A07", "2000-05-20", "2000-05-18", 3, "Online", "USD", "W2", 2, 1, 5, "20.00", "8.000", "100.00"),
    ("A08", "2000-05-31", "2000-05-31", 6, "Retail", "USD", "W3", 1, 2, 1, "60.00", "10.000", "50.00"),
]


def _orders(spark, rows):
    typed = [
        (
            r[0], dt.date.fromisoformat(r[1]), dt.date.fromisoformat(r[2]), r[3], r[4], r[5], r[6], r[7], r[8], r[9],
            D(r[10]), D(r[11]), D(r[12]), None,
        )
        for r in rows
    ]
    return spark.createDataFrame(typed, ORDER_SCHEMA)


@pytest.fixture(scope="module")
def view(spark):
    return sales_view(_orders(spark, GOLDEN))


def rows(frame):
    return [tuple(r) for r in frame.collect()]


def test_derived_fields(view):
    got = {r.order_number: r for r in view.collect()}
    assert got["A01"].total_cost == D("3.02") and got["A01"].profit == D("5.99")
    assert got["A01"].profit_using_pdf_formula == D("8.00") and got["A01"].profit_margin == D("0.6650")
    assert got["A05"].profit_margin is None and got["A05"].profit == D("-5.00")
    assert got["A07"].shipping_delay_days == -2
    assert got["A04"].month_start == dt.date(2000, 2, 1) and got["A04"].order_quarter == 1
    assert got["A01"].order_year == 1999


def test_headline_totals(view):
    assert rows(reports.total_revenue(view)) == [(D("1559.00"),)]
    assert rows(reports.total_orders(view)) == [(8,)]
    assert rows(reports.average_order_value(view)) == [(D("194.88"),)]
    assert rows(reports.total_profit(view)) == [(D("289.99"),)]
    assert rows(reports.overall_margin(view)) == [(D("18.60"),)]


def test_customer_reports(view):
    assert [(r[0], r[2]) for r in rows(reports.top_customers_by_revenue(view))] == [
        (2, D("1000.00")), (3, D("300.00")), (1, D("109.00")), (5, D("100.00")), (6, D("50.00")), (4, D("0.00")),
    ]
    assert rows(reports.high_revenue_low_margin(view)) == []
    assert [(r[0], r[2]) for r in rows(reports.lapsed_customers(view))] == [(1, 151), (2, 137), (4, 60), (5, 30), (3, 11), (6, 0)]


def test_high_revenue_low_margin_without_zero_revenue(spark):
    view = sales_view(_orders(spark, [r for r in GOLDEN if r[0] != "A05"]))
    assert rows(reports.high_revenue_low_margin(view)) == [(2, 1, D("1000.00"), D("20.00"), D("2.00"))]


def test_margin_and_share_reports(view):
    assert [(r[0], r[4]) for r in rows(reports.highest_margin_products(view))] == [(1, D("69.58")), (2, D("8.70")), (4, D("-20.00"))]
    assert [(r[0], r[4]) for r in rows(reports.lowest_margin_products(view))] == [(4, D("-20.00")), (2, D("8.70")), (1, D("69.58"))]
    assert [(r[0], r[3]) for r in rows(reports.channel_margin(view))] == [("Retail", D("25.48")), ("Online", D("17.62")), ("Partner", None)]
    assert [(r[0], r[2]) for r in rows(reports.channel_revenue_share(view))] == [("Online", D("83.39")), ("Retail", D("16.61")), ("Partner", D("0.00"))]
    assert rows(reports.warehouse_orders(view)) == [("W1", 3), ("W2", 3), ("W3", 2)]
    assert [(r[0], r[2]) for r in rows(reports.warehouse_shipping_time(view))] == [("W1", D("7.33")), ("W3", D("7.00")), ("W2", D("4.33"))]
    assert [(r[0], r[2]) for r in rows(reports.top_regions_by_order_value(view))] == [(2, D("433.33")), (1, D("64.75")), (3, D("0.00"))]


def test_shipping_reports(view):
    assert rows(reports.shipping_delay_summary(view)) == [(D("6.13"), -2, 15)]
    assert rows(reports.order_value_by_delay(view)) == [
        ("0-3 days", 3, D("53.00"), D("159.00")),
        ("4-7 days", 2, D("550.00"), D("1100.00")),
        ("8-14 days", 2, D("100.00"), D("200.00")),
        ("15+ days", 1, D("100.00"), D("100.00")),
    ]


def test_monthly_reports(view):
    assert [(r[0], r[2]) for r in rows(reports.monthly_revenue(view))] == [
        ("1999-12", D("9.00")), ("2000-01", D("1100.00")), ("2000-02", D("200.00")), ("2000-04", D("0.00")), ("2000-05", D("250.00")),
    ]
    assert rows(reports.best_month(view)) == [("2000-01", 2, D("1100.00"))]
    assert [r[3] for r in rows(reports.month_over_month(view))] == [None, D("12122.22"), D("-81.82"), D("-100.00"), None]
    assert [r[2] for r in rows(reports.cumulative_revenue(view))] == [D("9.00"), D("1109.00"), D("1309.00"), D("1309.00"), D("1559.00")]


def test_checks(spark, view):
    orders = _orders(spark, GOLDEN)
    assert rows(checks.row_count(orders)) == [(8,)]
    assert rows(checks.order_date_range(orders)) == [(dt.date(1999, 12, 31), dt.date(2000, 5, 31))]
    assert [r.order_number for r in checks.preview(view).collect()] == ["A01", "A02", "A03", "A04", "A05"]


def test_empty_table(spark):
    view = sales_view(spark.createDataFrame([], ORDER_SCHEMA))
    assert rows(reports.total_orders(view)) == [(0,)]
    assert rows(reports.total_revenue(view)) == [(None,)]
    assert rows(reports.shipping_delay_summary(view)) == [(None, None, None)]
    assert rows(reports.top_customers_by_revenue(view)) == []
    assert rows(reports.best_month(view)) == []
    assert rows(reports.high_revenue_low_margin(view)) == []


def test_ties_resolve_to_smaller_keys(spark):
    tied = [
        (f"T{i:02d}", "2001-03-01", "2001-03-02", i, "Retail", "USD", "W1", i, i, 1, "10.00", "5.000", "10.00")
        for i in range(1, 13)
    ]
    view = sales_view(_orders(spark, tied))
    expected = list(range(1, 11))
    assert [r[0] for r in rows(reports.top_customers_by_revenue(view))] == expected
    assert [r[0] for r in rows(reports.top_products_by_revenue(view))] == expected
    assert [r[0] for r in rows(reports.top_regions_by_revenue(view))] == expected
    assert [r[0] for r in rows(reports.high_revenue_low_margin(view))] == [1, 2, 3]
