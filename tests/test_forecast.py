"""Demand forecasts beat last year's units and never see the months they forecast. Made-up orders but for the stored ones."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators.forecast import expected_totals, forecast_units, monthly_units, units_by_month
from orderlens.plans import report_jobs

ORDERS = "product_id int, order_date date, order_quantity int"


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_forecast_is_no_worse_than_last_years_units(spark, data_root, folder_name):
    rows = report_jobs.demand_forecast(spark, os.path.join(data_root, folder_name)).collect()
    assert len(rows) == 6 * len({r.product_id for r in rows})
    assert min(r.forecast_units for r in rows) >= 0
    assert sum(abs(r.forecast_units - r.actual_units) for r in rows) <= sum(abs(r.naive_units - r.actual_units) for r in rows)


def test_forecast_months_do_not_influence_the_forecast(spark):
    past = [(p, dt.date(2019, m, 3), 10 * p + m) for p in (1, 2) for m in range(1, 13)]
    first = 2020 * 12

    def forecasts(later):
        units = monthly_units(spark.createDataFrame(past + later, ORDERS))
        return {(r.product_id, r.sales_month): r for r in forecast_units(units, units_by_month(units), first, 2).collect()}

    # Product 3 has no orders before the forecast months.
    quiet, busy = forecasts([(1, dt.date(2020, 1, 1), 1)]), forecasts([(1, dt.date(2020, 1, 9), 900), (3, dt.date(2020, 2, 1), 5)])
    assert quiet.keys() == busy.keys() == {(p, m) for p in (1, 2) for m in ("2020-01", "2020-02")}
    assert all(quiet[k].forecast_units == busy[k].forecast_units for k in quiet)
    assert (busy[1, "2020-01"].actual_units, busy[1, "2020-01"].naive_units, busy[2, "2020-02"].actual_units) == (900, 11, 0)


def test_expected_totals():
    steady = {m: 12 for m in range(100, 124)}
    assert expected_totals(steady, 124, 2) == [12.0, 12.0]
    assert expected_totals({m: 12 if m < 112 else 24 for m in range(100, 124)}, 124, 1) == [48.0]
    assert expected_totals({100: 6}, 102, 2) == [3.0, 3.0]
    assert expected_totals({}, 5, 2) == [0.0, 0.0]


def test_no_orders_give_no_forecast(spark):
    units = monthly_units(spark.createDataFrame([], ORDERS))
    assert forecast_units(units, units_by_month(units), 24_000).select(F.count("*")).first()[0] == 0
