"""The one-pass report suite writes the same forty reports as the reports run one by one."""

from __future__ import annotations

import os

from orderlens.operators.enrich import sales_view
from orderlens.plans.suite import SUITE_REPORTS, run_analysis_suite
from orderlens.sources.tables import read_orders


def test_suite_equals_individual_reports(spark, data_root, scratch):
    orders = read_orders(spark, os.path.join(data_root, "odd"))
    index = run_analysis_suite(orders, scratch).collect()
    assert [row.report for row in index] == [name for name, _ in SUITE_REPORTS]
    view = sales_view(orders)
    for row, (name, report) in zip(index, SUITE_REPORTS):
        expected = [tuple(r) for r in report(view).collect()]
        written = [tuple(r) for r in spark.read.parquet(row.path).collect()]
        assert row.rows == len(expected), name
        assert sorted(written, key=str) == sorted(expected, key=str), name
