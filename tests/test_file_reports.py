"""Per-file rejection counts and late-line counts on small made-up extract lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.operators import validate
from orderlens.operators.batches import late_lines_by_file, rejection_summary
from orderlens.schema import BATCH_SCHEMA, EXTRACT_LINE_SCHEMA


def _line(batch, number, order, ordered, quantity="2", channel="Online", revenue="10.00", corrupt=None):
    return (batch, number, order, ordered, ordered, "7", channel, "USD", "WH-1", "3", "5", quantity, "4.00",
            "1.500", revenue, corrupt)


def _frames(spark):
    # Made-up lines: in time, late, dated after the extract (year 69 reads as 2069), a late line that is
    # invalid, a line breaking two rules, a short line, a file that delivered no lines, and lines one
    # day before (late) and exactly on (not late) the two-month boundary.
    lines = [
        _line(1, 2, "SO-1", "20-Jun-21", revenue="100.00"),
        _line(1, 3, "SO-2", "3-Jan-21", revenue="40.50"),
        _line(1, 4, "SO-3", "5-Jan-69"),
        _line(1, 5, "SO-4", "1-Jan-20", quantity="12abc"),
        _line(1, 6, "SO-5", "2-Jun-21", quantity="-4", channel=" NULL "),
        _line(1, 7, None, None, quantity=None, channel=None, revenue=None, corrupt="SO-6,1-Jun-21"),
        _line(2, 2, "SO-7", "29-Apr-21", revenue="-5.25"),
        _line(2, 3, "SO-8", "30-Apr-21"),
    ]
    batches = [
        (1, "a.csv", dt.date(2021, 6, 30), dt.datetime(2021, 7, 1), 5),
        (2, "b.csv", dt.date(2021, 6, 30), dt.datetime(2021, 7, 2), 2),
        (3, "c.csv", dt.date(2021, 6, 30), dt.datetime(2021, 7, 3), 0),
    ]
    typed = validate.typed_lines(spark.createDataFrame(lines, EXTRACT_LINE_SCHEMA))
    return typed, spark.createDataFrame(batches, BATCH_SCHEMA)


def test_late_lines_count_valid_lines_only(spark):
    typed, batches = _frames(spark)
    rows = [tuple(r) for r in late_lines_by_file(typed, batches).collect()]
    june = dt.date(2021, 6, 30)
    assert rows == [
        (1, "a.csv", june, 3, 1, Decimal("40.50"), dt.date(2021, 1, 3), 1),
        (2, "b.csv", june, 2, 1, Decimal("-5.25"), dt.date(2021, 4, 29), 0),
        (3, "c.csv", june, 0, 0, Decimal("0.00"), None, 0),
    ]


def test_rejections_count_each_broken_rule(spark):
    typed, batches = _frames(spark)
    rows = [tuple(r) for r in rejection_summary(typed, batches).collect()]
    by_rule = {(r[0], r[2]): r[3] for r in rows}
    assert by_rule[(1, "order_quantity is not an unsigned integer within int")] == 2
    assert by_rule[(1, "channel is missing")] == 2
    assert by_rule[(1, "line does not have 13 fields")] == 1
    assert all(r[0] == 1 and r[1] == "a.csv" for r in rows)
    assert sum(1 for r in rows if r[2] == "order_number is missing") == 1
