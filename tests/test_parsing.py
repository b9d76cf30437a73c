"""Field typing rules on hand-picked delivered texts (all made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orderlens.functions.parsing import parse_amount, parse_extract_date, parse_unsigned_int
from orderlens.functions.text import present_text, strip_blanks


def one(spark, text, expression):
    return spark.createDataFrame([(text,)], "t string").select(expression(F.col("t")).alias("v")).first().v


@pytest.mark.parametrize(
    "text,expected",
    [
        ("5-Jan-21", dt.date(2021, 1, 5)),
        ("01-JAN-69", dt.date(2069, 1, 1)),
        ("5-mar-70", dt.date(1970, 3, 5)),
        ("29-Feb-96", dt.date(1996, 2, 29)),
        (" \t12-Dec-20\r", dt.date(2020, 12, 12)),
        ("31-Feb-21", None),
        ("0-Mar-21", None),
        ("1-Jan-2017", None),
        ("1-Jna-17", None),
        ("123-Jan-17", None),
        ("", None),
        ("\\N", None),
        ("null", None),
        (None, None),
    ],
)
def test_dates(spark, text, expected):
    assert one(spark, text, parse_extract_date) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("12", 12), ("0007", 7), (" 3\t", 3), ("2147483647", 2147483647), ("2147483648", None), ("12.7", None),
     ("-4", None), ("+4", None), ("12abc", None), ("", None), ("NULL", None), ("１２", None)],
)
def test_unsigned_integers(spark, text, expected):
    assert one(spark, text, parse_unsigned_int) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("1.005", D("1.01")), ("-1.005", D("-1.01")), ("1.0049999", D("1.00")), ("12", D("12.00")), ("-10.00", D("-10.00")),
     ("1,234.50", None), ("1e5", None), ("+1", None), (".5", None), ("5.", None), ("$5", None),
     ("1234567890123.45", None), ("\\N", None)],
)
def test_amounts(spark, text, expected):
    assert one(spark, text, lambda c: parse_amount(c, 14, 2)) == expected


def test_text_cleanup(spark):
    assert one(spark, " \tRetail, EU\r\n", strip_blanks) == "Retail, EU"
    assert one(spark, "   ", strip_blanks) == ""
    assert one(spark, "   ", present_text) is None
    assert one(spark, " In‑Store ", strip_blanks) == "In‑Store"
    assert one(spark, None, strip_blanks) is None
