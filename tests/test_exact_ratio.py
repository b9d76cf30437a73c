"""Exact ratios equal Python's decimal division rounded once, half away from zero."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions.money import exact_ratio

cents = st.integers(min_value=-(10**15), max_value=10**15).map(lambda v: Decimal(v).scaleb(-2))


def expected(n: Decimal, d: Decimal, scale: int):
    if d == 0:
        return None
    return (n / d).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP) if abs(n / d) < 10**20 else None


def test_known_halves(spark):
    rows = [("1.235", "1"), ("-1.235", "1"), ("1.235", "-1"), ("1.2349996", "1"), ("9", "0"), ("0", "7"), ("10", "3")]
    frame = spark.createDataFrame(rows, "n string, d string").select(
        exact_ratio(F.col("n").cast("decimal(20,7)"), F.col("d").cast("decimal(20,0)")).alias("r")
    )
    assert [r.r for r in frame.collect()] == [
        Decimal("1.24"), Decimal("-1.24"), Decimal("-1.24"), Decimal("1.23"), None, Decimal("0.00"), Decimal("3.33"),
    ]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=40), st.sampled_from([2, 4, 6]))
def test_matches_decimal_division(spark, pairs, scale):
    frame = spark.createDataFrame([(n, d) for n, d in pairs], "n decimal(26,2), d decimal(26,2)")
    got = [r.r for r in frame.select(exact_ratio(F.col("n"), F.col("d"), scale).alias("r")).collect()]
    want = [expected(n, d, scale) for n, d in pairs]
    for g, w in zip(got, want):
        if w is not None and abs(w) >= 10**15:
            continue
        assert g == w
