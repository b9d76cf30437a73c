"""Exact decimal ratios.

Spark's decimal division keeps a limited number of fraction digits and rounds there, so rounding
its quotient again to cents can round twice (1.2349996 -> 1.235000 -> 1.24). ``exact_ratio``
instead computes ``floor((2 * 10^s * |n| + |d|) / (2 * |d|))`` with an exact remainder, which is
the quotient rounded once, half away from zero, to ``s`` places. Everything stays a JVM decimal
expression inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Exact type for counts and integer sums before they enter a ratio.
WHOLE_NUMBER = DecimalType(20, 0)


def exact_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    NULL when either side is NULL or the denominator is zero; signs follow ordinary division, so
    a negative denominator flips the sign. Both sides must be decimals (cast counts with
    ``WHOLE_NUMBER``). The result is ``decimal(38, scale)``.
    """
    abs_n = F.abs(numerator)
    abs_d = F.abs(denominator)
    top = F.lit(2 * 10**scale) * abs_n + abs_d
    bottom = F.lit(2) * abs_d
    whole = ((top - F.pmod(top, bottom)) / bottom).cast(DecimalType(38, 0))
    magnitude = whole * F.lit(Decimal(1).scaleb(-scale))
    negative = (F.signum(numerator) * F.signum(denominator)) < 0
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(denominator != 0, signed.cast(DecimalType(38, scale)))


def mean_of_whole(total: Column, count: Column, scale: int = 2) -> Column:
    """Exact mean of integer values from their integer sum and their count."""
    return exact_ratio(total.cast(WHOLE_NUMBER), count.cast(WHOLE_NUMBER), scale)
