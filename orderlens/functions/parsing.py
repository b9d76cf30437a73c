"""Typing of extract fields: dates, unsigned integers and fixed-point amounts.

All parsers are built-in Spark expressions, so they run inside whole-stage code generation. Each
returns NULL for text that does not follow the delivery format instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.text import present_text

# English month abbreviations in calendar order; a month's number is its position in this list.
MONTH_ABBREVIATIONS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# Two-digit years below this value belong to the 2000s, the others to the 1900s.
CENTURY_PIVOT = 70

# Day (one or two digits), dash, three-letter month, dash, two-digit year, e.g. 5-Jan-21.
EXTRACT_DATE_PATTERN = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})\z"

UNSIGNED_INT_PATTERN = r"^[0-9]+\z"

# Optional minus sign, digits, and an optional point followed by digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def date_from_text(text: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """Parse present (stripped, non-missing) ``d-Mon-yy`` text into a DATE, or NULL.

    The parts are cut by position: a split on the dash would be repeated for each use of a part.
    """
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.upper(F.substring(text, -6, 3)))
    yy = F.substring(text, -2, 2).cast("int")
    year = F.when(yy < pivot, yy + 2000).otherwise(yy + 1900)
    # An unknown month is 0, which no date has.
    iso = F.concat_ws("-", year.cast("string"), month.cast("string"), F.substring_index(text, "-", 1))
    return F.when(text.rlike(EXTRACT_DATE_PATTERN), iso.try_cast("date"))


def unsigned_int_from_text(text: Column) -> Column:
    """Present text of ASCII digits only (leading zeros allowed), at most 2147483647, else NULL."""
    return F.when(text.rlike(UNSIGNED_INT_PATTERN), text.try_cast("int"))


def amount_from_text(text: Column, precision: int, scale: int) -> Column:
    """Present text as a fixed-point amount rounded once, half away from zero, or NULL if it does not fit."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(DecimalType(precision, scale)))


def parse_extract_date(col: Column | str, pivot: int = CENTURY_PIVOT) -> Column:
    """Parse a delivered ``d-Mon-yy`` field into a DATE; impossible days and other forms give NULL."""
    return date_from_text(present_text(col), pivot)


def parse_unsigned_int(col: Column | str) -> Column:
    """Type a delivered digits-only field as int; anything else gives NULL."""
    return unsigned_int_from_text(present_text(col))


def parse_amount(col: Column | str, precision: int, scale: int) -> Column:
    """Type a delivered amount field as ``decimal(precision, scale)``; invalid text gives NULL."""
    return amount_from_text(present_text(col), precision, scale)
