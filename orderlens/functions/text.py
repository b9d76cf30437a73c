"""Text cleanup for delivered extract fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every delivered field: space, tab, carriage return, line feed.
FIELD_BLANKS = " \t\r\n"

# Field texts that mean "no value" once stripped, compared without regard to case.
MISSING_MARKERS = ("", "\\N", "NULL")


def strip_blanks(col: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF; inner text, case and Unicode stay."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(FIELD_BLANKS))


def present_text(col: Column | str) -> Column:
    """The stripped field, or NULL when it is absent, blank, ``\\N`` or ``NULL`` in any case."""
    return unless_missing(strip_blanks(col))


def unless_missing(stripped: Column) -> Column:
    """A stripped field, or NULL when it is blank, ``\\N`` or ``NULL`` in any case."""
    return F.when(~F.upper(stripped).isin(*MISSING_MARKERS), stripped)
