"""Calendar fields derived from order dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label format of a sales month: four-digit year, dash, zero-padded month number.
SALES_MONTH_FORMAT = "yyyy-MM"


def sales_month(date_col: Column | str) -> Column:
    """'yyyy-MM' label of a date's calendar month; sorts chronologically as text."""
    return F.date_format(date_col, SALES_MONTH_FORMAT)


def month_start(date_col: Column | str) -> Column:
    """First day of a date's calendar month, as a DATE (``date_trunc`` would give a timestamp)."""
    return F.trunc(F.col(date_col) if isinstance(date_col, str) else date_col, "month")


def shipping_delay_days(order_date: Column | str = "order_date", ship_date: Column | str = "ship_date") -> Column:
    """Calendar days from order to shipment; negative when shipped before ordered."""
    return F.datediff(ship_date, order_date)


# Shipping-delay bands: (label, greatest delay in the band); the last band has no upper bound.
# The first band also takes every negative delay.
DELAY_BANDS = (("0-3 days", 3), ("4-7 days", 7), ("8-14 days", 14), ("15+ days", None))


def delay_band(delay: Column, bands=DELAY_BANDS) -> tuple[Column, Column]:
    """(label, position) of the band a delay falls in; positions follow the band order."""
    label = None
    position = None
    for index, (name, upper) in enumerate(bands):
        condition = F.lit(True) if upper is None else (delay <= upper)
        if label is None:
            label = F.when(condition, F.lit(name))
            position = F.when(condition, F.lit(index))
        else:
            label = label.when(condition, F.lit(name))
            position = position.when(condition, F.lit(index))
    return label, position
