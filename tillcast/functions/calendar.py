"""Calendar attributes used by the revenue hierarchy report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names by calendar quarter, 1 to 4.
SEASONS = ["Winter", "Spring", "Summer", "Fall"]


def season(ds: Column) -> Column:
    """Season by calendar quarter: 1 Winter, 2 Spring, 3 Summer, 4 Fall."""
    return F.element_at(F.array(*[F.lit(s) for s in SEASONS]), F.quarter(ds))


def month_name(ds: Column) -> Column:
    """English full month name."""
    return F.date_format(ds, "MMMM")


def weekday_name(ds: Column) -> Column:
    """English full weekday name."""
    return F.date_format(ds, "EEEE")


def iso_week(ds: Column) -> Column:
    """ISO week number, kept under the calendar year (1 January 2022 is week 52)."""
    return F.weekofyear(ds)
