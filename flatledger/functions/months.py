"""Represent months as consecutive integers, so lookback windows need only integer arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_format, floor, lit, make_date, month, year


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since January of year 0."""
    return year(date_col) * 12 + month(date_col) - 1


def date_to_month_index(day: date) -> int:
    """Convert a Python date to its :func:`month_index`."""
    return day.year * 12 + day.month - 1


def month_index_to_date(index: int) -> date:
    """Convert a :func:`month_index` to the first day of that month, as a Python date."""
    return date(index // 12, index % 12 + 1, 1)


def month_start(index: Column) -> Column:
    """Convert a :func:`month_index` column to the first day of that month."""
    return make_date(
        floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), lit(1)
    )


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name, regardless of the system locale."""
    return date_format(date_col, "MMMM")
