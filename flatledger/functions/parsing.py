"""Parse dates and numbers from raw strings. Malformed values become null.

Spark's casts accept values that are invalid in the register (``NaN``, ``93d``, ``2021-03-15``),
so each cast is guarded by a regex. The most common format is checked first, using a fast path that
returns the same value. The results are the same with ANSI mode on or off.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_substr, substr, when

from flatledger.schemas import PRICE_TYPE

# Full-string matches; only surrounding ASCII whitespace is ignored.
MONTH_PATTERN = r"\A\s*+(?!0000)\d{4}-(?:0?[1-9]|1[0-2])\s*+\z"
INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

# Fast paths for the most common formats: plain digits, and a '-MM' suffix after the year.
DIGITS_ONLY_PATTERN = r"\A\d{1,15}\z"
MONTH_SUFFIXES = [f"-{month:02d}" for month in range(1, 13)]

# Numbers embedded in strings such as '09 TO 12' and '61 years 04 months'.
LOWER_STOREY_PATTERN = r"\A\d++"
UPPER_STOREY_PATTERN = r"(?<=TO )\d++"
LEASE_YEARS_PATTERN = r"(?<!\d)\d++(?= years)"
LEASE_MONTHS_PATTERN = r"(?<!\d)\d++(?= month)"


def read_month(text: Column) -> Column:
    """Parse ``2021-03`` or ``2021-3`` as the first day of that month."""
    is_standard_format = (text >= "1") & substr(text, lit(5)).isin(MONTH_SUFFIXES)
    return when(is_standard_format | text.rlike(MONTH_PATTERN), text.try_cast("date"))


def read_area(text: Column) -> Column:
    """Parse a floor area as a finite double."""
    value = text.try_cast("double")
    is_finite_number = text.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf"))
    return when(text.rlike(DIGITS_ONLY_PATTERN) | is_finite_number, value)


def read_year(text: Column) -> Column:
    """Parse a year as a 64-bit integer; decimals such as ``1990.0`` become null."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def read_price(text: Column) -> Column:
    """Parse a price as decimal(38,9), rounding half away from zero; null on overflow."""
    integer_price = text.try_cast("bigint").cast(PRICE_TYPE)
    # Short-circuit tiny values: rounding 1e-999999999 as a decimal would first expand all its zeros.
    rounds_to_zero = F.abs(text.try_cast("double")) < 1e-10
    rounded_price = when(rounds_to_zero, "0").otherwise(text).try_cast(PRICE_TYPE)
    return when(text.rlike(DIGITS_ONLY_PATTERN), integer_price).when(
        text.rlike(NUMBER_PATTERN), rounded_price
    )


def lower_storey(storey_range: Column) -> Column:
    """Extract the lower bound of a storey range: the number at the start of the string."""
    return _extract_first_number(storey_range, LOWER_STOREY_PATTERN)


def upper_storey(storey_range: Column) -> Column:
    """Extract the upper bound of a storey range: the first number after ``TO ``."""
    return _extract_first_number(storey_range, UPPER_STOREY_PATTERN)


def lease_years(remaining_lease: Column) -> Column:
    """The number before `` years``; ``1 year 3 months`` has none."""
    return _extract_first_number(remaining_lease, LEASE_YEARS_PATTERN)


def lease_months(remaining_lease: Column) -> Column:
    """Extract the number before `` month``, defaulting to 0."""
    return coalesce(
        _extract_first_number(remaining_lease, LEASE_MONTHS_PATTERN), lit(0)
    )


def _extract_first_number(text: Column, pattern: str) -> Column:
    return regexp_substr(text, lit(pattern)).try_cast("bigint")


def parse_numeric_columns() -> dict[str, Column]:
    """Return ``withColumns`` expressions that parse the three numeric columns of a raw row."""
    return {
        "floor_area_sqm": read_area(col("floor_area_sqm")),
        "lease_commence_date": read_year(col("lease_commence_date")),
        "resale_price": read_price(col("resale_price")),
    }


def parse_text_columns() -> dict[str, Column]:
    """Return ``withColumns`` expressions for the sale date, storey bounds and remaining lease."""
    storey_range = col("storey_range")
    remaining_lease = col("remaining_lease")
    return {
        "date": read_month(col("month")),
        "storey_range_min": lower_storey(storey_range),
        "storey_range_max": upper_storey(storey_range),
        "remaining_lease_years": lease_years(remaining_lease),
        "remaining_lease_months": lease_months(remaining_lease),
    }
