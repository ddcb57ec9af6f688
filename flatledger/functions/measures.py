"""Bands and measures derived from typed sales columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    try_divide,
    try_multiply,
    try_sum,
    when,
)

# Lease bands as (minimum remaining years, label), followed by the fallback label.
LEASE_BANDS = ((75, "75+ years"), (60, "60-75 years"), (30, "30-60 years"))
SHORTEST_LEASE_BAND = "0-30 years"

# Price tiers as (exclusive upper bound, label), followed by the fallback label.
PRICE_TIERS = (
    (400_000, "Budget Range (< $400k)"),
    (600_000, "Medium Range ($400k-$600k)"),
    (800_000, "High Range ($600k-$800k)"),
)
TOP_PRICE_TIER = "Premium Range ($800k+)"


def lease_in_years() -> Column:
    """Return the remaining lease in fractional years, or null if the lease years are null."""
    years = col("remaining_lease_years").cast("double")
    return (years * 12 + col("remaining_lease_months")) / 12


def lease_band(years: Column) -> Column:
    """Return the lease band label; a null lease defaults to the shortest band."""
    bands = [when(years >= min_years, label) for min_years, label in LEASE_BANDS]
    return coalesce(*bands, lit(SHORTEST_LEASE_BAND))


def price_tier(price: Column) -> Column:
    """Return the price tier label; a null price defaults to the top tier."""
    tiers = [when(price < upper_bound, label) for upper_bound, label in PRICE_TIERS]
    return coalesce(*tiers, lit(TOP_PRICE_TIER))


def sale_bands() -> dict[str, Column]:
    """Return the lease band and price tier expressions for ``withColumns``."""
    return {
        "lease_value_category": lease_band(lease_in_years()),
        "price_tier": price_tier(col("resale_price")),
    }


def price_per_sqm(price: Column, area: Column) -> Column:
    """Return price / area as a double rounded to two decimals, or null if the area is zero."""
    return F.round(try_divide(price.cast("double"), area), 2)


def is_valid_area(area: Column) -> Column:
    """Check that the area is positive and finite. NaN fails, as Spark sorts it above infinity."""
    return (area > 0) & (area < float("inf"))


def log_unit_price() -> Column:
    """Return ln(price / area), computed in log space to stay finite even if the ratio is not."""
    return log("resale_price") - log("floor_area_sqm")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def safe_exp(exponent: Column) -> Column:
    """Compute ``exp`` with the exponent clamped to prevent overflow and underflow."""
    return exp(clamp(exponent, -700, 700))


def price_total_aggs() -> list[Column]:
    """Return the additive counts and sums needed to compute a mean price.

    ``exact_sum`` is a decimal that is null on overflow; the double ``price_sum`` is the fallback.
    """
    return [
        count("*").alias("sales"),
        count("resale_price").alias("priced_sales"),
        F.sum(col("resale_price").cast("double")).alias("price_sum"),
        try_sum("resale_price").alias("exact_sum"),
    ]


def price_rollup_aggs() -> list[Column]:
    """Return aggregates that roll up the partial totals from :func:`price_total_aggs`."""
    all_are_exact = expr("bool_and(exact_sum IS NOT NULL OR priced_sales = 0)")
    exact_sum = when(all_are_exact, try_sum("exact_sum")).alias("exact_sum")
    return [*sum_columns("sales", "priced_sales", "price_sum"), exact_sum]


def weighted_price_sum(weight: Column) -> Column:
    """Return an aggregate that sums each price times its ``weight``, as a double.

    Spark would round the full decimal product, so the integer and fractional parts are summed
    separately. Both sums are exact; on overflow, the result falls back to a sum of doubles.
    """
    price = col("resale_price")
    fraction = (price % 1).cast("decimal(9, 9)")
    dollars = when(price < 0, ceil(price)).otherwise(floor(price))
    weighted_dollars = try_multiply(dollars, weight)
    exact_sum = try_sum(weighted_dollars).cast("double") + try_sum(
        fraction * weight
    ).cast("double")
    no_overflow = count(weighted_dollars) == count(price)
    return coalesce(when(no_overflow, exact_sum), F.sum(weight * price.cast("double")))


def mean_price() -> Column:
    """Compute the mean price from :func:`price_total_aggs` totals; null if there are no prices."""
    return try_divide(
        coalesce(col("exact_sum").cast("double"), "price_sum"), "priced_sales"
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]


def null_as_zero(*columns: str) -> dict[str, Column]:
    """Return ``withColumns`` expressions that replace null counts with 0 after an outer join."""
    return {name: coalesce(name, lit(0)) for name in columns}
