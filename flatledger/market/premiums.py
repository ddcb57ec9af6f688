"""Price premiums by remaining lease, storey and estate maturity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    isnull,
    regr_slope,
    try_divide,
    when,
    zeroifnull,
)

from flatledger.functions.measures import lease_in_years, log_unit_price, sale_bands
from flatledger.sales import filter_not_null, read_sales, read_unit_priced_sales
from flatledger.sources.inputs import read_storey_lookup, read_town_lookup
from flatledger.warehouse.dimensions import storey_dimension, town_dimension

MIN_SALES_FOR_SLOPE = 10


def price_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price tier's sale count and share per year and lease band.

    Sales with a null price fall into the top tier, so their count is also reported separately.
    """
    band_total = F.sum("sales").over(Window.partitionBy("year", "lease_value_category"))
    return (
        read_sales(spark, data_dir)
        .withColumns(sale_bands())
        .groupBy("year", "lease_value_category", "price_tier")
        .agg(
            count("*").alias("sales"),
            count_if(isnull("resale_price")).alias("unpriced_sales"),
        )
        .withColumn("share", col("sales") / band_total)
    )


def price_by_storey_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price and price per square metre by flat type and storey category."""
    storey_dim = storey_dimension(read_storey_lookup(spark, data_dir))
    return (
        read_unit_priced_sales(spark, data_dir)
        .groupBy("flat_type", "storey_range_min")
        .agg(
            *_unit_price_aggregates(),
            F.sum(col("resale_price").cast("double")).alias("price_sum")
        )
        .join(storey_dim, "storey_range_min", "left")
        .groupBy("flat_type", "storey_category")
        .agg(
            F.sum("sales").alias("sales"),
            (F.sum("price_sum") / F.sum("sales")).alias("avg_price"),
            (F.sum("unit_price_sum") / F.sum("sales")).alias("avg_unit_price"),
        )
    )


def mature_estate_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price per square metre in mature and non-mature estates by year and flat type.

    Excludes sales in towns that are missing from the lookup or have a null ``is_mature_estate``.
    """
    town_dim = filter_not_null(
        town_dimension(read_town_lookup(spark, data_dir)), "is_mature_estate"
    )

    def sum_by_maturity(column: str, is_mature: bool) -> Column:
        return F.sum(when(col("is_mature_estate") == is_mature, col(column)))

    return (
        read_unit_priced_sales(spark, data_dir)
        .groupBy("year", "flat_type", "town")
        .agg(*_unit_price_aggregates())
        .join(town_dim, "town")
        .groupBy("year", "flat_type")
        .agg(
            zeroifnull(sum_by_maturity("sales", True)).alias("mature_sales"),
            zeroifnull(sum_by_maturity("sales", False)).alias("other_sales"),
            (
                sum_by_maturity("unit_price_sum", True) / sum_by_maturity("sales", True)
            ).alias("mature_unit_price"),
            (
                sum_by_maturity("unit_price_sum", False)
                / sum_by_maturity("sales", False)
            ).alias("other_unit_price"),
        )
        .withColumn(
            "premium_factor", try_divide("mature_unit_price", "other_unit_price")
        )
    )


def lease_value_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the multiplier on price per square metre for each additional year of lease.

    Fits a log-linear least-squares regression for each town and flat type with enough sales.
    """
    sales = read_unit_priced_sales(spark, data_dir).withColumn(
        "lease", lease_in_years()
    )
    can_fit_slope = (count("*") >= MIN_SALES_FOR_SLOPE) & (
        F.min("lease") < F.max("lease")
    )
    factor_per_year = when(can_fit_slope, exp(regr_slope(log_unit_price(), "lease")))
    return (
        filter_not_null(sales, "remaining_lease_years")
        .groupBy("town", "flat_type")
        .agg(
            count("*").alias("sales"),
            avg("lease").alias("avg_lease"),
            factor_per_year.alias("factor_per_year"),
        )
    )


def _unit_price_aggregates() -> list[Column]:
    return [count("*").alias("sales"), F.sum("unit_price").alias("unit_price_sum")]
