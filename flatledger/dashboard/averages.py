"""Dashboard chart queries. Each needs one scan and a shuffle of partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    get,
    grouping_id,
    lit,
    when,
)

from flatledger import settings
from flatledger.dashboard.selection import NO_FILTERS, Selection
from flatledger.functions.measures import (
    mean_price,
    price_rollup_aggs,
    price_total_aggs,
    sale_bands,
)
from flatledger.sources.inputs import read_town_lookup
from flatledger.warehouse.dimensions import town_dimension

DEFAULT_DRILLDOWN_FILTERS = Selection(
    years=(2023, 2024), flat_types=("4 ROOM",), regions=("lakeside",)
)


def aggregate_by_location(
    sales: DataFrame, towns: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate price totals by town and ``keys``, then left join the town dimension.

    Totals appear once per matching dimension row. ``town`` and ``region`` come from the dimension,
    so both are null for an unmatched town. Pre-aggregating limits the join to a few rows per town,
    regardless of skew.
    """
    totals = sales.groupBy(col("town").alias("town_as_sold"), *keys).agg(
        *price_total_aggs()
    )
    return totals.join(towns, col("town_as_sold") == col("town"), "left").drop(
        "town_as_sold"
    )


def aggregate_filtered_sales(
    spark: SparkSession, data_dir: str, keys: Sequence[str], selection: Selection
) -> DataFrame:
    """Aggregate the filtered sales into price totals that can be rolled up by ``keys``.

    Each key can be ``region``, ``town``, a band, or any sales column.
    """
    sales = selection.sales(spark, data_dir).withColumns(sale_bands())
    sale_keys = [key for key in keys if key not in ("region", "town")]
    if len(sale_keys) == len(keys) and not selection.regions:
        return sales.groupBy(*keys).agg(*price_total_aggs())
    towns = town_dimension(read_town_lookup(spark, data_dir))
    return selection.in_regions(aggregate_by_location(sales, towns, sale_keys))


def compute_averages_from_totals(totals: GroupedData, *labels: Column) -> DataFrame:
    """Compute ``sales``, ``priced_sales`` and ``avg_price`` from grouped totals.

    Uses sums and counts to avoid averaging averages.
    """
    merged = totals.agg(*labels, *price_rollup_aggs())
    return merged.withColumn("avg_price", mean_price()).drop("price_sum", "exact_sum")


def compute_average_prices(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    selection: Selection = NO_FILTERS,
) -> DataFrame:
    """Compute the count and average price of the filtered sales, grouped by ``keys``."""
    return compute_averages_from_totals(
        aggregate_filtered_sales(spark, data_dir, keys, selection).groupBy(*keys)
    )


def price_by_flat_type(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute the average price by flat type for the main chart."""
    return compute_average_prices(spark, data_dir, ["flat_type"], selection)


def price_by_flat_type_lease_band(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute the average price by flat type and lease band for the main chart's tooltip."""
    return compute_average_prices(
        spark, data_dir, ["flat_type", "lease_value_category"], selection
    )


def price_by_remaining_lease_year(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute the tooltip's average price by flat type and whole years of remaining lease."""
    return compute_average_prices(
        spark, data_dir, ["flat_type", "remaining_lease_years"], selection
    )


def price_by_remaining_lease_text(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute the tooltip's average price by flat type and raw remaining lease (finest grain)."""
    return compute_average_prices(
        spark, data_dir, ["flat_type", "remaining_lease"], selection
    )


def price_by_flat_type_year_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot average price by flat type into one column per calendar year, plus an overall one."""
    years = range(settings.CALENDAR_START.year, settings.run_day(spark).year + 1)
    year_by_column = {f"avg_{year}": year for year in years} | {"avg_all": None}
    totals = aggregate_filtered_sales(
        spark, data_dir, ["flat_type", "year"], NO_FILTERS
    )
    with_all_years = totals.withColumn("year", explode(array("year", lit(None))))
    pivot_aggs = (
        F.max(when(col("year").eqNullSafe(year), col("avg_price"))).alias(name)
        for name, year in year_by_column.items()
    )
    averages = compute_averages_from_totals(with_all_years.groupBy("flat_type", "year"))
    return averages.groupBy("flat_type").agg(*pivot_aggs)


def price_by_region(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute the average price by region for the top level of the location chart."""
    return compute_average_prices(spark, data_dir, ["region"], selection)


def price_by_region_town(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute the average price by region and town for the fully expanded location chart."""
    return compute_average_prices(spark, data_dir, ["region", "town"], selection)


def price_by_town_for_selection(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_DRILLDOWN_FILTERS
) -> DataFrame:
    """Compute the average price by town for the selected years, flat types and regions."""
    return compute_average_prices(spark, data_dir, ["town"], selection)


def price_by_flat_type_region_town(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute the average price by flat type, region and town."""
    return compute_average_prices(
        spark, data_dir, ["flat_type", "region", "town"], selection
    )


def price_drilldown(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Roll up average prices to every level of the location chart.

    ``level`` distinguishes subtotal rows from rows with an unknown location.
    """
    level = get(lit(["town", "region", "all"]), bit_count(grouping_id()))
    totals = aggregate_filtered_sales(spark, data_dir, ["region", "town"], selection)
    return compute_averages_from_totals(
        totals.rollup("region", "town"), level.alias("level")
    ).select("level", "region", "town", "sales", "priced_sales", "avg_price")
