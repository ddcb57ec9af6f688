"""Dashboard export tables: a precomputed cube and a row-level sales extract."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, grouping, when

from flatledger.dashboard.averages import (
    compute_averages_from_totals,
    aggregate_filtered_sales,
)
from flatledger.dashboard.selection import NO_FILTERS, Selection
from flatledger.functions.months import month_name
from flatledger.operators.joins import join_lookup
from flatledger.sources.inputs import read_town_lookup
from flatledger.sources.tables import Store, sort_by_date
from flatledger.warehouse.dimensions import town_dimension

# Drill-down levels for each dashboard dimension.
CUBE_DIMENSIONS = (
    ([], ["year"]),
    ([], ["flat_type"]),
    ([], ["lease_value_category"]),
    ([], ["region"], ["region", "town"]),
)
DEFAULT_EXTRACT_FILTERS = Selection(years=(2023, 2024), flat_types=("3 ROOM", "4 ROOM"))


def dashboard_cube(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the average price for every grouping set that the dashboard can query.

    ``grouped_by`` identifies each row's grouping set, distinguishing subtotals from null values.
    Grouping sets are rolled up from the finest-grained totals rather than from individual sales.
    """
    keys = [key for dimension in CUBE_DIMENSIONS for key in dimension[-1]]
    grouping_sets = [
        [key for level in levels for key in level]
        for levels in product(*CUBE_DIMENSIONS)
    ]
    grouped_by = concat_ws(",", *(when(grouping(key) == 0, key) for key in keys))
    totals = aggregate_filtered_sales(spark, data_dir, keys, NO_FILTERS).groupingSets(
        grouping_sets, *keys
    )
    cube = compute_averages_from_totals(totals, grouped_by.alias("grouped_by")).select(
        "grouped_by", *keys, "sales", "priced_sales", "avg_price"
    )
    return Store.at(spark, target).replace("dashboard_cube", cube)


def selected_sales_extract(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    selection: Selection = DEFAULT_EXTRACT_FILTERS,
) -> DataFrame:
    """Write a denormalised, row-level extract of the filtered sales, sorted by date."""
    towns = town_dimension(read_town_lookup(spark, data_dir))
    locations = towns.selectExpr("town", "town AS listed_town", "region")
    sales_with_location = join_lookup(
        selection.sales(spark, data_dir), locations, ["town"]
    )
    extract = selection.in_regions(sales_with_location).select(
        "date",
        "year",
        month_name("date").alias("month_name"),
        "region",
        col("listed_town").alias("town"),
        "block",
        "street_name",
        "flat_type",
        "storey_range",
        "floor_area_sqm",
        "resale_price",
    )
    return Store.at(spark, target).replace("selected_sales", sort_by_date(extract))
