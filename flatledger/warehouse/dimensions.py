"""The date, storey and town dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, month, year

from flatledger.functions.months import month_name
from flatledger.functions.parsing import lower_storey, upper_storey
from flatledger.settings import CALENDAR_START
from flatledger.sources.inputs import (
    list_download_days,
    read_storey_lookup,
    read_town_lookup,
)
from flatledger.sources.tables import Store

DIM_DATE = "dim_date"
DIM_STOREY = "dim_storey"
DIM_TOWN = "dim_town"
# The fact table's foreign key column for each dimension.
DIMENSION_KEYS = {DIM_DATE: "date", DIM_STOREY: "storey_id", DIM_TOWN: "town_id"}


def date_dimension(spark: SparkSession, run_day: date | None) -> DataFrame:
    """Return one row per day from ``CALENDAR_START`` through ``run_day`` (empty if it is None)."""
    num_days = max((run_day - CALENDAR_START).days + 1, 0) if run_day else 0
    date_col = date_add(lit(CALENDAR_START), col("id").cast("int"))
    return spark.range(num_days, numPartitions=1).select(
        date_col.alias("date"),
        year(date_col).cast("bigint").alias("year"),
        month(date_col).cast("bigint").alias("month_number"),
        month_name(date_col).alias("month_name"),
    )


def storey_dimension(storey_lookup_df: DataFrame) -> DataFrame:
    """Return each storey range with its parsed bounds. Sales join on the lower bound only."""
    return storey_lookup_df.select(
        "storey_id",
        "storey_range",
        lower_storey(col("storey_range")).alias("storey_range_min"),
        upper_storey(col("storey_range")).alias("storey_range_max"),
        "storey_category",
    )


def town_dimension(town_lookup_df: DataFrame) -> DataFrame:
    """Drop exact duplicates from the town lookup. Conflicting rows for a town are all kept."""
    return town_lookup_df.distinct()


def get_distinct_towns(town_lookup_df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``town`` names."""
    return town_lookup_df.select("town").filter("town IS NOT NULL").distinct()


def build_dim_date(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Overwrite the date dimension, ending on ``run_day`` (default: the latest download date)."""
    run_day = run_day or max(list_download_days(spark, data_dir), default=None)
    return Store.at(spark, target).replace(DIM_DATE, date_dimension(spark, run_day))


def build_dim_storey(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the storey dimension.

    It has one row per lookup entry, with the lower and upper bounds parsed from ``storey_range``.
    """
    storeys_df = storey_dimension(read_storey_lookup(spark, data_dir))
    return Store.at(spark, target).replace(DIM_STOREY, storeys_df)


def build_dim_town(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the town dimension.

    Exact duplicates in the lookup are dropped. Conflicting rows for a town are all kept.
    """
    towns_df = town_dimension(read_town_lookup(spark, data_dir))
    return Store.at(spark, target).replace(DIM_TOWN, towns_df)
