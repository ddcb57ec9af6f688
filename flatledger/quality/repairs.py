"""Suggest replacements for missing or conflicting values by mode imputation from similar sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from flatledger.functions.parsing import read_area, read_year
from flatledger.operators.copies import count_duplicates
from flatledger.operators.levels import (
    expand_to_levels,
    join_narrowest_level,
    level_keys,
)
from flatledger.operators.projection import with_columns_no_inline
from flatledger.sales import filter_not_null
from flatledger.schemas import ADDRESS_COLUMNS, RAW_COLUMNS
from flatledger.sources.inputs import read_snapshot

IMPUTATION_LEVELS = {
    "block": (*ADDRESS_COLUMNS, "flat_type"),
    "town": ("town", "flat_type"),
    "flat_type": ("flat_type",),
}


def block_lease_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blocks with conflicting lease start years, along with the most frequent year."""
    year = read_year(col("lease_commence_date"))
    df = with_columns_no_inline(read_snapshot(spark, data_dir), year=year)
    return (
        count_duplicates(
            filter_not_null(
                df.select(*ADDRESS_COLUMNS, "year"), *ADDRESS_COLUMNS, "year"
            )
        )
        .groupBy(*ADDRESS_COLUMNS)
        .agg(
            sort_array(collect_list("year")).alias("years"),
            _weighted_mode("year").alias("usual_year"),
            F.sum("copies").alias("row_count"),
            (F.sum("copies") - F.max("copies")).alias("deviating_rows"),
        )
        .filter("deviating_rows > 0")
    )


def fill_missing_floor_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows without a valid floor area, imputing the mode of the most similar flats.

    ``source`` is the narrowest level with flats of the same type: ``block``, ``town``,
    ``flat_type`` (any location), or ``none``.
    """
    df = with_columns_no_inline(
        read_snapshot(spark, data_dir), area=read_area(col("floor_area_sqm"))
    )
    missing_area = df.filter("area IS NULL OR area <= 0")
    imputed = join_narrowest_level(
        missing_area, compute_area_modes(df, "area"), IMPUTATION_LEVELS
    )
    return imputed.selectExpr(*RAW_COLUMNS, "filled_area", "level AS source")


def compute_area_modes(df: DataFrame, area_col: str) -> DataFrame:
    """Compute the mode of positive areas at each of ``IMPUTATION_LEVELS``, as ``filled_area``."""
    group_keys = level_keys(IMPUTATION_LEVELS)
    valid_areas = expand_to_levels(
        df.filter(col(area_col) > 0), IMPUTATION_LEVELS
    ).select(*group_keys, area_col)
    return (
        count_duplicates(valid_areas)
        .groupBy(*group_keys)
        .agg(_weighted_mode(area_col).alias("filled_area"))
    )


def compute_lease_start_modes(df: DataFrame, year_col: str) -> DataFrame:
    """Compute the mode of non-null ``year_col`` values per address, as ``usual_year``."""
    year_counts = count_duplicates(
        filter_not_null(
            df.select(*ADDRESS_COLUMNS, year_col), *ADDRESS_COLUMNS, year_col
        )
    )
    return year_counts.groupBy(*ADDRESS_COLUMNS).agg(
        _weighted_mode(year_col).alias("usual_year")
    )


def _weighted_mode(value_col: str) -> Column:
    """Build an aggregate for the mode weighted by ``copies``, breaking ties by smallest value."""
    return F.min(struct(-col("copies"), value_col))[value_col]
