"""Per-snapshot column profiling to detect drift in the source feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, length, when

from flatledger.functions import parsing
from flatledger.operators.copies import count_duplicates
from flatledger.schemas import RAW_COLUMNS
from flatledger.sources.inputs import read_archive

COLUMN_PARSERS = {
    "month": parsing.read_month,
    "storey_range": parsing.lower_storey,
    "floor_area_sqm": parsing.read_area,
    "lease_commence_date": parsing.read_year,
    "remaining_lease": parsing.lease_years,
    "resale_price": parsing.read_price,
}


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty, padded, distinct and unparseable values per snapshot and column.

    Values are pre-aggregated, so each distinct string is evaluated only once.
    """
    value = col("value")
    is_unparseable = coalesce(
        *(
            when(col("column_name") == name, isnull(parser(value)))
            for name, parser in COLUMN_PARSERS.items()
        )
    )
    unpivoted = read_archive(spark, data_dir).unpivot(
        "snapshot_date", list(RAW_COLUMNS), "column_name", "value"
    )
    return (
        count_duplicates(unpivoted)
        .groupBy("snapshot_date", "column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            _weighted_count_if(value.isNull()).alias("nulls"),
            _weighted_count_if(value == "").alias("empties"),
            _weighted_count_if(value.startswith(" ") | value.endswith(" ")).alias(
                "padded"
            ),
            count(value).alias("distinct_values"),
            F.max(length(value)).cast("bigint").alias("max_length"),
            _weighted_count_if(value.isNotNull() & is_unparseable).alias("unreadable"),
        )
    )


def _weighted_count_if(condition: Column) -> Column:
    return F.sum(when(condition, col("copies")).otherwise(0))
