"""Match sales to the lookback window of each enquiry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_list, explode, expr

from flatledger.functions.measures import clamp
from flatledger.functions.months import month_index, month_index_to_date
from flatledger.operators.joins import join_lookup
from flatledger.sales import (
    calendar_months,
    parse_calendar_sales,
    filter_not_null,
    filter_priced,
)
from flatledger.sources.inputs import read_enquiries, read_snapshot

RECENT_MONTHS = 12


def with_asked_month(enquiries: DataFrame) -> DataFrame:
    """Add ``asked_month``, a month index comparable with ``sale_month``."""
    return enquiries.withColumn("asked_month", month_index("asked_on"))


def read_dated_enquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the enquiries in ``data_dir`` and add ``asked_month``."""
    return with_asked_month(read_enquiries(spark, data_dir))


def explode_lookback_months() -> Column:
    """Explode a sale into the months whose lookback window includes it."""
    return explode(expr(f"sequence(sale_month + 1, sale_month + {RECENT_MONTHS})"))


def expand_to_enquiry_months(
    sales: DataFrame, enquiries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Repeat each row of ``sales`` once per ``asked_month`` whose lookback window includes it.

    Only months with an enquiry that matches on ``keys`` are included.
    """
    calendar = calendar_months(sales.sparkSession)
    enquiry_months = (
        filter_not_null(enquiries, *keys)
        .filter(
            col("asked_month").between(calendar.start, calendar.stop + RECENT_MONTHS)
        )
        .select(*keys, "asked_month")
        .distinct()
        .groupBy(*keys)
        .agg(collect_list("asked_month").alias("asked_months"))
    )
    return (
        join_lookup(sales, enquiry_months, keys, "inner")
        .withColumn("asked_month", explode_lookback_months())
        .filter(array_contains("asked_months", col("asked_month")))
        .drop("asked_months")
    )


def read_recent_sales(
    spark: SparkSession, data_dir: str, enquiries: DataFrame
) -> DataFrame:
    """Read priced sales from the earliest lookback window onward; the scan skips older sales."""
    calendar = calendar_months(spark)
    lookback_start = clamp(
        F.min("asked_month") - RECENT_MONTHS, calendar.start, calendar.stop
    )
    first_month = enquiries.agg(lookback_start).first()[0] or calendar.stop
    return filter_priced(
        parse_calendar_sales(
            read_snapshot(spark, data_dir), month_index_to_date(first_month)
        )
    )
