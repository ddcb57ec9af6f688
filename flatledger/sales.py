"""Parse snapshot rows into typed sales and filter them to the calendar range for reporting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, year

from flatledger import settings
from flatledger.functions.months import month_index, date_to_month_index
from flatledger.functions.parsing import parse_text_columns, parse_numeric_columns
from flatledger.operators.projection import with_columns_no_inline
from flatledger.sources.inputs import read_snapshot

# Default grouping keys for price comparisons.
PEER_GROUP_KEYS = ("year", "town", "flat_type")


def calendar_months(spark: SparkSession) -> range:
    """Return the month indexes from the calendar start through the run date."""
    first_day = settings.CALENDAR_START
    last_day = settings.run_day(spark)
    return range(date_to_month_index(first_day), date_to_month_index(last_day) + 1)


def parse_calendar_sales(
    snapshot: DataFrame, first_day: date = date.min, last_day: date = date.max
) -> DataFrame:
    """Parse the raw rows whose month falls within both the calendar and the given date range.

    Adds ``date``, ``year``, ``sale_month`` (see :mod:`flatledger.functions.months`), the storey
    bounds and the lease components. Unused columns are pruned, so they are neither read nor parsed.
    """
    first_day = max(first_day, settings.CALENDAR_START)
    last_day = min(last_day, settings.run_day(snapshot.sparkSession))
    parsed_cols = parse_text_columns()
    # Filter the raw string so Parquet pushdown can skip other years. Whitespace sorts before '0'.
    pushdown_predicate = f"month < '{last_day.year:04d}.' AND (month >= '{first_day.year:04d}' OR month < '0')"
    period_cols = {
        "year": year("date").cast("bigint"),
        "sale_month": month_index("date"),
    }
    return (
        with_columns_no_inline(
            snapshot.filter(pushdown_predicate), date=parsed_cols.pop("date")
        )
        .filter(col("date").between(first_day, last_day))
        .withColumns(parse_numeric_columns() | parsed_cols | period_cols)
    )


def parse_all_sales(snapshot: DataFrame) -> DataFrame:
    """Parse all raw rows as in :func:`parse_calendar_sales`, then apply :func:`add_sale_month`."""
    return add_sale_month(
        snapshot.withColumns(parse_numeric_columns() | parse_text_columns())
    )


def add_sale_month(sales: DataFrame) -> DataFrame:
    """Add ``sale_month``, which is null if ``date`` is null or after the run date."""
    is_on_or_before_run_day = col("date") <= settings.run_day(sales.sparkSession)
    with_date = with_columns_no_inline(sales, date=col("date"))
    return with_date.withColumn(
        "sale_month", when(is_on_or_before_run_day, month_index("date"))
    )


def filter_priced(sales: DataFrame) -> DataFrame:
    """Keep sales with a positive price."""
    return filter_positive(sales, "resale_price")


def filter_unit_priced(sales: DataFrame) -> DataFrame:
    """Keep sales with a positive price and area, and add ``unit_price`` per square metre."""
    unit_price = col("resale_price").cast("double") / col("floor_area_sqm")
    return filter_positive(filter_priced(sales), "floor_area_sqm").withColumn(
        "unit_price", unit_price
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current snapshot and apply :func:`parse_calendar_sales`."""
    return parse_calendar_sales(read_snapshot(spark, data_dir))


def read_priced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current snapshot's sales and apply :func:`filter_priced`."""
    return filter_priced(read_sales(spark, data_dir))


def read_unit_priced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current snapshot's sales and apply :func:`filter_unit_priced`."""
    return filter_unit_priced(read_sales(spark, data_dir))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this can be pushed down."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def filter_positive(sales: DataFrame, column: str) -> DataFrame:
    """Keep sales where ``column`` is positive, parsing the column only once."""
    return with_columns_no_inline(sales, **{column: col(column)}).filter(
        col(column) > 0
    )
