"""The cleaned view: the main table with date, storey and lease columns parsed from strings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from flatledger import settings
from flatledger.functions.parsing import parse_text_columns
from flatledger.ingest.merging import get_main_table, merge
from flatledger.ingest.staging import build_staging_rows
from flatledger.operators.projection import with_columns_no_inline
from flatledger.sources.inputs import read_snapshot
from flatledger.sources.lock import single_run
from flatledger.sources.tables import Store

CLEAN_VIEW = "clean_transactions"
CLEAN_COLUMNS = (
    "unique_id",
    "row_md5sum",
    "row_counter",
    "month",
    "date",
    "town",
    "flat_type",
    "block",
    "street_name",
    "storey_range",
    "storey_range_min",
    "storey_range_max",
    "floor_area_sqm",
    "flat_model",
    "lease_commence_date",
    "remaining_lease",
    "remaining_lease_years",
    "remaining_lease_months",
    "resale_price",
)


def clean_transactions(main_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add the parsed columns. An unparseable month yields a null date, or raises if ``strict``."""
    parsed_columns = parse_text_columns()
    if strict:
        parse_error = raise_error(concat(lit("unreadable month: "), "month"))
        parsed_columns["date"] = when(
            col("month").isNotNull(), coalesce(parsed_columns["date"], parse_error)
        )
    return main_df.withColumns(parsed_columns).selectExpr(*CLEAN_COLUMNS)


def filter_to_calendar(clean_df: DataFrame, run_day: date) -> DataFrame:
    """Keep rows covered by the date dimension. It has no gaps, so a range filter is enough."""
    projected_df = with_columns_no_inline(clean_df, date=col("date"))
    return projected_df.filter(col("date").between(settings.CALENDAR_START, run_day))


def publish_clean_view(main_df: DataFrame, strict: bool = False) -> DataFrame:
    """Offer the cleaned rows to SQL users of the session as ``clean_transactions``."""
    clean_transactions(main_df, strict).createOrReplaceTempView(CLEAN_VIEW)
    return main_df.sparkSession.table(CLEAN_VIEW)


def clean_transactions_view(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Merge today's snapshot into the main table and publish the cleaned view over it.

    The view adds the date, the storey bounds and the remaining lease years and months without
    dropping rows. With ``strict``, an unparseable month raises an error when the view is read.
    """
    store = Store.at(spark, target)
    main_table = get_main_table(store)
    staging_df = build_staging_rows(read_snapshot(spark, data_dir, checked=True))
    with single_run(spark, store.folder):
        merge(main_table, staging_df, settings.run_day(spark))
    return publish_clean_view(main_table.read(), strict)
