"""End-to-end pipelines, from the published source data to warehouse queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flatledger import settings
from flatledger.dashboard.averages import (
    compute_averages_from_totals,
    aggregate_by_location,
)
from flatledger.dashboard.selection import NO_FILTERS, Selection
from flatledger.dashboard.star import query_average_prices
from flatledger.plans.daily import daily_ingest
from flatledger.plans.refresh import refresh_warehouse
from flatledger.quality.integrity import run_integrity_checks
from flatledger.sources.tables import Store
from flatledger.warehouse.catalog import open_warehouse
from flatledger.warehouse.clean import CLEAN_VIEW, clean_transactions_view
from flatledger.warehouse.dimensions import DIM_DATE, DIM_STOREY, DIM_TOWN
from flatledger.warehouse.fact import FACT_TABLE


def downloads_to_dashboard(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest all downloads, rebuild the warehouse, and store the dashboard's average prices."""
    store = Store.at(spark, target)
    daily_ingest(spark, data_dir, store.folder)
    tables = refresh_warehouse(
        spark, store.folder, store.folder, settings.run_day(spark), lookup_dir=data_dir
    )
    return store.replace("dashboard_summary", summarize_warehouse(tables))


def summarize_warehouse(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute average prices of the fact table's sales by year, flat type, region and town.

    The manually maintained IDs may be missing or duplicated, so ``town_id`` does not reliably
    identify the town a sale matched. The dimensions are instead rejoined to pre-aggregated totals.
    """
    grain = ["date", "flat_type", "storey_range_min"]
    totals_df = (
        aggregate_by_location(tables[CLEAN_VIEW], tables[DIM_TOWN], grain)
        .join(tables[DIM_DATE], "date")
        .join(tables[DIM_STOREY], "storey_range_min", "left")
    )
    return compute_averages_from_totals(
        totals_df.groupBy("year", "flat_type", "region", "town")
    )


def star_schema_prices(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    keys: Sequence[str] = ("year", "region", "town", "storey_category"),
    filters: Selection = NO_FILTERS,
) -> DataFrame:
    """Query average prices from the stored fact table, joining dimensions on its foreign keys.

    If the target has no warehouse, build one from today's snapshot first.
    """
    return query_average_prices(
        _get_or_build_warehouse(spark, data_dir, target), keys, filters
    )


def warehouse_integrity_checks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check the stored warehouse for duplicate, missing and orphaned keys.

    If the target has no warehouse, build one from today's snapshot first.
    """
    return run_integrity_checks(_get_or_build_warehouse(spark, data_dir, target))


def _get_or_build_warehouse(
    spark: SparkSession, data_dir: str, target: str | None
) -> dict[str, DataFrame]:
    store = Store.at(spark, target)
    if store.has(FACT_TABLE):
        return open_warehouse(spark, store.folder)
    clean_transactions_view(spark, data_dir, store.folder)
    return refresh_warehouse(
        spark, store.folder, store.folder, settings.run_day(spark), lookup_dir=data_dir
    )
