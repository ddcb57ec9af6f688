"""Full and incremental warehouse refreshes from the main table."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_sum

from flatledger import settings
from flatledger.ingest.merging import get_main_table, merge, merge_snapshots
from flatledger.ingest.snapshots import Snapshots
from flatledger.ingest.staging import STAGING, build_staging_rows
from flatledger.schemas import PRICE_TYPE
from flatledger.sources.inputs import (
    read_archive,
    read_snapshot,
    read_storey_lookup,
    read_town_lookup,
)
from flatledger.sources.lock import single_run
from flatledger.sources.tables import Store
from flatledger.warehouse import dimensions
from flatledger.warehouse.clean import CLEAN_VIEW, publish_clean_view
from flatledger.warehouse.fact import FACT_TABLE, DimensionKeys, fact_table
from flatledger.warehouse.upkeep import FactRefresh

log = logging.getLogger(__name__)


def refresh_warehouse(
    spark: SparkSession,
    source: str,
    target: str,
    run_day: date,
    lookup_dir: str | None = None,
    incremental: bool = False,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Publish the cleaned view, dimensions and fact table, and return them keyed by name.

    ``source`` contains the main table and, unless ``lookup_dir`` is set, both lookups. Any failure
    aborts the run, so downstream models are not built. ``incremental`` only appends to the fact
    table; if that is insufficient, it raises ``FullRefreshNeeded`` without changing anything.
    """
    main_table = get_main_table(Store.at(spark, source))
    if not main_table.exists():
        raise FileNotFoundError(f"there is no main table at {main_table.path}")
    store = Store.at(spark, target)
    lookup_path = lookup_dir or source
    with single_run(spark, store.folder):
        towns_df = dimensions.town_dimension(read_town_lookup(spark, lookup_path))
        storeys_df = dimensions.storey_dimension(read_storey_lookup(spark, lookup_path))
        fact_refresh = FactRefresh(
            fact_table(store),
            main_table,
            DimensionKeys(towns_df, storeys_df),
            run_day,
            strict,
        )
        write_facts = (
            fact_refresh.extend
            if incremental and fact_refresh.can_extend()
            else fact_refresh.rebuild
        )

        dimension_dfs = {
            dimensions.DIM_DATE: dimensions.date_dimension(spark, run_day),
            dimensions.DIM_STOREY: storeys_df,
            dimensions.DIM_TOWN: towns_df,
        }
        tables = {name: store.replace(name, df) for name, df in dimension_dfs.items()}
        tables[CLEAN_VIEW] = publish_clean_view(main_table.read(), strict)
        write_facts()
        tables[FACT_TABLE] = fact_table(store).read()
    log.info("%s: published %s in %s", run_day, ", ".join(tables), store.folder)
    return tables


def full_refresh_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all snapshots, rebuild the warehouse, and return each table's row count and total price.

    These metrics are read back from the published tables as control totals for the run.
    """
    store = Store.at(spark, target)
    archive = Snapshots.of(read_archive(spark, data_dir, checked=True))
    snapshots = archive.followed_by(read_snapshot(spark, data_dir, checked=True))
    with single_run(spark, store.folder):
        merge_snapshots(get_main_table(store), snapshots)
    tables = refresh_warehouse(
        spark, store.folder, store.folder, settings.run_day(spark), lookup_dir=data_dir
    )
    control_totals = (compute_control_totals(name, df) for name, df in tables.items())
    return reduce(DataFrame.unionByName, control_totals)


def incremental_fact_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge today's snapshot, append its new sales to the fact table, and return monthly totals.

    If the target has no fact table, build one from the archived snapshots first.
    """
    store = Store.at(spark, target)
    main_table = get_main_table(store)
    fact = fact_table(store)
    dimension_keys = DimensionKeys.read(spark, data_dir)
    run_day = settings.run_day(spark)
    with single_run(spark, store.folder):
        if not fact.loads():
            merge_snapshots(
                main_table, Snapshots.of(read_archive(spark, data_dir, checked=True))
            )
            FactRefresh(fact, main_table, dimension_keys, run_day).rebuild()
        is_existing_load = col("load").isin(fact.loads())
        staged_df = store.replace(
            STAGING, build_staging_rows(read_snapshot(spark, data_dir, checked=True))
        )
        merge(main_table, staged_df, run_day)
        FactRefresh(fact, main_table, dimension_keys, run_day).extend()
    return (
        fact.read_labelled()
        .groupBy("date")
        .agg(
            count_if(is_existing_load).alias("rows_before"),
            count_if(~is_existing_load).alias("rows_added"),
            count("*").alias("rows_after"),
            F.sum("resale_price").alias("total_price"),
        )
    )


def compute_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    """Return a table's ``row_count`` and exact ``total_price``, which is null on overflow."""
    price = col("resale_price") if "resale_price" in df.columns else lit(None)
    return df.select(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        try_sum(price.cast(PRICE_TYPE)).alias("total_price"),
    )
