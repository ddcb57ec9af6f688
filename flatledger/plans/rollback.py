"""Roll back a faulty daily load as if its snapshot had never been published."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from flatledger import settings
from flatledger.functions.identity import unpack_id, row_hash, pack_id
from flatledger.ingest.merging import extract_load_date, get_main_table, merge
from flatledger.ingest.snapshots import Snapshots
from flatledger.ingest.staging import build_staging_rows
from flatledger.operators.sparse_joins import join_sparse
from flatledger.schemas import ARCHIVE_SCHEMA, MAIN_SCHEMA
from flatledger.sources.inputs import read_archive
from flatledger.sources.lock import single_run
from flatledger.sources.tables import LoadedTable, Store, empty_dataframe
from flatledger.sources.workspace import checkpointed, measured
from flatledger.warehouse.fact import DimensionKeys, fact_table
from flatledger.warehouse.upkeep import FactRefresh

DEFAULT_FAULTY_DAY = date(2025, 4, 11)


def undo_load(spark: SparkSession, source: str, target: str, day: date) -> None:
    """Roll back a day's load from the main table in ``target`` and rebuild its fact table.

    Rows that also appear in other archived snapshots in ``source`` are reloaded with the date and
    values of the earliest such snapshot. Other loads' files are not modified, and the rolled-back
    files are retained. The operation is idempotent and safe to retry after a failure.
    """
    store = Store.at(spark, target)
    main_table = get_main_table(store)
    fact = fact_table(store)
    archive_df = read_archive(spark, source, checked=True)
    with single_run(spark, store.folder):
        for load in main_table.loads():
            if load.endswith(str(day)):
                main_table.withdraw(load)
        rolled_back_days = {
            date.fromisoformat(load[-10:]) for load in main_table.withdrawn_loads()
        }
        if day not in rolled_back_days:
            return
        rolled_back_hashes = measured(
            _read_rolled_back_rows(main_table, day).select("row_md5sum").distinct()
        )
        remaining_df = archive_df.filter(~col("snapshot_date").isin(*rolled_back_days))
        hashed_df = remaining_df.withColumn("row_md5sum", row_hash())
        affected_df = join_sparse(
            hashed_df, rolled_back_hashes, "row_md5sum", "left_semi"
        ).select(*ARCHIVE_SCHEMA)
        _merge_daily_snapshots(main_table, Snapshots.of(checkpointed(affected_df)))
        if fact.exists():
            dimension_keys = DimensionKeys.read(spark, source)
            FactRefresh(
                fact, main_table, dimension_keys, settings.run_day(spark)
            ).rebuild()


def roll_back_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    day: date = DEFAULT_FAULTY_DAY,
) -> DataFrame:
    """Roll back one day's load and report the outcome for each row of the main table.

    ``outcome`` is ``untouched``, ``reassigned`` to a later load, or ``removed``. A missing main
    table is first backfilled day by day from the archive, and a missing fact table is built.
    """
    store = Store.at(spark, target)
    main_table = get_main_table(store)
    fact = fact_table(store)
    with single_run(spark, store.folder):
        if not main_table.exists():
            _merge_daily_snapshots(
                main_table, Snapshots.of(read_archive(spark, data_dir, checked=True))
            )
        if not fact.exists():
            dimension_keys = DimensionKeys.read(spark, data_dir)
            FactRefresh(
                fact, main_table, dimension_keys, settings.run_day(spark)
            ).rebuild()
    undo_load(spark, data_dir, store.folder, day)

    audit_dfs = [
        main_table.read_labelled().select(
            "unique_id", extract_load_date().alias("loaded_on")
        ),
        _read_rolled_back_rows(main_table, day).selectExpr(
            "unique_id", "true AS was_withdrawn"
        ),
        fact.read().selectExpr("transaction_id AS unique_id", "true AS is_fact"),
    ]
    outcome_sql = """CASE WHEN count(was_withdrawn) = 0 THEN 'untouched'
                      WHEN count(loaded_on) > 0 THEN 'reassigned' ELSE 'removed' END AS outcome"""
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), audit_dfs)
        .groupBy(pack_id("unique_id").alias("unique_id"))
        .agg(
            expr(outcome_sql),
            F.min("loaded_on").alias("loaded_on"),
            count("is_fact").alias("fact_rows"),
        )
        .withColumn("unique_id", unpack_id("unique_id"))
    )


def _merge_daily_snapshots(main_table: LoadedTable, snapshots: Snapshots) -> None:
    for day in snapshots.days:
        merge(
            main_table, checkpointed(build_staging_rows(snapshots.on([day]).rows)), day
        )


def _read_rolled_back_rows(main_table: LoadedTable, day: date) -> DataFrame:
    load_dfs = (
        df
        for load, df in main_table.withdrawn_loads().items()
        if load.endswith(str(day))
    )
    return reduce(
        DataFrame.unionByName, load_dfs, empty_dataframe(main_table.spark, MAIN_SCHEMA)
    )
