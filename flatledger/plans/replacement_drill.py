"""Fault-injection drill for atomic writes: fail each table replacement once, then retry it.

Preserving the previous version depends on the file system's listing and file creation semantics,
so run this drill against any new storage backend.
"""

import logging
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error

from flatledger import settings
from flatledger.ingest.merging import MAIN_TABLE, get_main_table, next_load_label
from flatledger.ingest.snapshots import Snapshots
from flatledger.ingest.staging import STAGING, cast_to_main_schema, build_staging_rows
from flatledger.operators.copies import number_duplicates
from flatledger.plans.refresh import compute_control_totals
from flatledger.sources.inputs import (
    read_archive,
    read_snapshot,
    read_storey_lookup,
    read_town_lookup,
)
from flatledger.sources.lock import single_run
from flatledger.sources.tables import Store
from flatledger.sources.workspace import checkpointed
from flatledger.warehouse import dimensions
from flatledger.warehouse.clean import clean_transactions
from flatledger.warehouse.fact import FACT_TABLE, DimensionKeys, fact_rows, fact_table
from flatledger.warehouse.upkeep import Coverage

log = logging.getLogger(__name__)

INJECTED_FAILURE_MESSAGE = "a write that the drill makes fail"

Replacement = tuple[str, DataFrame, Callable[[DataFrame], object]]


def atomic_table_replacement(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace yesterday's six warehouse tables with today's, injecting one write failure each.

    Return each stored table's control totals ``before`` any attempt, once the first has
    ``failed``, and ``after`` the retry. The totals for the first two phases must match.
    """
    store = Store.at(spark, target)
    today = settings.run_day(spark)
    archive = Snapshots.of(read_archive(spark, data_dir, checked=True))
    all_snapshots = archive.followed_by(read_snapshot(spark, data_dir, checked=True))
    control_totals = []

    def record_control_totals(
        table_name: str, reference_df: DataFrame, phase: str
    ) -> None:
        totals_df = compute_control_totals(
            table_name, store.read(table_name, dict(reference_df.dtypes))
        )
        control_totals.append(checkpointed(totals_df).withColumn("phase", lit(phase)))

    with single_run(spark, store.folder):
        histories_df = checkpointed(all_snapshots.histories())
        previous_histories_df = histories_df.withColumn(
            "history", F.slice("history", 1, len(archive.days))
        )
        yesterday = today - timedelta(days=1)
        for _, df, replace_table in _iter_replacements(
            store, data_dir, archive, previous_histories_df, yesterday
        ):
            replace_table(df)
        for table_name, df, replace_table in _iter_replacements(
            store, data_dir, all_snapshots, histories_df, today
        ):
            df = checkpointed(df)
            record_control_totals(table_name, df, "before")
            _inject_write_failure(table_name, df, replace_table)
            record_control_totals(table_name, df, "failed")
            replace_table(df)
            record_control_totals(table_name, df, "after")
    report_df = reduce(DataFrame.unionByName, control_totals)
    return report_df.select("table_name", "phase", "row_count", "total_price")


def _iter_replacements(
    store: Store,
    data_dir: str,
    snapshots: Snapshots,
    histories_df: DataFrame,
    run_day: date,
) -> Iterator[Replacement]:
    """Yield each table's name, DataFrame and writer. Fact rows derive from the stored main table."""
    spark = store.spark
    main_table = get_main_table(store)
    latest_df = snapshots.rows.filter(
        col("snapshot_date") == max(snapshots.days, default=None)
    )
    yield STAGING, build_staging_rows(latest_df), partial(store.replace, STAGING)

    load_label = next_load_label(main_table, run_day)
    main_df = cast_to_main_schema(
        number_duplicates(histories_df, count=snapshots.count)
    )
    yield MAIN_TABLE, main_df, partial(main_table.replace, load=load_label)

    storeys_df = dimensions.storey_dimension(read_storey_lookup(spark, data_dir))
    towns_df = dimensions.town_dimension(read_town_lookup(spark, data_dir))
    dates_df = dimensions.date_dimension(spark, run_day)
    for table_name, df in zip(
        dimensions.DIMENSION_KEYS, (dates_df, storeys_df, towns_df), strict=True
    ):
        yield table_name, df, partial(store.replace, table_name)

    dimension_keys = DimensionKeys(towns_df, storeys_df)
    fact_df = fact_rows(clean_transactions(main_table.read()), dimension_keys, run_day)
    coverage = Coverage(load_label, run_day, dimension_keys.fingerprint)
    yield FACT_TABLE, fact_df, partial(fact_table(store).replace, load=coverage.label())


def _inject_write_failure(
    table_name: str, df: DataFrame, replace_table: Callable[[DataFrame], object]
) -> None:
    """Attempt a write with an extra final task that fails after the others write their files."""
    error_expr = raise_error(
        concat(lit(f"{INJECTED_FAILURE_MESSAGE} "), col("id").cast("string"))
    )
    last_partition_df = df.sparkSession.range(1, numPartitions=1)
    try:
        replace_table(
            df.union(
                last_partition_df.select(
                    *(error_expr.cast(data_type) for _, data_type in df.dtypes)
                )
            )
        )
    except (PySparkException, Py4JJavaError) as error:
        if INJECTED_FAILURE_MESSAGE not in str(error):
            raise
        log.warning("the write of %s failed; its earlier version stays", table_name)
    else:
        raise RuntimeError(f"the write of {table_name} succeeded despite a failed task")
