"""Crash recovery drill: interrupt the daily run after staging and before commit, then restart it.

Recovery depends on the file system's directory rename and listing semantics, so run this drill
against any new storage backend before using it for production loads.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from flatledger.ingest.landing import read_landed_archive
from flatledger.ingest.merging import get_main_table, count_rows_by_load_date
from flatledger.plans.daily import DailyRun
from flatledger.schemas import to_ddl
from flatledger.sources.inputs import list_download_days
from flatledger.sources.tables import LoadedTable, Store

LOAD_METRICS_SCHEMA = {
    "snapshot_date": "date",
    "rows_landed": "bigint",
    "rows_inserted": "bigint",
    "main_rows": "bigint",
}


class SimulatedInterrupt(BaseException):
    """Simulates an external termination signal, bypassing step retries."""


class RunInterruptedAfterStaging(DailyRun):
    """A run that is interrupted before the merge starts."""

    def merge(self) -> int:
        raise SimulatedInterrupt


class RunInterruptedBeforeCommit(DailyRun):
    """A run that writes its merge output but is interrupted before committing it."""

    @property
    def main(self) -> LoadedTable:
        table = get_main_table(self.store)
        return _NonCommittingTable(table.spark, table.path, table.columns)


class _NonCommittingTable(LoadedTable):
    def publish(self, written_path: str, load: str, version: str | None = None) -> None:
        raise SimulatedInterrupt


def daily_ingest_restart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all days, with two interruptions and a redundant rerun on the last day.

    The returned daily load metrics must match those of an uninterrupted run.
    """
    store = Store.at(spark, target)
    days = list_download_days(spark, data_dir)
    for day in days:
        if day == days[-1]:
            for run_class in (
                RunInterruptedAfterStaging,
                RunInterruptedBeforeCommit,
                DailyRun,
            ):
                with suppress(SimulatedInterrupt):
                    run_class(data_dir, store, day).run()
        DailyRun(data_dir, store, day).run()
    return compute_load_metrics(store, days)


def compute_load_metrics(store: Store, days: Sequence[date]) -> DataFrame:
    """Return the landed, inserted and cumulative main table row counts for each day."""
    landed_counts_df = (
        read_landed_archive(store)
        .groupBy("snapshot_date")
        .agg(count("*").alias("rows_landed"))
    )
    counts_df = landed_counts_df.unionByName(
        count_rows_by_load_date(get_main_table(store)), allowMissingColumns=True
    )

    def sum_if(column: str, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col(column))))

    snapshot_date = col("snapshot_date")
    daily_metrics = (
        struct(
            lit(day),
            sum_if("rows_landed", snapshot_date == day),
            sum_if("rows_inserted", snapshot_date == day),
            sum_if("rows_inserted", snapshot_date <= day),
        )
        for day in days
    )
    metrics_array = array(*daily_metrics).cast(
        f"array<struct<{to_ddl(LOAD_METRICS_SCHEMA)}>>"
    )
    return counts_df.agg(metrics_array.alias("per_day")).select(inline("per_day"))
