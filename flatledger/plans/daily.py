"""Daily pipeline: land a day's downloads, stage them, and merge them into the main table."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from flatledger.ingest.landing import (
    inspected_downloads,
    land_snapshot,
    read_landed_snapshot,
)
from flatledger.ingest.merging import get_main_table, merge
from flatledger.ingest.staging import STAGING, build_staging_rows
from flatledger.schemas import MAIN_SCHEMA
from flatledger.sources import folders
from flatledger.sources.inputs import list_download_days, read_download_pieces
from flatledger.sources.lock import single_run
from flatledger.sources.tables import LoadedTable, Store

log = logging.getLogger(__name__)

Result = TypeVar("Result")

MAX_RETRIES = 3
RETRY_WAIT_SECONDS = 30


@dataclass(frozen=True)
class DailyRun:
    """A single day's load into a store.

    Each step is idempotent and reads only the previous step's persisted output. Progress is
    tracked by marker files in the staging table, which are cleared when it is replaced.

    ``source`` is the data directory containing the downloads.
    """

    source: str
    store: Store
    day: date
    retry_wait_seconds: float = RETRY_WAIT_SECONDS

    @property
    def main(self) -> LoadedTable:
        """The target table for this run's inserts."""
        return get_main_table(self.store)

    def run(self) -> int:
        """Run the load, or resume one interrupted after staging; return the inserted row count."""
        with single_run(self.store.spark, self.store.folder):
            if self._is_marked("merged") or not self._is_marked("staged"):
                self._retried(self.land)
                self._retried(self.stage)
            return self._retried(self.merge)

    def land(self) -> int:
        """Store the day's valid records as text and quarantine invalid files."""
        downloads = read_download_pieces(self.store.spark, self.source, self.day)
        with inspected_downloads(downloads) as inspected:
            return land_snapshot(inspected, self.store, self.day)

    def stage(self) -> None:
        """Rebuild the staging table from the landed snapshot."""
        self.store.replace(
            STAGING, build_staging_rows(read_landed_snapshot(self.store, self.day))
        )
        self._mark("staged")

    def merge(self) -> int:
        """Insert staged rows that are not already in the main table."""
        inserted_count = merge(
            self.main, self.store.read(STAGING, MAIN_SCHEMA), self.day
        )
        self._mark("merged")
        return inserted_count

    def _retried(self, step: Callable[[], Result]) -> Result:
        for _ in range(MAX_RETRIES):
            try:
                return step()
            except Exception:
                log.exception(
                    "%s: step %s failed and will be tried again",
                    self.day,
                    step.__name__,
                )
                time.sleep(self.retry_wait_seconds)
        return step()

    def _mark(self, status: str) -> None:
        folders.touch(
            self.store.spark, self.store.current(STAGING, f"_{status}-{self.day}")
        )

    def _is_marked(self, status: str) -> bool:
        return self.store.has(STAGING, f"_{status}-{self.day}")


def ingest_day(spark: SparkSession, source: str, target: str, run_day: date) -> int:
    """Load one day's downloads from the ``source`` directory; return the inserted row count."""
    return DailyRun(source, Store.at(spark, target), run_day).run()


def daily_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the daily load for every download date, oldest first, and return the main table.

    Each day is landed, staged and merged separately. The table ends up with every row seen on any
    day, repeated as many times as its highest single-day count. Rerunning a day is idempotent.
    """
    store = Store.at(spark, target)
    main_table = get_main_table(store)
    for day in list_download_days(spark, data_dir):
        ingest_day(spark, data_dir, store.folder, day)
    main_table.create_if_absent()
    return main_table.read()
