"""Track the publication status and validity periods of each row in the main table."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    isnull,
    lit,
    transform,
    when,
)

from flatledger import settings
from flatledger.functions.identity import unpack_id, pack_id, unique_id
from flatledger.ingest.merging import get_main_table, merge_snapshots
from flatledger.ingest.snapshots import Snapshots
from flatledger.operators.copies import expand_counters
from flatledger.sources import folders
from flatledger.sources.inputs import read_archive
from flatledger.sources.lock import single_run
from flatledger.sources.tables import Store, MutableTable
from flatledger.sources.workspace import checkpointed

log = logging.getLogger(__name__)

STATUS_SCHEMA = {
    "unique_id": "string",
    "first_seen": "date",
    "last_seen": "date",
    "snapshots_seen": "bigint",
    "is_published": "boolean",
}
DAYS_PER_SCAN = 16

ROW_VALIDITY_TABLE = "row_validity"
VALIDITY_SCHEMA = {"unique_id": "string", "valid_from": "date", "valid_to": "date"}
# Marker files in the validity table record which snapshots it and the main table cover.
COVERAGE_MARKER_PREFIX = "_covers-"
DEFAULT_LOOKBACK = timedelta(days=60)


def build_id_histories(snapshots: Snapshots) -> DataFrame:
    """Return every ``unique_id`` with its ``row_counter`` and the ``history`` of its hash."""
    counter_ranges_df = snapshots.hash_histories().withColumns(
        {"first_counter": lit(1), "last_counter": array_max("history")}
    )
    return (
        expand_counters(counter_ranges_df)
        .withColumn("unique_id", unique_id())
        .drop("row_md5sum")
    )


def apply_snapshot(status_table: MutableTable, ids_df: DataFrame, day: date) -> None:
    """Upsert a snapshot's ids and refresh the status of all others. Skips days already applied."""
    updates_df = ids_df.select(
        "unique_id",
        lit(day).alias("first_seen"),
        lit(day).alias("last_seen"),
        lit(1).alias("snapshots_seen"),
    )
    merged_df = (
        updates_df.unionByName(status_table.read().drop("is_published"))
        .groupBy(pack_id("unique_id").alias("unique_id"))
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("snapshots_seen").alias("snapshots_seen"),
            (F.max("last_seen") == day).alias("is_published"),
        )
        .withColumn("unique_id", unpack_id("unique_id"))
    )
    status_table.update(merged_df, version=day.isoformat())


def upsert_publication_status(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update each row id's status, day by day, up to the latest archived snapshot.

    The main table retains withdrawn rows; ``is_published`` flags those that are still current. When
    a row's duplicate count drops, the ids with the highest counters are treated as withdrawn.
    """
    store = Store.at(spark, target)
    status_table = MutableTable(spark, store.path("publication_status"), STATUS_SCHEMA)
    archive = Snapshots.of(read_archive(spark, data_dir, checked=True))
    with single_run(spark, store.folder):
        applied_version = status_table.version()
        pending_days = [
            day for day in archive.days if day.isoformat() > applied_version
        ]
        for start in range(0, len(pending_days), DAYS_PER_SCAN):
            batch_days = pending_days[start : start + DAYS_PER_SCAN]
            ids_df = checkpointed(build_id_histories(archive.on(batch_days)))
            for step, day in enumerate(batch_days):
                apply_snapshot(
                    status_table, ids_df.filter(f"history[{step}] >= row_counter"), day
                )
    return status_table.read()


def build_validity_periods(snapshots: Snapshots) -> DataFrame:
    """Return one row per id and consecutive run of snapshots containing it; ``valid_to`` is exclusive."""
    period_starts_df = (
        build_id_histories(snapshots)
        .selectExpr("*", "posexplode(history) AS (step, copies)")
        .filter(
            "copies >= row_counter AND coalesce(get(history, step - 1), 0) < row_counter"
        )
    )
    gap_steps = transform(
        "history",
        lambda count, index: when(
            (index > col("step")) & (count < col("row_counter")), index
        ),
    )
    return period_starts_df.select(
        "unique_id",
        snapshots.day_at(col("step")).alias("valid_from"),
        snapshots.day_at(array_min(gap_steps)).alias("valid_to"),
    )


def get_rows_as_of(main_df: DataFrame, periods_df: DataFrame, day: date) -> DataFrame:
    """Return the main table rows with a validity period that includes ``day``."""
    is_unexpired = isnull("valid_to") | (col("valid_to") > day)
    active_periods_df = periods_df.filter((col("valid_from") <= day) & is_unexpired)
    return main_df.join(active_periods_df, "unique_id", "left_semi")


def row_validity_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each row's validity periods, for point-in-time queries of the register.

    ``valid_to`` is the date of the first snapshot missing the row, or null while it is still
    published. A row that reappears starts a new period.
    """
    periods_df = build_validity_periods(
        Snapshots.of(read_archive(spark, data_dir, checked=True))
    )
    return Store.at(spark, target).replace(ROW_VALIDITY_TABLE, periods_df)


def register_as_of(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return the typed rows published as of ``day``, by default 60 days before the run date.

    Reads the main and validity tables, so a report can be reproduced without that day's snapshot.
    Both are refreshed first if the archive has snapshots they do not cover. If the archive is
    missing, they are used as is, with a warning when ``day`` is after the last covered snapshot.
    """
    store = Store.at(spark, target)
    day = day or settings.run_day(spark) - DEFAULT_LOOKBACK
    with single_run(spark, store.folder):
        covered_days = folders.list_suffixes(
            spark, store.current(ROW_VALIDITY_TABLE), COVERAGE_MARKER_PREFIX
        )
        try:
            archive = Snapshots.of(read_archive(spark, data_dir, checked=True))
        except FileNotFoundError:
            if not covered_days:
                raise
            if str(day) > covered_days[-1]:
                log.warning(
                    "%s is answered from the snapshot of %s", day, covered_days[-1]
                )
        else:
            _write_coverage_markers(
                store, archive, set(map(date.fromisoformat, covered_days))
            )
    return get_rows_as_of(
        get_main_table(store).read(),
        store.read(ROW_VALIDITY_TABLE, VALIDITY_SCHEMA),
        day,
    )


def _write_coverage_markers(
    store: Store, archive: Snapshots, covered_days: set[date]
) -> None:
    if covered_days and covered_days.issuperset(archive.days):
        return
    if missing_days := covered_days.difference(archive.days):
        raise ValueError(
            f"the periods cannot be extended without the snapshot of {min(missing_days)}"
        )
    merge_snapshots(get_main_table(store), archive)
    store.replace(ROW_VALIDITY_TABLE, build_validity_periods(archive))
    for day in archive.days:
        folders.touch(
            store.spark,
            store.current(ROW_VALIDITY_TABLE, f"{COVERAGE_MARKER_PREFIX}{day}"),
        )
