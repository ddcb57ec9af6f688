"""Validate downloaded CSV files and land each day's rows as a Parquet snapshot of string columns."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from flatledger.schemas import ARCHIVE_SCHEMA, RAW_COLUMNS, SNAPSHOT_SCHEMA
from flatledger.sources import folders
from flatledger.sources.csv_files import (
    parse_valid_files,
    validate_files,
    propagate_file_status,
    unusable_files,
)
from flatledger.sources.inputs import (
    LANDING_TABLE,
    list_download_days,
    list_landed_partitions,
    day_partition_path,
    read_download_pieces,
    read_landed,
    read_table,
)
from flatledger.sources.tables import COMPRESSION, Store, empty_dataframe
from flatledger.sources.workspace import checkpointed, get_checkpoint_dir

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "unusable_files"
LANDING_COMPRESSION = "snappy"


@contextmanager
def inspected_downloads(files: DataFrame) -> Iterator[DataFrame]:
    """Yield files with their validation status, temporarily stored by date so each is parsed once."""
    spark = files.sparkSession
    validated_df = validate_files(files, RAW_COLUMNS)
    with folders.temporary_path(
        spark, folders.join_path(get_checkpoint_dir(spark), "inspected-")
    ) as path:
        validated_df.write.partitionBy("snapshot_date").parquet(
            path, compression=COMPRESSION
        )
        yield propagate_file_status(read_table(spark, path, dict(validated_df.dtypes)))


def land_snapshot(validated_df: DataFrame, store: Store, day: date) -> int:
    """Overwrite a day's landing and quarantine partitions, and return the landed row count."""
    files = validated_df.filter(col("snapshot_date") == day).drop("snapshot_date")
    if quarantined_count := _overwrite_day_partition(
        store, QUARANTINE_TABLE, day, unusable_files(files)
    ):
        log.warning(
            "%s: %d unusable files are in %s", day, quarantined_count, QUARANTINE_TABLE
        )
    landed_count = _overwrite_day_partition(
        store, LANDING_TABLE, day, parse_valid_files(files, RAW_COLUMNS)
    )
    log.log(
        logging.INFO if landed_count else logging.WARNING,
        "%s: landed %d rows",
        day,
        landed_count,
    )
    return landed_count


def read_landed_snapshot(store: Store, day: date) -> DataFrame:
    """Read the raw rows from a day's landing partition."""
    return store.read(day_partition_path(LANDING_TABLE, day), SNAPSHOT_SCHEMA)


def read_landed_archive(store: Store) -> DataFrame:
    """Read all landed snapshots using the archive schema."""
    if not list_landed_partitions(store.spark, store.folder):
        return empty_dataframe(store.spark, ARCHIVE_SCHEMA)
    return read_landed(store.spark, store.folder)


def land_csv_snapshots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Land every day's downloads as Parquet, and return the rows as stored.

    Columns are matched by header name and kept as strings, since row ids depend on the exact text.
    """
    store = Store.at(spark, target)
    with inspected_downloads(read_download_pieces(spark, data_dir)) as validated_df:
        for day in list_download_days(spark, data_dir):
            land_snapshot(validated_df, store, day)
    return read_landed_archive(store)


def validate_csv_downloads(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate each downloaded file and report the reason for any failure.

    ``status`` is ``ok``, ``empty``, ``open_quote``, ``missing_column`` or ``surplus_field``.
    Records with too few fields can be loaded, and are counted as ``short_records``. The
    ``file_checks`` table is partitioned by status and retains the content of invalid files, or
    just the failing chunk of a large file.
    """
    validated_df = validate_files(read_download_pieces(spark, data_dir), RAW_COLUMNS)
    results_df = checkpointed(validated_df.drop("positions", "data_records"))
    checks_df = propagate_file_status(results_df).filter("status IS NOT NULL")
    stored_df = Store.at(spark, target).replace(
        "file_checks", checks_df, partition_by=["status"]
    )
    return stored_df.select(
        "file_id",
        "snapshot_date",
        "status",
        "missing_columns",
        "records",
        "short_records",
    )


def _overwrite_day_partition(store: Store, table: str, day: date, df: DataFrame) -> int:
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    store.replace(
        day_partition_path(table, day), observed_df, compression=LANDING_COMPRESSION
    )
    return observation.get["rows"]
