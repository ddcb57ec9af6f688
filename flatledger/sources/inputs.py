"""Read the inputs in a data directory using explicit schemas.

Any input can be supplied as ``<name>.parquet``. Downloads and lookups can also be CSV files, and
snapshots can come from the landing table that the daily run writes to the same directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, xxhash64

from flatledger import schemas, settings
from flatledger.sources import folders
from flatledger.sources.csv_files import read_files, read_typed_csv
from flatledger.sources.csv_pieces import read_pieces
from flatledger.sources.versions import Versions
from flatledger.sources.workspace import checkpointed

DOWNLOADS_TABLE = "resale_downloads"
LANDING_TABLE = "landing"
SNAPSHOT_DATE_PATTERN = r".*/snapshot_date=([^/]+)/"


def read_table(
    spark: SparkSession, path: str, schema: dict[str, str], checked: bool = False
) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet table, matching by name.

    Spark fills missing columns with nulls. With ``checked``, missing columns raise an error instead.
    Every job that persists row IDs enables this, because an incorrect ID would be permanent.
    """
    if checked:
        actual_columns = spark.read.parquet(path).columns
        if missing := [name for name in schema if name not in actual_columns]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path).selectExpr(*schema)


def read_snapshot(
    spark: SparkSession, data_dir: str, checked: bool = False
) -> DataFrame:
    """Read the current full snapshot of the register, with string columns."""
    path = folders.join_path(data_dir, "resale_snapshot.parquet")
    if not folders.exists(spark, path):
        path = list_landed_partitions(spark, data_dir)[
            _get_latest_landed_day(spark, data_dir)
        ]
    return read_table(spark, path, schemas.SNAPSHOT_SCHEMA, checked)


def read_archive(
    spark: SparkSession, data_dir: str, checked: bool = False
) -> DataFrame:
    """Read the historical snapshots. Each ``snapshot_date`` holds a full copy of the register."""
    path = folders.join_path(data_dir, "resale_archive.parquet")
    if folders.exists(spark, path):
        return read_table(spark, path, schemas.ARCHIVE_SCHEMA, checked)
    is_historical = col("snapshot_date") < _get_latest_landed_day(spark, data_dir)
    return read_landed(spark, data_dir).filter(is_historical)


def list_landed_partitions(spark: SparkSession, data_dir: str) -> dict[date, str]:
    """Map each landed snapshot date to its current directory, oldest first."""
    versions_by_day = {
        day: Versions.at(
            spark, folders.join_path(data_dir, day_partition_path(LANDING_TABLE, day))
        )
        for day in _list_partition_days(
            spark, folders.join_path(data_dir, LANDING_TABLE)
        )
    }
    return {
        day: versions.current
        for day, versions in versions_by_day.items()
        if versions.label
    }


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed snapshots with the archive schema. At least one must exist."""
    reader = spark.read.schema(schemas.to_ddl(schemas.ARCHIVE_SCHEMA))
    reader = reader.option("basePath", folders.join_path(data_dir, LANDING_TABLE))
    return reader.parquet(*list_landed_partitions(spark, data_dir).values()).selectExpr(
        *schemas.ARCHIVE_SCHEMA
    )


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloaded CSV files, one row per file.

    The source is either a Parquet table or raw files in ``resale_downloads/snapshot_date=<day>/``.
    Raw files also get a ``file_name`` column, which is hashed to produce ``file_id``.
    """
    path = folders.join_path(data_dir, DOWNLOADS_TABLE)
    if _has_downloads_table(spark, data_dir):
        return read_table(spark, f"{path}.parquet", schemas.DOWNLOADS_SCHEMA)
    return as_downloads(read_files(spark, path))


def as_downloads(files: DataFrame) -> DataFrame:
    """Files from ``snapshot_date=<day>`` folders, in the shape of the packed table."""
    return files.select(
        xxhash64("file_name").alias("file_id"),
        "file_name",
        regexp_extract("file_name", SNAPSHOT_DATE_PATTERN, 1)
        .cast("date")
        .alias("snapshot_date"),
        *files.drop("file_name").columns,
    )


def read_download_pieces(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Read downloads for one day or all days. Raw files are split into pieces, so can be any size."""
    if _has_downloads_table(spark, data_dir):
        files = read_downloads(spark, data_dir)
        return files.filter(col("snapshot_date") == day) if day else files
    path = folders.join_path(
        data_dir, day_partition_path(DOWNLOADS_TABLE, day) if day else DOWNLOADS_TABLE
    )
    if day and day not in list_download_days(spark, data_dir):
        return read_downloads(spark, data_dir).limit(0)
    return as_downloads(read_pieces(spark, path))


def list_download_days(spark: SparkSession, data_dir: str) -> list[date]:
    """List the days that have downloads, oldest first."""
    if _has_downloads_table(spark, data_dir):
        return list_snapshot_days(read_downloads(spark, data_dir))
    path = folders.join_path(data_dir, DOWNLOADS_TABLE)
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"{data_dir} holds no downloads")
    return _list_partition_days(spark, path)


def read_town_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained town lookup table."""
    return _read_lookup(
        spark, folders.join_path(data_dir, "town_lookup"), schemas.TOWN_LOOKUP_SCHEMA
    )


def read_storey_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained storey band lookup table."""
    return _read_lookup(
        spark,
        folders.join_path(data_dir, "storey_lookup"),
        schemas.STOREY_LOOKUP_SCHEMA,
    )


def read_enquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read buyers' price enquiries."""
    return read_table(
        spark,
        folders.join_path(data_dir, "price_enquiries.parquet"),
        schemas.ENQUIRIES_SCHEMA,
    )


def list_snapshot_days(df: DataFrame) -> list[date]:
    """List the distinct ``snapshot_date`` values, oldest first."""
    return sorted(
        row.snapshot_date for row in df.select("snapshot_date").distinct().collect()
    )


def day_partition_path(table: str, day: date) -> str:
    """Return the path of a table's partition for ``day``."""
    return f"{table}/snapshot_date={day}"


def _read_lookup(spark: SparkSession, path: str, schema: dict[str, str]) -> DataFrame:
    if folders.exists(spark, f"{path}.csv"):
        # Read eagerly so that a malformed value fails the run before anything is overwritten.
        return checkpointed(read_typed_csv(spark, f"{path}.csv", schema))
    return read_table(spark, f"{path}.parquet", schema)


def _has_downloads_table(spark: SparkSession, data_dir: str) -> bool:
    return folders.exists(
        spark, folders.join_path(data_dir, f"{DOWNLOADS_TABLE}.parquet")
    )


def _list_partition_days(spark: SparkSession, table_dir: str) -> list[date]:
    return list(
        map(
            date.fromisoformat,
            folders.list_suffixes(spark, table_dir, "snapshot_date="),
        )
    )


def _get_latest_landed_day(spark: SparkSession, data_dir: str) -> date:
    """Return the date of the latest non-empty landed snapshot on or before the run day."""
    run_day = settings.run_day(spark)
    for day, partition_dir in reversed(list_landed_partitions(spark, data_dir).items()):
        if (
            day <= run_day
            and not read_table(spark, partition_dir, schemas.SNAPSHOT_SCHEMA).isEmpty()
        ):
            return day
    raise FileNotFoundError(f"{data_dir} holds no snapshots up to {run_day}")
