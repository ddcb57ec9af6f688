"""Settings read from the Spark session config, so every job can be tuned with ``--conf``."""

from datetime import date

from pyspark.sql import SparkSession

RUN_DAY_KEY = "spark.flatledger.runDay"
HOT_KEY_ROWS_KEY = "spark.flatledger.hotKeyRows"
BROADCAST_BYTES_KEY = "spark.flatledger.broadcastBytes"
LARGE_TABLE_ROWS_KEY = "spark.flatledger.largeTableRows"

CALENDAR_START = date(2017, 1, 1)
DEFAULT_RUN_DAY = date(2025, 6, 30)


def run_day(spark: SparkSession) -> date:
    """Return the calendar end date, read from config instead of the clock for reproducibility."""
    return date.fromisoformat(spark.conf.get(RUN_DAY_KEY, DEFAULT_RUN_DAY.isoformat()))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_KEY, "50000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured table size, in bytes, for a broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 1024 * 1024)))


def large_table_rows(spark: SparkSession) -> int:
    """Return the row count above which a table is worth profiling before a shuffle."""
    return int(spark.conf.get(LARGE_TABLE_ROWS_KEY, "1000000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which is also the number of tasks per hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
