"""Parquet tables with three write patterns: full overwrite, append-only loads and upsert by key."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, spark_partition_id, xxhash64

from flatledger import settings
from flatledger.operators.skew import task_count
from flatledger.schemas import to_ddl
from flatledger.sources import folders
from flatledger.sources.inputs import read_table
from flatledger.sources.versions import Versions
from flatledger.sources.workspace import get_checkpoint_dir

EMPTY_LOAD = "none"
ROLLBACK_PREFIX = "_withdrawn-"
# Hex IDs make up most of a table's size. Zstandard compresses them by half, which Snappy cannot.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Store:
    """The root directory for a job's tables, with one subdirectory per table."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, target: str | None) -> "Store":
        """Return the store at ``target``, defaulting to a new one in the checkpoint directory."""
        if target is None:
            target = folders.join_path(
                get_checkpoint_dir(spark), f"flatledger-{uuid4().hex}"
            )
        return cls(spark, str(target))

    def path(self, *parts: str) -> str:
        """Return a path under the store's root directory."""
        return folders.join_path(self.folder, *parts)

    def current(self, name: str, *parts: str) -> str:
        """Return the Parquet directory of a table's current version, or a path within it."""
        return folders.join_path(
            Versions.at(self.spark, self.path(name)).current, *parts
        )

    def has(self, name: str, *parts: str) -> bool:
        """Return whether a table, or a file within it, exists."""
        return folders.exists(self.spark, self.current(name, *parts))

    def read(self, name: str, schema: dict[str, str]) -> DataFrame:
        """Read a table. The DataFrame remains valid until the table is replaced twice."""
        return read_table(self.spark, self.current(name), schema)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str = COMPRESSION,
    ) -> DataFrame:
        """Overwrite a table and read it back. A failed write leaves the previous version intact."""
        writer = (
            _build_writer(rows, compression)
            .mode("overwrite")
            .partitionBy(*partition_by)
        )
        version_dir = Versions.at(self.spark, self.path(name)).succeed(writer.parquet)
        return read_table(self.spark, version_dir, dict(rows.dtypes))


@dataclass(frozen=True)
class LoadedTable:
    """An append-only table with one ``load=<label>`` partition per load.

    Each load is written to a staging directory and then renamed into the table, so readers never
    see a partial load. Labels sort in load order.
    """

    spark: SparkSession
    path: str
    columns: dict[str, str]

    def current(self) -> str:
        """Return the Parquet directory of the current version."""
        return Versions.at(self.spark, self.path).current

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return folders.exists(self.spark, self.current())

    def create_if_absent(self) -> None:
        """Initialize a missing table with its schema, so any Parquet reader can open it while empty."""
        if not self.exists():
            self.append(empty_dataframe(self.spark, self.columns), EMPTY_LOAD)

    def loads(self) -> list[str]:
        """List the labels of the committed loads, oldest first."""
        labels = folders.list_suffixes(self.spark, self.current(), "load=")
        return [label for label in labels if label != EMPTY_LOAD]

    def read(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Read the given loads, defaulting to all currently committed loads."""
        return self.read_labelled(loads).drop("load")

    def read_load(self, load: str) -> DataFrame:
        """Read a single load, returning an empty DataFrame if it has no partition."""
        return self.read(
            [load] if folders.exists(self.spark, self._folder(load)) else []
        )

    def read_labelled(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but include the ``load`` partition column."""
        schema = {**self.columns, "load": "string"}
        base_path, loads = self.current(), self.loads() if loads is None else loads
        paths = [folders.join_path(base_path, f"load={load}") for load in loads]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(to_ddl(schema))
            .option("basePath", base_path)
            .parquet(*paths)
        )

    def append(self, rows: DataFrame, load: str) -> int:
        """Append a load and return the number of rows written. Empty or existing loads are skipped."""
        if folders.exists(self.spark, self._folder(load)):
            return 0
        return self._write(rows, load, self.current())

    def publish(self, staging_dir: str, load: str, version: str | None = None) -> None:
        """Move a fully written load into the table, or into a pending ``version`` directory."""
        folders.move(
            self.spark,
            staging_dir,
            folders.join_path(version or self.current(), f"load={load}"),
        )

    def replace(self, rows: DataFrame, load: str) -> None:
        """Overwrite the table with a single load. A failed write leaves the existing loads intact."""

        def write_version(version_dir: str) -> None:
            # Use partitionBy only to clear the directory: Spark would sort real rows by a constant label.
            empty_df = empty_dataframe(self.spark, {**self.columns, "load": "string"})
            _build_writer(empty_df).mode("overwrite").partitionBy("load").parquet(
                version_dir
            )
            self._write(rows, load, version_dir)

        Versions.at(self.spark, self.path).succeed(write_version)

    def withdraw(self, load: str) -> None:
        """Roll back a load by moving its files to a directory that readers ignore."""
        rollback_dir = folders.join_path(self.current(), f"{ROLLBACK_PREFIX}{load}")
        folders.move(
            self.spark, self._folder(load), folders.join_path(rollback_dir, "rows")
        )

    def withdrawn_loads(self) -> dict[str, DataFrame]:
        """Return the rolled-back loads that have not been reloaded, keyed by label."""
        prefix = folders.join_path(self.current(), ROLLBACK_PREFIX)
        return {
            load: read_table(
                self.spark, folders.join_path(f"{prefix}{load}", "rows"), self.columns
            )
            for load in folders.list_suffixes(
                self.spark, self.current(), ROLLBACK_PREFIX
            )
            if load not in self.loads()
        }

    def _write(self, rows: DataFrame, load: str, version_dir: str) -> int:
        observation = Observation()
        observed_df = rows.selectExpr(*self.columns).observe(
            observation, F.count("*").alias("rows")
        )
        with folders.temporary_path(
            self.spark, f"{self.path}.incoming-"
        ) as staging_dir:
            _build_writer(observed_df).parquet(staging_dir)
            row_count = observation.get["rows"]
            if row_count or load == EMPTY_LOAD:
                self.publish(staging_dir, load, version_dir)
        return row_count

    def _folder(self, load: str) -> str:
        return folders.join_path(self.current(), f"load={load}")


@dataclass(frozen=True)
class MutableTable:
    """A copy-on-write table. Each labelled version is derived from the previous one."""

    spark: SparkSession
    path: str
    columns: dict[str, str]

    def version(self) -> str:
        """Return the current version label, or an empty string before the first write."""
        return Versions.at(self.spark, self.path).label

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame remains valid until the table is updated twice."""
        versions = Versions.at(self.spark, self.path)
        if not versions.label:
            return empty_dataframe(self.spark, self.columns)
        return read_table(self.spark, versions.current, self.columns)

    def update(self, rows: DataFrame, version: str) -> None:
        """Overwrite the table with ``rows``, unless it is already at ``version`` or later."""
        if version > self.version():
            self._write(rows, version)

    def upsert(self, updates: DataFrame, keys: Sequence[str], version: str) -> None:
        """Upsert ``updates``, matching on ``keys`` with null-safe equality.

        Reapplying the current version is idempotent. It is not skipped, because a stateful
        streaming query requires every micro-batch to be fully consumed.
        """
        if version >= self.version():
            old_df = self.read().withColumn("age", lit(1))
            new_df = updates.withColumn("age", lit(0))
            row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("age"))
            self._write(
                new_df.unionByName(old_df)
                .withColumn("nth", row_number)
                .filter("nth = 1"),
                version,
            )

    def _write(self, rows: DataFrame, version: str) -> None:
        writer = _build_writer(rows.selectExpr(*self.columns)).mode("overwrite")
        Versions.at(self.spark, self.path).succeed(writer.parquet, version)


def empty_dataframe(spark: SparkSession, schema: dict[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins to it are optimized away."""
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


@contextmanager
def stored_meanwhile(rows: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` until the block exits, using Parquet as it is far smaller than a checkpoint."""
    with folders.temporary_path(rows.sparkSession, prefix) as path:
        _build_writer(rows).parquet(path)
        yield read_table(rows.sparkSession, path, dict(rows.dtypes))


def sort_by_date(rows: DataFrame, dates_from: DataFrame | None = None) -> DataFrame:
    """Range-partition and sort by ``date``, so each file covers few months and allows data skipping.

    Dates are calendar months, so cardinality is low. Rows are counted per month, using ``dates_from``
    if a cheaper table has the same dates. Each month gets a range of row offsets and each partition
    an equal share of all offsets. Unlike sampling, this avoids computing the other columns twice.
    A skewed month spans several partitions, and a row gets the same offset when a task is retried.
    Large tables get more partitions rather than larger ones, to keep the sort from spilling.
    """
    spark = rows.sparkSession
    date_counts = sorted(
        (rows if dates_from is None else dates_from).groupBy("date").count().collect()
    )
    if not date_counts:
        return rows
    *start_offsets, total_rows = accumulate(
        (count for _, count in date_counts), initial=0
    )
    num_partitions = min(
        settings.shuffle_partitions(spark),
        ceil(2 * total_rows / settings.hot_key_rows(spark)),
    )
    if total_rows > settings.large_table_rows(spark):
        num_partitions = task_count(spark, total_rows)
    ranges_sql = ", ".join(
        f"DATE'{day}', struct({start}L AS start, {count}L AS count)"
        for (day, count), start in zip(date_counts, start_offsets, strict=True)
    )
    row_range = expr(f"map({ranges_sql})")[col("date")]
    offset = pmod(xxhash64(spark_partition_id(), *rows.columns), row_range["count"])
    return (
        rows.withColumn(
            "task",
            ((row_range["start"] + offset) / total_rows * num_partitions).cast("int"),
        )
        .repartitionById(num_partitions, "task")
        .drop("task")
        .sortWithinPartitions("date")
    )


def _build_writer(rows: DataFrame, compression: str = COMPRESSION) -> DataFrameWriter:
    return rows.write.options(compression=compression, partitionOverwriteMode="static")
