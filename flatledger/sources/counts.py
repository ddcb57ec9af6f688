"""Incremental counts that grow with the data, bucketed so that aggregation needs no shuffle."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flatledger import settings
from flatledger.operators.skew import build_hot_key_predicate
from flatledger.schemas import to_ddl
from flatledger.sources import folders
from flatledger.sources.tables import COMPRESSION
from flatledger.sources.versions import Versions

BUCKETS_MARKER = "_buckets-"


@dataclass(frozen=True)
class CountTable:
    """A table of row counts (``copies``) per combination of ``keys``, bucketed by the first key.

    Each load is a directory of bucket files committed by a rename, so only new rows are shuffled.
    Loads are compacted into one when there are more than ``max_loads``. Labels must sort in load
    order. The bucket count is fixed by the first session that uses the table.
    """

    spark: SparkSession
    path: str
    keys: dict[str, str]
    max_loads: int = 16

    def label(self) -> str:
        """Return the label of the latest load, or an empty string if there is none."""
        return max(self._loads(), default="")

    def add(self, df: DataFrame, label: str) -> None:
        """Append the counts for ``df``, unless this or a later label is already loaded."""
        if label <= self.label():
            return
        with folders.temporary_path(
            self.spark, f"{self.path}.incoming-"
        ) as staging_path:
            self._save(self._counted(df).write, staging_path)
            folders.move(
                self.spark,
                staging_path,
                folders.join_path(self._current(), f"load={label}"),
            )
        if len(self._loads()) > self.max_loads:
            self._replace(self.totals(), label)

    def restart(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with the counts for ``df``. A failure preserves the old counts."""
        self._replace(self._counted(df), label)

    def totals(self, key_filter: DataFrame | None = None) -> DataFrame:
        """Sum ``copies`` per key, optionally semi-joining to ``key_filter`` on the first key."""
        qualified_path = folders.qualify_path(self.spark, self._current())
        location = qualified_path.replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_name() as name:
            self.spark.sql(
                f"""CREATE TABLE {name} ({to_ddl(self.keys)}, copies bigint) USING parquet
                OPTIONS (recursiveFileLookup true) LOCATION '{location}'
                CLUSTERED BY ({self._first_key}) INTO {self._buckets} BUCKETS"""
            )
            partial_counts = self.spark.table(name)
        if key_filter is not None:
            partial_counts = partial_counts.join(
                key_filter, self._first_key, "left_semi"
            )
        return partial_counts.groupBy(*self.keys).agg(F.sum("copies").alias("copies"))

    @property
    def _first_key(self) -> str:
        return next(iter(self.keys))

    @cached_property
    def _buckets(self) -> int:
        if marker_values := folders.list_suffixes(
            self.spark, self.path, BUCKETS_MARKER
        ):
            return int(marker_values[0])
        num_buckets = settings.shuffle_partitions(self.spark)
        folders.touch(
            self.spark, folders.join_path(self.path, f"{BUCKETS_MARKER}{num_buckets}")
        )
        return num_buckets

    def _current(self) -> str:
        return Versions.at(self.spark, self.path).current

    def _loads(self) -> list[str]:
        return folders.list_suffixes(self.spark, self._current(), "load=")

    def _counted(self, df: DataFrame) -> DataFrame:
        """Repartition by bucket and count. Only hot keys are pre-aggregated before the shuffle."""
        partial_counts = df.select(*self.keys, lit(1).cast("bigint").alias("copies"))
        total = F.sum("copies").alias("copies")
        if (is_hot := build_hot_key_predicate(df, [self._first_key])) is not None:
            partial_counts = partial_counts.filter(~is_hot).union(
                partial_counts.filter(is_hot).groupBy(*self.keys).agg(total)
            )
        return (
            partial_counts.repartition(self._buckets, self._first_key)
            .groupBy(*self.keys)
            .agg(total)
        )

    def _replace(self, counts: DataFrame, label: str) -> None:
        writer = counts.withColumn("load", lit(label)).write.partitionBy("load")
        Versions.at(self.spark, self.path).succeed(partial(self._save, writer))

    def _save(self, writer: DataFrameWriter, output_path: str) -> None:
        location = folders.qualify_path(self.spark, output_path)
        writer = writer.option("compression", COMPRESSION)
        with self._catalog_name() as name:
            writer.bucketBy(self._buckets, self._first_key).saveAsTable(
                name,
                "parquet",
                "overwrite",
                path=location,
                partitionOverwriteMode="static",
            )

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark stores bucketing metadata only in the catalog.

        The table is external, so dropping it on exit leaves the data files in place.
        """
        name = f"flatledger_counts_{uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
