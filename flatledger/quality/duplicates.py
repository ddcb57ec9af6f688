"""Reports on duplicate sales and hash collisions in the content-based row identity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, octet_length, when

from flatledger.functions.identity import (
    may_have_hash_collision,
    null_as_empty,
    row_hash,
)
from flatledger.functions.parsing import parse_numeric_columns
from flatledger.operators.copies import per_distinct_row
from flatledger.operators.projection import with_columns_no_inline
from flatledger.sales import filter_not_null
from flatledger.schemas import NUMBER_TYPES
from flatledger.sources.inputs import read_archive, read_snapshot
from flatledger.sources.workspace import checkpointed


def repeated_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows in the current snapshot. The load treats each as a separate sale."""
    duplicate_count = count("*").alias("copies")
    return per_distinct_row(read_snapshot(spark, data_dir), duplicate_count).filter(
        "copies > 1"
    )


def respelt_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that received multiple IDs because of inconsistent number formatting.

    The main table counts an area of ``93`` that became ``93.00`` as two sales. ``spellings`` is the
    number of variants across all snapshots.
    """
    variants = per_distinct_row(_read_all_snapshots(spark, data_dir), count("*"))
    parsed = checkpointed(
        filter_not_null(
            with_columns_no_inline(variants, **parse_numeric_columns()), *NUMBER_TYPES
        )
    )
    return per_distinct_row(parsed, count("*").alias("spellings")).filter(
        "spellings > 1"
    )


def identity_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hash collisions between distinct raw rows, which a merge would treat as duplicates.

    ``cause`` is ``null_or_empty`` if the rows differ only in null versus empty values, otherwise
    ``separator``. Only rows with a null, empty or ``|`` value can collide, so the rest are
    filtered out at the scan.
    """
    # Treating null as empty, rows with the same hash are equal iff their field lengths match.
    field_lengths = array(*(octet_length(value) for value in null_as_empty().values()))
    cause = when(
        F.min(field_lengths) == F.max(field_lengths), "null_or_empty"
    ).otherwise("separator")
    return (
        _read_all_snapshots(spark, data_dir)
        .filter(may_have_hash_collision())
        .distinct()
        .groupBy(row_hash().alias("row_md5sum"))
        .agg(count("*").alias("variants"), cause.alias("cause"))
        .filter("variants > 1")
    )


def _read_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = read_archive(spark, data_dir).drop("snapshot_date")
    return archive.unionByName(read_snapshot(spark, data_dir))
