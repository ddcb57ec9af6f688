"""Assign sequence numbers to duplicate rows at any scale.

Duplicates of a frequent row are counted before the shuffle and expanded again after it, so even a
billion are shuffled as one row per task. No window function runs over the individual duplicates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from flatledger import settings
from flatledger.functions.identity import may_have_hash_collision, row_hash
from flatledger.operators.codes import Codebook
from flatledger.operators.projection import split_rows
from flatledger.operators.skew import (
    repartition_by_keys,
    build_hot_key_predicate,
    spread,
    task_count,
)
from flatledger.schemas import RAW_COLUMNS

# Sort order for numbering distinct rows that share a hash.
_LEADING_SORT_COLUMNS = ("month", "town", "block", "street_name")
DUPLICATE_SORT_COLUMNS = (
    *_LEADING_SORT_COLUMNS,
    *(name for name in RAW_COLUMNS if name not in _LEADING_SORT_COLUMNS),
)

RANGE_COLUMNS = (*RAW_COLUMNS, "row_md5sum", "first_counter", "last_counter")

# A second-stage aggregation. It receives the groups and their key columns, which it must preserve.
SummaryFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def per_distinct_row(
    rows: DataFrame,
    *aggregates: Column,
    keys: Sequence[str] = RAW_COLUMNS,
    count: int | None = None,
    detail: Sequence[str] = (),
    then: SummaryFunction | None = None,
) -> DataFrame:
    """Compute ``rows.groupBy(*keys).agg(*aggregates)`` for wide, high-cardinality keys.

    Spark's partial aggregation would buffer or spill each whole input split for little benefit.
    A large table is instead dictionary-encoded and repartitioned into tasks of bounded size. Only
    hot keys are aggregated map-side. ``rows`` is scanned more than once, and aggregates must not
    reference key columns.

    ``detail`` adds grouping columns that do not affect partitioning. All groups for a key are
    therefore co-located, and ``then`` can aggregate them further without another shuffle.
    """

    def aggregate_packed(packed_df: DataFrame) -> DataFrame:
        grouped_df = packed_df.groupBy("packed", *detail).agg(*aggregates)
        grouped_df = then(grouped_df, ["packed"]) if then else grouped_df
        return grouped_df.select("packed.*", *grouped_df.drop("packed").columns)

    spark = rows.sparkSession
    count = rows.count() if count is None else count
    if count <= settings.large_table_rows(spark):
        return aggregate_packed(_pack_keys(rows, keys))

    codebook = Codebook.of(rows.select(*keys), count)
    is_hot = build_hot_key_predicate(rows, keys, count)
    non_hot_df = rows if is_hot is None else rows.filter(~is_hot)
    encoded_df = _pack_keys(codebook.encoded(non_hot_df), [*keys, *codebook.words])
    repartitioned_df = encoded_df.repartition(task_count(spark, count), "packed")
    grouped_df = codebook.decoded(aggregate_packed(repartitioned_df))
    if is_hot is None:
        return grouped_df
    return grouped_df.unionByName(
        aggregate_packed(_pack_keys(rows.filter(is_hot), keys))
    )


def number_duplicates(
    histories_df: DataFrame, since: int = 0, count: int = 0
) -> DataFrame:
    """Return one raw row per ``row_md5sum`` and ``row_counter`` present in any snapshot.

    ``histories_df`` has each distinct raw row with its ``history``, an array of its occurrence
    counts per snapshot. The result is computed in a single pass and is equivalent to loading the
    snapshots sequentially, excluding rows present in the first ``since`` snapshots. Passing the
    total row ``count`` across all snapshots bounds task size however many rows may share a hash.
    """
    is_hot = array_max("history") > settings.hot_key_rows(histories_df.sparkSession)
    slow_path_df, fast_path_df = split_rows(
        histories_df, may_have_hash_collision() | is_hot
    )
    numbered_df = _explode_ranges(_unique_hash_ranges(fast_path_df, since))
    return numbered_df.unionByName(
        expand_counters(_shared_hash_ranges(slow_path_df, since, count))
    )


def build_counter_ranges(histories_df: DataFrame, count: int = 0) -> DataFrame:
    """Like :func:`number_duplicates`, but return ``first_counter`` to ``last_counter`` ranges."""
    slow_path_df, fast_path_df = split_rows(histories_df, may_have_hash_collision())
    return _unique_hash_ranges(fast_path_df, since=0).unionByName(
        _shared_hash_ranges(slow_path_df, since=0, count=count)
    )


def assign_new_counter_ranges(
    counts_df: DataFrame, snapshot: str, arrival: Sequence[str]
) -> DataFrame:
    """Add ``first_counter`` and ``last_counter``, the new counters each row adds to its hash.

    Within each ``snapshot``, duplicates of a ``row_md5sum`` are numbered from 1. Counters already
    assigned earlier in ``arrival`` order are excluded, and rows with no new counters are dropped.
    Input that is already partitioned by ``row_md5sum`` is not shuffled again.
    """
    sort_cols = [*arrival, *DUPLICATE_SORT_COLUMNS]
    snapshot_window = Window.partitionBy("row_md5sum", snapshot).orderBy(*sort_cols)
    hash_window = Window.partitionBy("row_md5sum").orderBy(*sort_cols)
    running_count = F.sum("copies").over(
        snapshot_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    previous_max = F.max("last_counter").over(
        hash_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        counts_df.withColumn("last_counter", running_count)
        .withColumn(
            "first_counter", greatest(expr("last_counter - copies"), previous_max) + 1
        )
        .filter("first_counter <= last_counter")
    )


def expand_counters(ranges_df: DataFrame) -> DataFrame:
    """Return one row per ``row_counter`` from ``first_counter`` to ``last_counter``."""
    chunk_size = settings.hot_key_rows(ranges_df.sparkSession)
    long_df, short_df = split_rows(
        ranges_df, expr("last_counter - first_counter") >= chunk_size
    )
    return _explode_ranges(short_df.unionByName(_split_and_repartition(long_df)))


def _pack_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the keys into one struct, which Spark groups about 25% faster than many columns."""
    return rows.withColumn("packed", struct(*keys)).drop(*keys)


def _unique_hash_ranges(histories_df: DataFrame, since: int) -> DataFrame:
    """Build counter ranges for rows with a unique hash, ending at each row's maximum count."""
    previous_max = coalesce(array_max(F.slice("history", 1, since)), lit(0))
    bounds = {"first_counter": previous_max + 1, "last_counter": array_max("history")}
    ranges_df = histories_df.withColumns({"row_md5sum": row_hash(), **bounds})
    return ranges_df.filter("first_counter <= last_counter").selectExpr(*RANGE_COLUMNS)


def _shared_hash_ranges(histories_df: DataFrame, since: int, count: int) -> DataFrame:
    """Build counter ranges for rows that may share a hash.

    Repartitioning before exploding the history shuffles each row once, not once per snapshot.
    """
    counts_df = (
        repartition_by_keys(
            histories_df.withColumn("row_md5sum", row_hash()), ["row_md5sum"], count
        )
        .selectExpr("*", "posexplode(history) AS (step, copies)")
        .filter("copies > 0")
    )
    ranges_df = assign_new_counter_ranges(counts_df, snapshot="step", arrival=["step"])
    return ranges_df.filter(col("step") >= since).selectExpr(*RANGE_COLUMNS)


def _split_and_repartition(ranges_df: DataFrame) -> DataFrame:
    """Split ranges into chunks and repartition them across the cluster."""
    chunk_size = settings.hot_key_rows(ranges_df.sparkSession)
    first = col("first_counter")
    last = col("last_counter")
    chunks_df = ranges_df.withColumn(
        "first_counter", explode(sequence(first, last, lit(chunk_size)))
    )
    return spread(
        chunks_df.withColumn("last_counter", least(last, first + (chunk_size - 1)))
    )


def _explode_ranges(ranges_df: DataFrame) -> DataFrame:
    counters = explode(sequence("first_counter", "last_counter"))
    return ranges_df.withColumn("row_counter", counters).drop(
        "first_counter", "last_counter"
    )
