"""Detect hot keys that cause data skew, and balance partition sizes."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from flatledger import settings
from flatledger.sources.workspace import Measured

MAX_HOT_KEYS = 10_000
SAMPLED_ROWS_PER_HOT_KEY = 50
MAX_TASK_GROWTH = 6


def build_hot_key_predicate(
    data: DataFrame | Measured, keys: Sequence[str], count: int | None = None
) -> Column | None:
    """Return a predicate matching all rows with a hot key, or None if there are no hot keys.

    Hot keys are detected by sampling. They only route rows between two exact code paths, so a
    missed key affects load balance but not correctness. Only the ``MAX_HOT_KEYS`` most frequent
    are selected, which limits any key beyond the cap to ``1 / MAX_HOT_KEYS`` of the table.

    If the row count is known from a ``Measured`` input or ``count``, a hot key must also have at
    least half as many rows as an average task.
    """
    df, count = (data.rows, data.count) if isinstance(data, Measured) else (data, count)
    threshold = settings.hot_key_rows(df.sparkSession)
    if count is not None:
        if count < threshold:
            return None
        rows_per_task = count // settings.shuffle_partitions(df.sparkSession)
        threshold = max(threshold, rows_per_task // 2)

    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys = (
        df.sample(fraction=fraction, seed=0)
        .groupBy(expr(f"{key_hash} AS fingerprint"))
        .count()
        .filter(col("count") >= threshold * fraction)
        .orderBy(desc("count"), "fingerprint")
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    if not hot_keys:
        return None
    hash_literals = ", ".join(f"{row.fingerprint}L" for row in hot_keys)
    return expr(f"{key_hash} IN ({hash_literals})")


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to process ``row_count`` rows with bounded task size.

    Above the bypass merge threshold, Spark sorts shuffle output and may spill all of it again.
    Tasks may grow by a factor of ``MAX_TASK_GROWTH`` before that threshold is exceeded.
    """
    target_tasks = ceil(2 * row_count / max(settings.large_table_rows(spark), 1))
    target_tasks = max(target_tasks, spark.sparkContext.defaultParallelism)
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return max(
        min(target_tasks, bypass_threshold), ceil(target_tasks / MAX_TASK_GROWTH)
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Hash-partition by ``keys``, keeping partition size bounded for up to ``count`` rows."""
    spark = df.sparkSession
    if count <= settings.large_table_rows(spark):
        return df.repartition(*keys)
    return df.repartition(task_count(spark, count), *keys)


def spread(df: DataFrame) -> DataFrame:
    """Repartition round-robin before a step with high fan-out.

    Spark sizes tasks by their input, so it would otherwise run that step with too few tasks.
    """
    return df.repartition(settings.shuffle_partitions(df.sparkSession))
