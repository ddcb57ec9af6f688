"""Lookup joins that choose between a broadcast and a salted shuffle based on measured size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from flatledger import settings
from flatledger.operators.skew import build_hot_key_predicate
from flatledger.sources.workspace import Measured, measured


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with few rows per join key.

    The lookup is materialized once and measured. A small lookup is broadcast. A large one uses a
    shuffle join with salted hot keys: their rows are distributed across many tasks, and their
    lookup entries are replicated to each. Detecting hot keys requires a scan of ``df``, or of
    ``keys_from`` if a cheaper table has the same keys. ``how`` is ``inner`` or a left join type.
    """
    if not isinstance(lookup, Measured):
        lookup = measured(lookup)
    key_source_df = df if keys_from is None else keys_from
    is_hot = (
        None if lookup.fits_broadcast else build_hot_key_predicate(key_source_df, keys)
    )
    if is_hot is None:
        return _join_on(df, lookup.for_join(), keys, how, nulls_match)

    num_salts = when(is_hot, settings.shuffle_partitions(df.sparkSession)).otherwise(1)
    # Salt by partition ID because, unlike a random number, it is stable across task retries.
    salted_df = df.withColumn("salt", spark_partition_id() % num_salts)
    key_casts = {key: col(key).cast(df.schema[key].dataType) for key in keys}
    replicated_df = lookup.rows.withColumns(key_casts).withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return _join_on(
        salted_df, replicated_df.hint("merge"), [*keys, "salt"], how, nulls_match
    ).drop("salt")


def _join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    if not nulls_match:
        return left_df.join(right_df, list(keys), how)
    aliases = {key: f"matched_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
