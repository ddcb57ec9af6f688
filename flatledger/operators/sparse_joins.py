"""Join wide rows to a lookup with a low match rate, shuffling only the rows that may match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from flatledger import settings
from flatledger.operators.joins import join_lookup
from flatledger.sources.workspace import BYTES_PER_FIELD, Measured, measured

BITS_PER_WORD = 64
BITS_PER_ENTRY = 32


def split_by_keys(
    df: DataFrame, lookup: Measured, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible ``lookup`` matches and definite non-matches without shuffling it.

    A lookup that is too large to broadcast is reduced to a bitmap of key hashes, capped at the
    broadcast limit. If it has more entries than the bitmap has bits, every row is a candidate.
    """
    if lookup.fits_broadcast:
        lookup_df = lookup.for_join()
        return df.join(lookup_df, join_key, "left_semi"), df.join(
            lookup_df, join_key, "left_anti"
        )
    max_words = settings.broadcast_bytes(df.sparkSession) // (2 * BYTES_PER_FIELD)
    num_words = min(max_words, lookup.count * BITS_PER_ENTRY // BITS_PER_WORD + 1)
    if num_words * BITS_PER_WORD < lookup.count:
        return df, df.filter(lit(False))

    key_hash = xxhash64(col(join_key).cast(df.schema[join_key].dataType))
    word_index = pmod(shiftright(key_hash, 6), lit(num_words)).alias("bitmap_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = measured(
        lookup.rows.groupBy(word_index).agg(bit_or(bit_mask).alias("bitmap_bits"))
    )
    probed_df = df.select("*", word_index).join(
        bitmap.for_join(), "bitmap_word", "left"
    )
    is_bit_set = zeroifnull("bitmap_bits").bitwiseAND(bit_mask) != 0
    return probed_df.filter(is_bit_set).select(*df.columns), probed_df.filter(
        ~is_bit_set
    ).select(*df.columns)


def join_sparse(
    df: DataFrame,
    lookup: Measured,
    join_key: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return the same result as ``join_lookup`` while minimizing the shuffle of wide rows.

    If the lookup cannot be broadcast, only candidate matches go through the exact join.
    """
    if lookup.fits_broadcast:
        return join_lookup(df, lookup, [join_key], how)
    candidates_df, unmatched_df = split_by_keys(df, lookup, join_key)
    joined_df = join_lookup(candidates_df, lookup, [join_key], how, keys_from=keys_from)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
