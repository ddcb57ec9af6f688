"""Row identifiers derived from row content, since the source data has no primary key."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, md5

from flatledger.schemas import RAW_COLUMNS

SEPARATOR = "|"


def row_hash() -> Column:
    """Return the MD5 of the raw values joined by ``|``, treating nulls as empty strings.

    The hash is computed before type casting, so ``44`` and ``44.0`` hash differently.
    """
    return md5(concat_ws(SEPARATOR, *null_as_empty().values()))


def null_as_empty() -> dict[str, Column]:
    """Return the raw columns with nulls replaced by empty strings, as used for hashing."""
    return {name: expr(f"coalesce({name}, '')") for name in RAW_COLUMNS}


def may_have_hash_collision() -> Column:
    """Check whether a different raw row could produce the same hash input.

    This is possible when any value is null, is empty or contains ``|``.
    """
    conditions = (
        f"{name} IS NULL OR {name} = '' OR contains({name}, '{SEPARATOR}')"
        for name in RAW_COLUMNS
    )
    return expr(" OR ".join(conditions))


def unique_id() -> Column:
    """Build the id ``row_md5sum-row_counter``, stable across snapshots for a row's n-th copy."""
    return concat_ws("-", "row_md5sum", col("row_counter").cast("string"))


def pack_id(name: str) -> Column:
    """Pack a hash or id into binary at about half the size, as hex compresses poorly in shuffles.

    The first byte flags whether 32 leading hex digits were packed, so any string round-trips.
    """
    raw_bytes = f"binary({name})"
    packed = f"concat(X'01', unhex(left({name}, 32)), substr({raw_bytes}, 33))"
    return expr(
        f"IF({name} RLIKE '^[0-9a-f]{{32}}', {packed}, concat(X'00', {raw_bytes}))"
    )


def unpack_id(name: str) -> Column:
    """Decode a value produced by :func:`pack_id` back to the original string."""
    unpacked = f"lower(hex(substr({name}, 2, 16))) || string(substr({name}, 18))"
    return expr(
        f"IF(substr({name}, 1, 1) = X'01', {unpacked}, string(substr({name}, 2)))"
    )
