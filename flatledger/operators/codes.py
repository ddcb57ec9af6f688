"""Dictionary-encode frequent values to reduce shuffle size.

Parquet stores a town or a month in a few bits, but a shuffle serializes the full value in every
row. Large tables are therefore encoded with surrogate keys before a shuffle and decoded after it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import DateType, NumericType, StringType, StructField

from flatledger import settings
from flatledger.operators.joins import join_lookup
from flatledger.operators.projection import with_columns_no_inline
from flatledger.sources.workspace import (
    BYTES_PER_FIELD,
    Measured,
    checkpointed,
    measured,
)

SAMPLE_FRACTION = 0.025
MIN_SAMPLED_ROWS = 20_000
MAX_SAMPLED_ROWS = 2_000_000
MAX_VALUE_BYTES = 100
BITS_PER_WORD = 63
MAX_CODE_BITS = 18
# Dictionaries up to this bit width share one broadcast; a larger one would slow all their lookups.
SHORT_CODE_BITS = 13
# Approximate size that an unencoded value adds to a shuffled row.
UNENCODED_VALUE_BITS = 128
BYTES_PER_ENTRY = 3 * BYTES_PER_FIELD


class BitField(NamedTuple):
    """The position and width of one column's code within a 64-bit ``word`` column."""

    word: str
    shift: int
    bits: int


@dataclass(frozen=True)
class Codebook:
    """Per-column dictionaries of frequent values.

    ``lists`` holds them as one row of arrays for decoding, and ``entries`` as lookup tables for
    encoding. They are built from a sample. Values not in a dictionary pass through unencoded, so
    sampling affects only a row's size, never its content. Two encoded rows are equal if and only
    if the original rows are equal.
    """

    slots: Mapping[str, BitField] = field(default_factory=dict)
    lists: DataFrame | None = None
    entries: Mapping[str, Measured] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, count: int | None = None) -> "Codebook":
        """Build a codebook in one pass over about ``count`` rows. Small tables get an empty one.

        Larger tables have more distinct values (such as streets), so the sample and the
        dictionaries grow with the table, up to a limit.
        """
        count = df.count() if count is None else count
        encodable_types = StringType | NumericType | DateType
        fields = [
            column
            for column in df.schema
            if isinstance(column.dataType, encodable_types)
        ]
        if not fields or count <= settings.large_table_rows(df.sparkSession):
            return cls()
        sample_size = min(
            count, MAX_SAMPLED_ROWS, max(MIN_SAMPLED_ROWS, count * SAMPLE_FRACTION)
        )
        ranked_df = checkpointed(
            _rank_frequent_values(
                df.sample(fraction=sample_size / count, seed=0), fields
            )
        )
        widths = _choose_bit_widths(ranked_df, sample_size)
        if not widths:
            return cls()
        dictionaries_df = ranked_df.select(
            *(
                F.slice(f"{name}.item", 1, 2**bits - 1).alias(name)
                for name, bits in widths.items()
            )
        )
        narrow_cols = [name for name, bits in widths.items() if bits <= SHORT_CODE_BITS]
        entries = {}
        for names in filter(
            None, [narrow_cols, *([name] for name in widths if name not in narrow_cols)]
        ):
            entries |= dict.fromkeys(
                names, measured(_build_dictionary_entries(dictionaries_df, names))
            )
        return cls(_allocate_bit_fields(widths), dictionaries_df, entries)

    @property
    def words(self) -> list[str]:
        """The names of the bit-packed columns that :meth:`encoded` adds."""
        return sorted({slot.word for slot in self.slots.values()})

    def encoded(self, df: DataFrame) -> DataFrame:
        """Replace dictionary values with null and pack their codes into :attr:`words`."""
        if not self.slots:
            return df
        encoded_df = df.withColumns(dict.fromkeys(self.words, lit(0).cast("bigint")))
        for index, (name, (word, shift, _)) in enumerate(self.slots.items()):
            in_dictionary = f"listed_text = string({name})"
            code = expr(f"IF({in_dictionary}, bigint(listed_at) + 1, 0)")
            join_condition = expr(f"listed_key = {_dictionary_key(name, index)}")
            joined_df = encoded_df.join(
                self.entries[name].for_join(), join_condition, "left"
            )
            encoded_df = (
                with_columns_no_inline(
                    joined_df, **{word: col(word) + shiftleft(code, shift)}
                )
                .withColumn(name, expr(f"IF({in_dictionary}, NULL, {name})"))
                .select(*df.columns, *self.words)
            )
        return encoded_df

    def decoded(self, df: DataFrame) -> DataFrame:
        """Reverse :meth:`encoded`, preserving partitioning and row order."""
        if not self.slots:
            return df
        decoded_cols = {}
        for name, (word, shift, bits) in self.slots.items():
            code = shiftright(word, shift).bitwiseAND(2**bits - 1).cast("int")
            decoded_cols[name] = coalesce(
                name, get(self.lists.select(name).scalar(), code - 1)
            )
        return df.withColumns(decoded_cols).drop(*self.words)


def join_dictionary_encoded(
    df: DataFrame,
    lookup: Measured,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    values_from: DataFrame | None = None,
) -> DataFrame:
    """Run ``join_lookup``, dictionary-encoding ``df`` if the join requires a shuffle.

    ``values_from`` is a table with the same keys and similar values that is cheaper to scan.
    """
    source_df = df if values_from is None else values_from
    shared_cols = [
        name for name, dtype in source_df.dtypes if (name, dtype) in df.dtypes
    ]
    codebook = (
        Codebook()
        if lookup.fits_broadcast
        else Codebook.of(source_df.select(*shared_cols).drop(*keys))
    )
    return codebook.decoded(
        join_lookup(codebook.encoded(df), lookup, keys, how, nulls_match, source_df)
    )


def _encodable_value(column: StructField) -> Column:
    value = col(column.name)
    # 0.0 and -0.0 compare equal but have different string forms, so neither can be encoded.
    is_text = isinstance(column.dataType, StringType | DateType)
    is_encodable = (
        octet_length(value.cast("string")) <= MAX_VALUE_BYTES if is_text else value != 0
    )
    return when(is_encodable, value).alias(column.name)


def _rank_frequent_values(
    sample_df: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Return one row with an array of repeated values per column, most frequent first."""
    names = [column.name for column in fields]
    item_exprs = {
        name: f"nvl2({name}, struct(times_seen, {name} AS item), NULL)"
        for name in names
    }
    return (
        sample_df.select(*map(_encodable_value, fields))
        .groupingSets([[name] for name in names], *names)
        .agg(F.count("*").alias("times_seen"))
        .filter("times_seen > 1")
        .selectExpr(
            *(
                f"sort_array(collect_list({item_exprs[name]}), false) {name}"
                for name in names
            )
        )
    )


def _choose_bit_widths(ranked_df: DataFrame, sample_size: float) -> dict[str, int]:
    """Choose per-column bit widths that minimize row size, subject to the broadcast size limit.

    Each extra bit doubles a dictionary's capacity but adds to the size of every row.
    """
    stats_exprs = (f"""transform(sequence(0, {MAX_CODE_BITS}), code_bits -> aggregate(
                slice({name}, 1, shiftleft(1, code_bits) - 1), struct(0L AS repeats, 0L AS size),
                (total, entry) -> struct(
                    total.repeats + entry.times_seen - 1 AS repeats,
                    total.size + {BYTES_PER_ENTRY} + octet_length(string(entry.item)) AS size)
            )) AS {name}""" for name in ranked_df.columns)
    stats_by_column = ranked_df.selectExpr(*stats_exprs).first().asDict()
    widths = {}
    for name, width_stats in stats_by_column.items():
        savings = [
            UNENCODED_VALUE_BITS * stats.repeats - bits * sample_size
            for bits, stats in enumerate(width_stats)
        ]
        widths[name] = savings.index(max(savings))

    def dictionary_bytes(name: str) -> int:
        return stats_by_column[name][widths[name]].size

    broadcast_limit = max(settings.broadcast_bytes(ranked_df.sparkSession), 0)
    while sum(map(dictionary_bytes, widths)) > broadcast_limit:
        widths[max(widths, key=dictionary_bytes)] -= 1
    return {name: bits for name, bits in widths.items() if bits}


def _dictionary_key(value_expr: str, column_index: int) -> str:
    """Build SQL for a lookup key namespaced by column, so columns can share one broadcast."""
    return f"hash({value_expr}) + {column_index << 32}L"


def _build_dictionary_entries(
    dictionaries_df: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Build one lookup entry per key. On a hash collision, the later value stays unencoded."""
    entries_sql = ", ".join(
        f"""transform({name}, (item, nth) -> named_struct('listed_key', {_dictionary_key("item", index)},
                'listed_at', nth, 'listed_text', string(item)))"""
        for index, name in enumerate(dictionaries_df.columns)
        if name in names
    )
    return (
        dictionaries_df.selectExpr(f"inline(concat({entries_sql}))")
        .groupBy("listed_key")
        .agg(F.min(struct("listed_at", "listed_text")).alias("entry"))
        .select("listed_key", "entry.*")
    )


def _allocate_bit_fields(widths: Mapping[str, int]) -> dict[str, BitField]:
    slots, word_index, shift = {}, 0, 0
    for name, bits in widths.items():
        if shift + bits > BITS_PER_WORD:
            word_index, shift = word_index + 1, 0
        slots[name] = BitField(f"codes_{word_index}", shift, bits)
        shift += bits
    return slots
