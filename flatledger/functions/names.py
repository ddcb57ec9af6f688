"""Normalise names so that common spelling variants compare equal."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    transform,
    trim,
    upper,
)

# Street name abbreviations and their expansions.
ABBREVIATIONS = {
    "AVE": "AVENUE",
    "CL": "CLOSE",
    "CRES": "CRESCENT",
    "DR": "DRIVE",
    "LN": "LANE",
    "PROM": "PROMENADE",
    "RD": "ROAD",
    "ST": "STREET",
    "TER": "TERRACE",
    "WK": "WALK",
}


def normalise_name(text: Column) -> Column:
    """Normalise text to upper-case alphanumeric words separated by single spaces; null if empty."""
    words = regexp_replace(upper(text), r"[^\p{L}\p{M}\p{N}]++", " ")
    return nullif(trim(words), lit(""))


def plain_street(text: Column) -> Column:
    """Normalise a street name, expanding abbreviations and dropping notes before ``|`` or after the name."""
    name = regexp_extract(substring_index(text, "|", -1), r"\A[^,(\r\n]*+", 0)
    map_entries = ", ".join(
        f"'{abbr}', '{expansion}'" for abbr, expansion in ABBREVIATIONS.items()
    )
    abbreviation_map = expr(f"map({map_entries})")
    words = split(normalise_name(name), " ")
    return array_join(
        transform(words, lambda word: coalesce(abbreviation_map[word], word)), " "
    )


def plain_block(text: Column) -> Column:
    """Normalise a block number, stripping leading zeros and any note after a ``|``."""
    return regexp_replace(
        normalise_name(substring_index(text, "|", 1)), r"\A0+(?=\d)", ""
    )


def storeys_named(storey_range: Column) -> Column:
    """Extract the storey numbers from a free-form range such as ``9-12``, ``12 to 09`` or ``GROUND``."""
    numeric_range = regexp_replace(storey_range, "(?i)ground", "1")
    return regexp_extract_all(numeric_range, lit(r"(?<!\d)\d{1,3}(?!\d)"), 0).cast(
        "array<int>"
    )
