"""Fuzzy-match names within an edit distance of two, without comparing all pairs in a group.

Each name is split into four segments. Two edits leave at least two segments intact, so a matching
name contains both at nearly the same positions. Only names sharing such a signature are compared.
This is the pigeonhole filter of Pass-Join (Li, Deng, Wang and Feng, VLDB 2011), with one extra
segment.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    explode,
    expr,
    least,
    left,
    length,
    levenshtein,
    trim,
    upper,
    xxhash64,
)

from flatledger.operators.joins import join_lookup
from flatledger.operators.skew import spread
from flatledger.sources.workspace import checkpointed, measured

MAX_EDITS = 2
SEGMENTS = 4
# Skip pairwise comparison for signatures with more names than this per character of name length.
CROWD_PER_CHARACTER = 4


def normalize_name(text: Column | str) -> Column:
    """Convert to upper case and trim leading and trailing spaces."""
    return trim(upper(text))


def find_fuzzy_matches(names_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return pairs of rows whose ``name`` values are within two edits, with their ``distance``.

    ``reference_df`` holds the names to match against. A pair appears once per shared signature.
    """
    probes_df = _build_signatures(names_df, [], range(-MAX_EDITS, MAX_EDITS + 1))
    index_df = _build_signatures(reference_df, []).withColumnRenamed(
        "name", "known_name"
    )
    return (
        join_lookup(probes_df, index_df, ["signature"], "inner")
        .withColumn("distance", levenshtein("name", "known_name", MAX_EDITS))
        .filter("distance >= 0")
        .drop("signature")
    )


def build_fuzzy_edges(names_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build enough edges (``a``, ``b``) to connect all fuzzy-matching names within each group.

    ``names_df`` holds ``keys``, ``name`` and the name's ``node``; it is scanned more than once.
    When so many names share a signature that pairwise comparison would cost more than enumerating
    their edit patterns, they are joined on those patterns instead. The work per name is therefore
    bounded by its length alone.
    """
    index_df = _build_signatures(names_df, keys)
    probes_df = _build_signatures(names_df, keys, range(MAX_EDITS + 1))
    hot_signatures = measured(
        index_df.groupBy("signature")
        .agg(
            count("*").alias("names"),
            F.max(length("name")).cast("bigint").alias("length"),
        )
        .filter(col("names") > CROWD_PER_CHARACTER * (col("length") + 1))
        .select("signature")
    )
    if not hot_signatures.count:
        return _build_edit_distance_edges(probes_df, index_df, keys)
    non_hot_dfs = [
        join_lookup(df, hot_signatures, ["signature"], "left_anti")
        for df in (probes_df, index_df)
    ]
    hot_df = join_lookup(probes_df, hot_signatures, ["signature"], "left_semi").drop(
        "signature"
    )
    pattern_edges_df = _build_pattern_edges(
        checkpointed(spread(hot_df.distinct())), keys
    )
    return _build_edit_distance_edges(*non_hot_dfs, keys).unionByName(pattern_edges_df)


def _enumerate_edit_layouts(
    length_deltas: Sequence[int] | None,
) -> list[tuple[int, int, int, int]]:
    """List layouts as (first edited segment, second edited segment, length delta, middle shift).

    Without ``length_deltas``, return the layouts of an unedited name. Otherwise, return those
    under which it could be an edited form of a name that is shorter by each delta. Edits within a
    single segment are covered by a pair of adjacent segments, which has no middle text to shift.
    """
    return [
        (first, second, length_delta, shift)
        for first, second in combinations(range(SEGMENTS), 2)
        for length_delta in length_deltas or [0]
        for shift in ((-1, 0, 1) if length_deltas and second > first + 1 else (0,))
        if second == first + 1 or abs(length_delta - shift) <= 1
    ]


def _build_signatures(
    names_df: DataFrame, keys: Sequence[str], length_deltas: Sequence[int] | None = None
) -> DataFrame:
    """Emit each name once per layout, with a hash of its group keys and unedited text."""
    layouts = ", ".join(
        f"struct{layout}" for layout in _enumerate_edit_layouts(length_deltas)
    )
    base_length = "(length(name) - growth)"

    def offset(segment: str) -> str:
        return f"int({base_length} * ({segment}) div {SEGMENTS})"

    prefix = f"left(name, {offset('first')})"
    middle = f"substr(name, {offset('first + 1')} + shift + 1, {offset('second')} - {offset('first + 1')})"
    suffix = f"right(name, {base_length} - {offset('second + 1')})"
    hash_args = ", ".join(
        [*keys, base_length, "first", "second", prefix, middle, suffix]
    )
    return (
        names_df.selectExpr(
            "*", f"inline(array({layouts})) AS (first, second, growth, shift)"
        )
        .filter(f"{base_length} >= 0")
        .selectExpr(*names_df.columns, f"xxhash64({hash_args}) AS signature")
    )


def _build_edit_distance_edges(
    probes_df: DataFrame, index_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    candidates_df = index_df.selectExpr(
        *keys, "signature", "name AS other_name", "node AS b"
    ).hint("merge")
    return (
        probes_df.join(candidates_df, [*keys, "signature"])
        .filter(f"node != b AND levenshtein(name, other_name, {MAX_EDITS}) >= 0")
        .selectExpr("node AS a", "b")
    )


def _build_pattern_edges(names_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node to the smallest node of every edit pattern it shares.

    A pattern splits a name into a prefix, middle and suffix, dropping at most one character at
    each split. Names are within two edits if and only if they share a pattern, so no pairwise
    comparison is needed. It is enough to split where names diverge, or to place the second split
    immediately after the first.
    """
    adjacent_tails = expr("sequence(length(name) - head - 2, length(name) - head)")
    patterns_df = (
        checkpointed(spread(_add_branch_points(names_df, keys)))
        .withColumn("head", explode(array_union("heads", array(length("name")))))
        .withColumn("tail", explode(array_union("tails", adjacent_tails)))
        .selectExpr("*", "stack(4, 0, 0, 0, 1, 1, 0, 1, 1) AS (first_gap, second_gap)")
        .withColumn(
            "between", expr("length(name) - head - first_gap - second_gap - tail")
        )
        .filter(least("tail", "between") >= 0)
        .selectExpr(
            *keys,
            "node",
            "head",
            "tail",
            """left(name, head) || substr(name, head + first_gap + 1, between) || right(name, tail)
               AS kept""",
        )
    )
    pattern_keys = ["kept", "head", "tail", *keys]
    shared_df = (
        patterns_df.groupBy(*pattern_keys)
        .agg(F.min("node").alias("b"), F.max("node").alias("last"))
        .filter("b != last")
        .drop("last")
    )
    return join_lookup(patterns_df, shared_df, pattern_keys, "inner").selectExpr(
        "node AS a", "b"
    )


def _add_branch_points(names_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the character offsets at which each name diverges from others in its group.

    ``heads`` holds offsets from the start of the name, and ``tails`` offsets from the end.
    """
    prefixes_df = (
        names_df.selectExpr(
            "*", "stack(2, false, name, true, reverse(name)) AS (backwards, text)"
        )
        .selectExpr("*", "explode(sequence(0, length(name))) AS step")
        .withColumn("path", xxhash64(*keys, "backwards", left("text", "step")))
    )
    next_char = expr("IF(step < length(name), ascii(substr(text, step + 1, 1)), -1)")
    paths_df = prefixes_df.groupBy("path").agg(
        (F.min(next_char) < F.max(next_char)).alias("is_fork")
    )
    branches_df = join_lookup(prefixes_df, paths_df.filter("is_fork"), ["path"]).filter(
        "is_fork OR step = 0"
    )
    return branches_df.groupBy(*names_df.columns).agg(
        expr("collect_list(step) FILTER (WHERE is_fork AND NOT backwards) AS heads"),
        expr("collect_list(step) FILTER (WHERE is_fork AND backwards) AS tails"),
    )
