"""Hierarchical fallback lookups: match by street if possible, then by town, then overall."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from flatledger.operators.joins import join_lookup
from flatledger.sources.workspace import measured

# Maps level names to grouping keys, ordered from most specific (all keys) to least specific.
Levels = Mapping[str, Sequence[str]]


def level_keys(levels: Levels) -> list[str]:
    """Return the columns that identify a group at any level."""
    return ["level", *next(iter(levels.values()))]


def expand_to_levels(df: DataFrame, levels: Levels) -> DataFrame:
    """Emit each row once per ``level`` whose keys are non-null, with unused keys set to ``""``.

    A single aggregation by :func:`level_keys` then covers all levels. Keys must be strings.
    """
    _, *keys = level_keys(levels)
    predicates, masked_keys = [], {}
    for name, group_keys in levels.items():
        predicates.append(
            " AND ".join(
                [f"level = '{name}'", *(f"{key} IS NOT NULL" for key in group_keys)]
            )
        )
    for key in keys:
        is_used = col("level").isin(
            [name for name, group_keys in levels.items() if key in group_keys]
        )
        masked_keys[key] = when(is_used, col(key)).otherwise("")
    return (
        df.withColumn("level", explode(lit(list(levels))))
        .filter(" OR ".join(predicates))
        .withColumns(masked_keys)
    )


def join_narrowest_level(
    df: DataFrame, summary_df: DataFrame, levels: Levels
) -> DataFrame:
    """Add the ``level`` and metrics of each row's most specific matching group in ``summary_df``.

    ``summary_df`` has one row per :func:`level_keys`. Unmatched rows get the level ``none``.
    """
    lookup = measured(summary_df)
    metric_cols = [
        name for name in summary_df.columns if name not in level_keys(levels)
    ]
    joined_df = df
    for name, keys in levels.items():
        level_df = lookup.rows.filter(col("level") == name).select(
            *keys, struct("level", *metric_cols).alias(f"by_{name}")
        )
        joined_df = join_lookup(joined_df, lookup.part(level_df), keys, keys_from=df)
    best_match = coalesce(*(f"by_{name}" for name in levels))
    return joined_df.select(
        *df.columns,
        coalesce(best_match["level"], lit("none")).alias("level"),
        *(best_match[name].alias(name) for name in metric_cols),
    )
