"""Link the versions of a corrected sale, which the main table stores as unrelated rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from flatledger.functions.identity import (
    may_have_hash_collision,
    null_as_empty,
    row_hash,
)
from flatledger.operators.components import connected_components
from flatledger.operators.copies import per_distinct_row
from flatledger.operators.joins import join_lookup
from flatledger.operators.projection import split_rows
from flatledger.operators.skew import repartition_by_keys, build_hot_key_predicate
from flatledger.schemas import RAW_COLUMNS
from flatledger.sources.inputs import read_archive
from flatledger.sources.workspace import Measured, measured

# A correction leaves these key columns unchanged and modifies exactly one other column.
SALE_KEYS = ("month", "town", "flat_type", "block", "street_name")
CORRECTABLE_COLUMNS = tuple(name for name in RAW_COLUMNS if name not in SALE_KEYS)
CANDIDATE_KEYS = (*SALE_KEYS, "unchanged")


def correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version that supersedes or is superseded by another, with its correction chain.

    A version is identified by its row hash. It supersedes another if it first appears after the
    other was last seen and differs in exactly one of storey range, floor area, flat model, lease
    start, remaining lease and price. ``chain_id`` is the smallest hash in the chain.
    """
    versions = measured(_get_transient_versions(read_archive(spark, data_dir)))
    members_df = connected_components(_build_version_edges(versions)).rows.select(
        "node.*", "component"
    )
    chains_df = members_df.groupBy("component").agg(
        F.min("row_md5sum").alias("chain_id"), count("*").alias("chain_size")
    )
    return join_lookup(members_df, chains_df, ["component"], "inner").drop("component")


def _get_transient_versions(archive: DataFrame) -> DataFrame:
    """Return distinct rows with the ``first_seen`` and ``last_seen`` dates of their hash.

    Hashes spanning the whole archive (nearly all) are excluded: they have no predecessor or successor.
    """
    seen_aggs = (
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )
    first_day, last_day, row_count = archive.agg(*seen_aggs, count("*")).first()
    is_transient = (col("first_seen") > lit(first_day)) | (
        col("last_seen") < lit(last_day)
    )
    hash_window = Window.partitionBy("row_md5sum")
    distinct_df = per_distinct_row(archive.withColumns(null_as_empty()), *seen_aggs)
    candidates_df, _ = split_rows(distinct_df, is_transient | may_have_hash_collision())
    return (
        repartition_by_keys(
            candidates_df.withColumn("row_md5sum", row_hash()),
            ["row_md5sum"],
            row_count,
        )
        .withColumns(
            {
                "first_seen": F.min("first_seen").over(hash_window),
                "last_seen": F.max("last_seen").over(hash_window),
            }
        )
        .filter(is_transient)
    )


def _build_version_edges(versions: Measured) -> DataFrame:
    """Build a reduced edge set with the same connected components as all predecessor-successor pairs.

    Within a group of rows that match on all but one column, every successor also follows the
    earliest-ending version, and every predecessor also precedes the latest-starting version.
    Those two are connected, so each version needs only one edge, to the earliest-ending version.
    """
    is_hot_key = build_hot_key_predicate(versions, SALE_KEYS)
    non_skewed_df = (
        versions.rows if is_hot_key is None else versions.rows.filter(~is_hot_key)
    )
    edges_df = _add_bounds_by_window(
        repartition_by_keys(
            non_skewed_df, SALE_KEYS, versions.count * len(CORRECTABLE_COLUMNS)
        )
    )
    if is_hot_key is not None:
        edges_df = edges_df.unionByName(
            _add_bounds_by_join(versions.rows.filter(is_hot_key))
        )
    return edges_df.filter(
        "a.first_seen > b.last_seen OR a.last_seen < latest_start"
    ).select("a", "b")


def _add_bounds_by_window(versions_df: DataFrame) -> DataFrame:
    """Return candidates with their group bounds. Input partitioned by sale key needs no shuffle."""
    sale_window = Window.partitionBy(*SALE_KEYS)
    candidate_window = Window.partitionBy(*CANDIDATE_KEYS)
    has_successor = F.min("last_seen").over(sale_window) < F.max("first_seen").over(
        sale_window
    )
    return (
        _explode_correction_candidates(
            versions_df.withColumn("one_follows", has_successor).filter("one_follows")
        )
        .withColumns(
            {
                name: agg.over(candidate_window)
                for name, agg in _version_bound_aggs().items()
            }
        )
        .filter("b.last_seen < latest_start")
    )


def _add_bounds_by_join(versions_df: DataFrame) -> DataFrame:
    """Return candidates with their group bounds, using a join for hot keys too large for one task."""
    candidates_df = _explode_correction_candidates(versions_df)
    bounds_df = candidates_df.groupBy(*CANDIDATE_KEYS).agg(
        *(agg.alias(name) for name, agg in _version_bound_aggs().items())
    )
    return join_lookup(
        candidates_df,
        bounds_df.filter("b.last_seen < latest_start"),
        CANDIDATE_KEYS,
        "inner",
    )


def _explode_correction_candidates(versions_df: DataFrame) -> DataFrame:
    """Explode each version (struct ``a``) into one row per correctable column."""
    masked_arrays = ", ".join(
        f"array({', '.join('NULL' if name == masked_column else name for name in CORRECTABLE_COLUMNS)})"
        for masked_column in CORRECTABLE_COLUMNS
    )
    return versions_df.selectExpr(
        *SALE_KEYS,
        f"explode(array({masked_arrays})) AS unchanged",
        "struct(row_md5sum, first_seen, last_seen) AS a",
    )


def _version_bound_aggs() -> dict[str, Column]:
    """Return aggregates for a candidate group's earliest-ending version and latest start date."""
    return {
        "b": min_by("a", struct("a.last_seen", "a")),
        "latest_start": F.max("a.first_seen"),
    }
