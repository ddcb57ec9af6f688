"""Cluster spelling variants of a name using fuzzy matching and connected components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from flatledger.operators.components import connected_components
from flatledger.operators.copies import count_duplicates
from flatledger.operators.joins import join_lookup
from flatledger.operators.near_names import normalize_name, build_fuzzy_edges
from flatledger.operators.skew import spread
from flatledger.sales import filter_not_null
from flatledger.schemas import ADDRESS_COLUMNS
from flatledger.sources.inputs import read_snapshot
from flatledger.sources.workspace import checkpointed


def cluster_spellings(
    occurrences: DataFrame, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return each ``node`` with its ``row_count``, ``cluster_size`` and ``standard`` node.

    ``occurrences`` holds the count (``copies``) per ``node`` and ``blocking_keys``. Nodes are
    linked if they share the blocking keys and their ``name`` values are a fuzzy match. The most
    frequent node in each cluster becomes its ``standard``.
    """
    occurrences = checkpointed(spread(occurrences))
    names = filter_not_null(occurrences, *blocking_keys).select(
        *blocking_keys, "name", "node"
    )
    components = connected_components(build_fuzzy_edges(names, blocking_keys))
    spellings = checkpointed(
        join_lookup(occurrences, components, ["node"])
        .groupBy("node", coalesce("component", "node").alias("cluster"))
        .agg(F.sum("copies").alias("row_count"))
    )
    clusters = spellings.groupBy("cluster").agg(
        F.min(struct(-col("row_count"), "node"))["node"].alias("standard"),
        count("*").alias("cluster_size"),
    )
    return join_lookup(spellings, clusters, ["cluster"], "inner").drop("cluster")


def street_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each street name variant to a canonical name.

    Two variants are linked if their edit distance is at most two and they share a town and block.
    """
    return standardize_streets(read_snapshot(spark, data_dir))


def standardize_streets(df: DataFrame) -> DataFrame:
    """Map each ``town`` and ``street_name`` in ``df`` to its cluster's ``standard_name``."""
    addresses = filter_not_null(df, "town", "street_name").select(*ADDRESS_COLUMNS)
    occurrences = count_duplicates(addresses).withColumns(
        {"node": struct("town", "street_name"), "name": normalize_name("street_name")}
    )
    return cluster_spellings(occurrences, ["town", "block"]).selectExpr(
        "node.*", "row_count", "standard.street_name AS standard_name", "cluster_size"
    )
