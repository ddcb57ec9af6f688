"""Split groups of candidate duplicates into clusters connected by exact similarity.

Each task verifies one tile: several hundred texts from one group. It returns only the edges that
span its clusters rather than all similar pairs. Most groups fit in one tile. Larger groups are
split into blocks and processed in three steps:

1. Hash-partition the texts into blocks twice, independently. The two partitionings overlap, so a
   large set of near-duplicates merges into one cluster at linear cost.
2. Prune texts that have too much content unique within the group to match any other text. This
   removes texts that only share a passage.
3. Compare texts still outside the largest cluster with every block of the group, so that no
   match is missed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from flatledger.llm.arrays import parent_indices
from flatledger.llm.components import find_connected_components
from flatledger.llm.probminhash import (
    similarity,
    similarity_upper_bounds,
    build_weighted_shingles,
)
from flatledger.llm.tasks import map_groups, map_slices
from flatledger.operators.joins import join_lookup
from flatledger.sources.workspace import Measured, checkpointed, measured

TEXTS_PER_BLOCK_CONF = "spark.flatledger.llm.textsPerBlock"
# Shingles per slot of block capacity. Every text takes at least one slot.
SHINGLES_PER_PLACE = 512
BOUND_ROUNDING, EXACT_ROUNDING = 1e-3, 1e-9


def verify_duplicate_clusters(
    members: DataFrame, contents: DataFrame, shingle_words: int, threshold: float
) -> Measured:
    """Return ``node`` and ``class`` for members whose similarity to another is at least ``threshold``.

    ``members`` has ``node``, ``group`` and ``shingles`` (the shingle count); ``contents`` has
    ``node`` and ``text``.
    """

    def find_edges(tiles: DataFrame) -> DataFrame:
        verify = partial(_find_spanning_edges, shingle_words, threshold)
        tiles = tiles.select("group", "tile", "class", "text")
        return checkpointed(
            map_groups(tiles, ["group", "tile"], verify, "a long, b long")
        )

    block_capacity = int(members.sparkSession.conf.get(TEXTS_PER_BLOCK_CONF, "600"))
    load = greatest(col("shingles") / SHINGLES_PER_PLACE, lit(1)) / block_capacity
    members = members.select("node", "group", load.alias("load"))
    block_counts = members.groupBy("group").agg(ceil(F.sum("load")).alias("blocks"))
    large_groups = measured(block_counts.filter("blocks > 1"))
    texts = join_lookup(
        contents, join_lookup(members, large_groups, ["group"]), ["node"], "inner"
    )
    texts = checkpointed(texts) if large_groups.count else texts

    tile_ids = array(_block(col("blocks"), seed=1), -1 - _block(col("blocks"), seed=2))
    tile = explode_outer(when(col("blocks").isNotNull(), tile_ids))
    edges = find_edges(texts.withColumn("class", col("node")).withColumn("tile", tile))
    clusters = find_connected_components(edges).renamed("node", "class")
    if not large_groups.count:
        return clusters

    candidates = _prune_by_shared_weight(
        texts.filter("blocks IS NOT NULL"), shingle_words, threshold
    )
    clustered = join_lookup(candidates, clusters, ["node"])
    extra_edges = find_edges(
        _build_block_pair_tiles(
            clustered.withColumn("class", coalesce("class", "node"))
        )
    )
    if extra_edges.isEmpty():
        return clusters
    return find_connected_components(edges.union(extra_edges)).renamed("node", "class")


def _block(num_blocks: Column, seed: int) -> Column:
    return pmod(xxhash64("node", lit(seed)), num_blocks)


def _prune_by_shared_weight(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Drop texts whose shared shingle weight, an upper bound on similarity, is below ``threshold``."""

    def explode_shingles(groups: pa.Array, nodes: pa.Array, contents: pa.Array) -> list:
        shingles, weights, offsets = build_weighted_shingles(contents, shingle_words)
        text_indices = parent_indices(offsets)
        return [
            shingles.view(np.int64) + groups.to_numpy()[text_indices],
            nodes.take(text_indices),
            weights,
        ]

    schema = "shingle_in_group long, node long, weight double"
    isolated_nodes = (
        map_slices(texts.select("group", "node", "text"), explode_shingles, schema)
        .groupBy("shingle_in_group")
        .agg(
            count("*").alias("holders"),
            *(F.min(c).alias(c) for c in ("node", "weight"))
        )
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.sum("weight").alias("private"))
        .filter(1 - col("private") < threshold - BOUND_ROUNDING)
    )
    return join_lookup(texts, isolated_nodes, ["node"], "left_anti")


def _build_block_pair_tiles(texts: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks, unless both belong to the group's largest cluster.

    Blocks of outliers (texts outside the largest cluster) are numbered first.
    """
    layouts = (
        texts.groupBy("group", "class")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            max_by("class", "load").alias("largest"),
            ceil(F.max("load")).alias("main_blocks"),
            ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )
    main_blocks = col("main_blocks")
    outlier_blocks = col("stray_blocks")
    is_outlier = col("class") != col("largest")
    block = when(is_outlier, _block(outlier_blocks, seed=3)).otherwise(
        outlier_blocks + _block(main_blocks, seed=3)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_outlier, outlier_blocks + main_blocks).otherwise(outlier_blocks) - 1,
    )
    return (
        join_lookup(texts, layouts, ["group"], "inner")
        .withColumns({"own": block, "partner": explode(paired_blocks)})
        .filter("own != partner")
        .withColumn(
            "tile", expr("shiftleft(least(own, partner), 32) + greatest(own, partner)")
        )
    )


def _find_spanning_edges(shingle_words: int, threshold: float, tile: pa.Table) -> list:
    """Return a tile's spanning edges, verifying only unconnected pairs that pass the upper bound."""
    shingle_sets = build_weighted_shingles(tile["text"].combine_chunks(), shingle_words)
    initial_labels = tile["class"].to_numpy()
    labels = initial_labels.copy()
    is_blank = np.diff(shingle_sets.offsets) == 0
    if is_blank.any():
        labels[is_blank] = initial_labels[is_blank].min()

    is_candidate = np.triu(
        similarity_upper_bounds(shingle_sets) >= threshold - BOUND_ROUNDING, 1
    )
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (labels != labels[i])):
            if labels[j] == labels[i]:
                continue
            exact_similarity = similarity(
                shingle_sets.part(i, i + 1), shingle_sets.part(j, j + 1)
            )
            if exact_similarity >= threshold - EXACT_ROUNDING:
                labels[labels == labels[j]] = labels[i]
    is_merged = labels != initial_labels
    return [initial_labels[is_merged], labels[is_merged]]
