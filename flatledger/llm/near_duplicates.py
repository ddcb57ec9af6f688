"""Detect exact and near-duplicate documents and keep one document per duplicate cluster.

1. Compute a ProbMinHash signature for each text and collapse identical texts into one node.
2. Connect nodes that share an LSH band to the smallest node in that bucket. The connected
   components are the candidate groups; buckets are never expanded into all pairs.
3. Within each group, verify edges against the actual texts. Each connected component of the
   verified edges is a duplicate cluster.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
)

from flatledger.llm.arrays import to_list_array, draws
from flatledger.llm.components import find_connected_components
from flatledger.llm.copies import nulls_last, deduplicate_by_key
from flatledger.llm.link_verification import verify_duplicate_clusters
from flatledger.llm.probminhash import compute_signatures, build_weighted_shingles
from flatledger.llm.tasks import map_slices, text_or_empty
from flatledger.operators.joins import join_lookup
from flatledger.operators.sparse_joins import join_sparse
from flatledger.sources.workspace import Measured, checkpointed, measured


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection. Words are lowercased before comparison.

    With the default LSH bands, the false negative rate is 1 in 6,700 at the threshold and 1 in
    four million at a similarity of 0.85. Pairs below the threshold are never linked directly.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 48
    band_registers: int = 8


def near_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` (the smallest id in its cluster) for each row of ``docs``.

    Null texts and texts without words form one cluster. A text shorter than one shingle only
    matches texts with the same words. Rows are keyed by text, so null and duplicate ids are
    safe; a cluster with only null ids has a null ``class_id``. Other columns are ignored.
    """
    doc_digests, texts = _sketch_documents(docs, likeness)
    joined = join_lookup(
        texts, _find_non_canonical_texts(docs, texts, likeness), ["digest"]
    )
    clusters = joined.filter("copies > 1 OR is_outranked").select(
        "digest", coalesce("class_id", "doc_id").alias("class_id")
    )
    return join_lookup(doc_digests, clusters, ["digest"]).select(
        "doc_id", coalesce("class_id", "doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from ``near_duplicate_classes``.

    The row with the smallest id is kept, with nulls ordered last. Identical rows are deduplicated.
    """
    doc_digests, texts = _sketch_documents(docs, likeness)
    keyed_docs = docs.select(_text_digest(), "doc_id", struct("*").alias("document"))
    non_canonical = _find_non_canonical_texts(docs, texts, likeness)
    canonical = deduplicate_by_key(
        keyed_docs,
        "digest",
        nulls_last("doc_id"),
        keys_from=doc_digests,
        without=non_canonical,
    )
    return canonical.select("document.*")


def _text_digest() -> Column:
    return substring(unhex(sha2(text_or_empty("text"), 256)), 1, 16).alias("digest")


def _sketch_documents(
    docs: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's id and digest, and one node per distinct text with its LSH buckets."""
    sketches = checkpointed(
        map_slices(
            docs.select(
                col("doc_id").cast("long"), _text_digest(), text_or_empty("text")
            ),
            partial(_sketch_batch, likeness),
            "doc_id long, digest binary, shingles long, buckets array<long>",
        )
    )
    texts = sketches.groupBy("digest", "shingles", "buckets").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    nodes = checkpointed(texts.withColumn("node", monotonically_increasing_id()))
    return sketches.select("doc_id", "digest"), nodes


def _sketch_batch(
    likeness: SimilarityConfig, doc_ids: pa.Array, digests: pa.Array, texts: pa.Array
) -> list:
    shingle_sets = build_weighted_shingles(texts, likeness.shingle_words)
    num_registers = likeness.bands * likeness.band_registers
    register_hashes = draws(
        compute_signatures(shingle_sets, num_registers), np.arange(num_registers)
    )
    buckets = (
        register_hashes.reshape(-1, likeness.band_registers).sum(axis=1).view(np.int64)
    )
    offsets = np.arange(len(texts) + 1) * likeness.bands
    return [
        doc_ids,
        digests,
        np.diff(shingle_sets.offsets),
        to_list_array(offsets, buckets),
    ]


def _find_candidate_groups(texts: DataFrame) -> Measured:
    node_buckets = texts.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("first"), F.max("node").alias("last"))
        .filter("first != last")
        .drop("last")
    )
    edges = join_lookup(node_buckets, shared_buckets, ["bucket"], "inner").selectExpr(
        "node AS a", "first AS b"
    )
    return find_connected_components(edges).renamed("node", "group")


def _find_non_canonical_texts(
    docs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> Measured:
    """Return the ``digest`` and ``class_id`` of each text that is not canonical in its cluster."""
    nodes = texts.select("node", "digest", "doc_id", "shingles")
    candidates = measured(
        join_lookup(nodes, _find_candidate_groups(texts), ["node"], "inner")
    )
    contents = docs.select(_text_digest(), text_or_empty("text").alias("text"))
    contents = (
        join_sparse(contents, candidates, "digest", "inner")
        .select("node", "text")
        .distinct()
    )
    clusters = verify_duplicate_clusters(
        candidates.rows, contents, likeness.shingle_words, likeness.threshold
    )

    clustered = join_lookup(candidates.rows, clusters, ["node"], "inner")
    canonical = clustered.groupBy("class").agg(
        F.min("doc_id").alias("class_id"),
        min_by("node", nulls_last("doc_id", "digest")).alias("leader"),
    )
    non_canonical = join_lookup(clustered, canonical, ["class"], "inner").filter(
        "node != leader"
    )
    return measured(
        non_canonical.selectExpr("digest", "class_id", "true AS is_outranked")
    )
