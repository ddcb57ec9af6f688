"""Bin-pack documents into training sequences, with a lower bound on each partition's bin count."""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from flatledger.llm.best_fit import best_fit_decreasing, lower_bound, offsets_in_bins
from flatledger.llm.tasks import map_groups
from flatledger.llm.token_pieces import (
    PIECE_SCHEMA,
    Vocabulary,
    random_group,
    tokenize_into_pieces,
)
from flatledger.operators.joins import join_lookup
from flatledger.sources.workspace import checkpointed, measured

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
PLACEMENT_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long, partition long, bins long, lower_bound long"
PAIRING_NEIGHBOURHOOD = 4096


@dataclass(frozen=True)
class PackingPlan:
    """An assignment of pieces to sequences, with per-partition optimality certificates."""

    placed: DataFrame

    @property
    def pieces(self) -> DataFrame:
        """Pieces with their ``sequence_id`` and ``offset``, laid out contiguously from 0."""
        return self.placed.drop("bins", "lower_bound")

    @property
    def certificates(self) -> DataFrame:
        """Per-partition ``bins`` and ``lower_bound``; ``is_optimal`` is true if they are equal."""
        partition_stats = self.placed.select(
            "partition", "bins", "lower_bound"
        ).distinct()
        return partition_stats.withColumn(
            "is_optimal", col("bins") == col("lower_bound")
        )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 4096
) -> PackingPlan:
    """Build a plan that packs all of ``docs`` into sequences of at most ``capacity`` tokens.

    Only lengths are shuffled, never token ids. A null text becomes one EOS token. Rows with null or
    duplicate ids are all packed, other columns are ignored, and empty input gives an empty plan.
    """
    return pack_pieces(tokenize_into_pieces(docs, vocabulary, capacity), capacity)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 25_000,
    max_repack_passes: int = 3,
) -> PackingPlan:
    """Pack the output of ``tokenize_into_pieces`` with best-fit decreasing, repacking as needed.

    Pieces are randomly assigned to partitions of bounded size. A partition is final once its bin
    count equals its lower bound. The others are repacked in pairs for at most
    ``max_repack_passes`` passes; the certificates report any remaining optimality gap. Ties in
    length are broken by id, so the result does not depend on row order.
    """
    measured_pieces = measured(pieces)
    num_partitions = max(1, math.ceil(measured_pieces.count / pieces_per_partition))
    partitioned = measured_pieces.rows.withColumn(
        "partition", random_group(num_partitions)
    )
    active = checkpointed(
        map_groups(
            partitioned,
            ["partition"],
            partial(_pack_partition, capacity),
            PLACEMENT_SCHEMA,
        )
    )

    finished = []
    for _ in range(max_repack_passes if num_partitions > 1 else 0):
        pairs = measured(_pair_uncertified_partitions(PackingPlan(active).certificates))
        if pairs.count < 2:
            break
        finished.append(join_lookup(active, pairs, ["partition"], "left_anti"))
        paired = join_lookup(active, pairs, ["partition"], "inner")
        active = checkpointed(
            map_groups(
                paired,
                ["pair"],
                partial(_repack_partition_pair, capacity),
                PLACEMENT_SCHEMA,
            )
        )
    return PackingPlan(reduce(DataFrame.unionByName, finished, active))


def _pair_uncertified_partitions(certificates: DataFrame) -> DataFrame:
    block_start = col("partition") - col("partition") % PAIRING_NEIGHBOURHOOD
    row_number = F.row_number().over(
        Window.partitionBy(block_start).orderBy("partition")
    )
    pair_id = block_start + floor((row_number - 1) / 2)
    return certificates.filter("NOT is_optimal").select(
        "partition", pair_id.alias("pair")
    )


def _pack_partition(capacity: int, pieces: pa.Table) -> list:
    pieces = _sort_pieces(pieces)
    bin_ids = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    return _build_placement_table(
        pieces, bin_ids, pieces["partition"][0].as_py(), capacity
    ).columns


def _repack_partition_pair(capacity: int, pieces: pa.Table) -> list:
    """Repack the partially filled bins of two partitions, unless that increases the bin count.

    The fullest bins go to one partition, which usually makes it provably optimal. The other
    carries the spare capacity into the next pass, where it may be enough to eliminate a bin.
    """
    pieces = _sort_pieces(pieces)
    lengths = pieces["length"].to_numpy()
    bin_ids = np.unique_inverse(pieces["sequence_id"].to_numpy()).inverse_indices
    is_underfilled = np.bincount(bin_ids, lengths) < capacity
    repack_mask = is_underfilled[bin_ids]
    new_bin_ids = best_fit_decreasing(lengths[repack_mask], capacity)
    if len(np.unique(new_bin_ids)) <= is_underfilled.sum():
        bin_ids[repack_mask] = len(is_underfilled) + new_bin_ids

    fullest_first = np.argsort(-np.bincount(bin_ids, lengths), kind="stable")
    is_in_first_half = (
        np.cumsum(np.bincount(bin_ids)[fullest_first]) <= len(bin_ids) / 2
    )
    is_in_fullest_bins = np.isin(bin_ids, fullest_first[is_in_first_half])
    partition_ids = np.unique(pieces["partition"].to_numpy())
    targets = np.where(is_in_fullest_bins, partition_ids[0], partition_ids[-1])
    return pa.concat_tables(
        _build_placement_table(
            pieces.filter(targets == partition),
            bin_ids[targets == partition],
            partition,
            capacity,
        )
        for partition in np.unique(targets)
    ).columns


def _sort_pieces(pieces: pa.Table) -> pa.Table:
    return pieces.sort_by([(name, "ascending") for name in PIECE_COLUMNS])


def _build_placement_table(
    pieces: pa.Table, bin_ids: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    lengths = pieces["length"].to_numpy()
    used_bins, bin_ids = np.unique_inverse(bin_ids)
    return pa.table(
        {name: pieces[name] for name in PIECE_COLUMNS}
        | {
            "sequence_id": (partition << 32) + bin_ids,
            "offset": offsets_in_bins(lengths, bin_ids),
            "partition": np.full(len(bin_ids), partition),
            "bins": np.full(len(bin_ids), len(used_bins)),
            "lower_bound": np.full(len(bin_ids), lower_bound(lengths, capacity)),
        }
    )
