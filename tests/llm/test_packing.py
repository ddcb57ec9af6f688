"""Pieces match the tokenizer's ids, bin packing is valid and tight, and shards round-trip."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from flatledger.llm.best_fit import best_fit_decreasing, lower_bound
from flatledger.llm.packing import pack_documents, pack_pieces
from flatledger.llm.token_pieces import (
    PIECE_SCHEMA,
    Vocabulary,
    byte_vocabulary,
    random_group,
    tokenize_into_pieces,
    word_vocabulary,
)
from flatledger.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    generate_text,
    collect_sorted_rows,
)

property_test_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    choices = {(*loads, first)} | {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(min_bin_count(rest, capacity, choice) for choice in choices)


def expected_pieces(rows, vocabulary, capacity):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    pieces = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [
            vocabulary.end_id
        ]
        starts = range(0, len(ids), capacity)
        pieces += [
            (doc_id, piece_index, ids[start : start + capacity])
            for piece_index, start in enumerate(starts)
        ]
    return pieces


def summarise_pieces(pieces, capacity):
    return sorted(
        (
            (
                doc_id,
                piece_index,
                piece_index * capacity,
                len(ids),
                zlib.crc32(np.array(ids, "<u4")),
            )
            for doc_id, piece_index, ids in pieces
        ),
        key=repr,
    )


def count_valid_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for row in pieces:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


@property_test_settings
@given(st.lists(st.integers(1, 32), max_size=60))
def test_best_fit_decreasing_matches_linear_search(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 32), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    bins = best_fit_decreasing(np.array(lengths, np.int64), 32)
    assert sorted(np.bincount(bins, lengths)) == sorted(loads)


@property_test_settings
@given(st.lists(st.integers(1, 23), min_size=1, max_size=8), st.sampled_from([23, 24]))
def test_lower_bound_is_between_volume_bound_and_optimum(lengths, capacity):
    bound = lower_bound(np.array(lengths), capacity)
    assert sum(lengths) / capacity <= bound <= min_bin_count(lengths, capacity)


@pytest.mark.parametrize(
    "lengths, bins", [([51] * 10, 10), ([34] * 10, 5), ([80, 25] * 8, 10)]
)
def test_lower_bound_is_tighter_than_volume_bound(lengths, bins):
    assert lower_bound(np.array(lengths), 100) == bins


@pytest.mark.parametrize(
    "vocabulary",
    [word_vocabulary(), byte_vocabulary(), Vocabulary(byte_vocabulary().path, 70_000)],
)
def test_pieces_match_reference_tokenization_of_full_texts(spark, vocabulary):
    rng = random.Random(5)
    fragments = [
        *"".join(EDGE_CASE_TEXTS[1:-1]),
        *" " * 30,
        *"\n.,'ßÿªµÐ" * 4,
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    rows = make_edge_case_documents() + [
        (doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(100, 900)
    ]
    pieces = tokenize_into_pieces(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1), vocabulary, 4096
    )
    assert collect_sorted_rows(pieces.drop("copy")) == summarise_pieces(
        expected_pieces(rows, vocabulary, 4096), 4096
    )


def test_duplicate_rows_are_distributed_evenly_across_groups(spark):
    docs = spark.range(0, 900, 1, 2).selectExpr("1 AS doc_id", "'same' AS text")
    group_counts = (
        tokenize_into_pieces(docs, word_vocabulary(), 8)
        .groupBy(random_group(3))
        .count()
    )
    assert all(250 < row["count"] < 350 for row in group_counts.collect())


def test_documents_are_split_only_above_capacity_and_packed_contiguously(spark):
    rows = [*make_edge_case_documents(), (60, "a " * 63), (61, "a " * 64)]
    docs = (
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
        .withColumn("length", lit("x"))
        .coalesce(2)
    )
    pieces = pack_documents(docs, word_vocabulary(), 64).pieces.collect()
    expected = summarise_pieces(expected_pieces(rows, word_vocabulary(), 64), 64)
    assert sorted((row[:5] for row in pieces), key=repr) == expected
    assert sorted(row.length for row in pieces if row.doc_id in (60, 61)) == [1, 64, 64]
    assert (
        count_valid_sequences(pieces, 64) <= sum(row.length for row in pieces) // 64 + 2
    )


def test_exchanges_between_suboptimal_partitions_reduce_bin_count(spark):
    rng = random.Random(2)
    rows = [(doc_id, 0, 0, rng.randint(15, 70), 0, None) for doc_id in range(1_600)]
    pieces = spark.createDataFrame(rows, f"{PIECE_SCHEMA}, copy long")
    before, after = (pack_pieces(pieces, 100, 100, exchanges) for exchanges in (0, 3))

    packed_pieces = after.pieces.collect()
    certificates = after.certificates.collect()
    assert sorted(row[:5] for row in packed_pieces) == [row[:5] for row in rows]
    sequence_count = count_valid_sequences(packed_pieces, 100)
    assert sequence_count < count_valid_sequences(before.pieces.collect(), 100)
    assert sequence_count == sum(row.bins for row in certificates)
    for partition, bin_count, bound, is_optimal in certificates:
        lengths = [row.length for row in packed_pieces if row.partition == partition]
        assert bin_count >= bound == lower_bound(np.array(lengths), 100)
        assert is_optimal == (bin_count == bound)
    assert set(before.certificates.filter("is_optimal").collect()) <= set(certificates)


def test_token_shards_round_trip_all_documents(spark, tmp_path):
    rows = make_edge_case_documents() + [
        (doc_id, generate_text(doc_id, doc_id % 70)) for doc_id in range(100, 200)
    ]
    docs = (
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
        .withColumn("shard", lit("x"))
        .coalesce(2)
    )
    vocabulary = byte_vocabulary()
    shard_dir = tmp_path / "shards"
    write_token_shards(
        docs, str(shard_dir), vocabulary, 256, text_bytes_per_shard=100_000
    )

    actual_pieces, sequences = [], read_token_shards(spark, str(shard_dir)).collect()
    for row in sequences:
        spans = list(pairwise(row.cu_seqlens))
        positions = [
            position for start, end in spans for position in range(end - start)
        ]
        padding = 256 - row.n_tokens
        ids = np.frombuffer(row.input_ids, "<u2").tolist()
        assert (
            np.frombuffer(row.position_ids, "<u2").tolist() == positions + [0] * padding
        )
        assert ids[row.n_tokens :] == [vocabulary.end_id] * padding
        actual_pieces += zip(
            row.doc_ids,
            row.pieces,
            (ids[start:end] for start, end in spans),
            strict=True,
        )
    assert sorted(actual_pieces, key=repr) == sorted(
        expected_pieces(rows, vocabulary, 256), key=repr
    )
    assert sum(row.n_tokens for row in sequences) > 0.98 * 256 * len(sequences)

    long_doc_pieces = [
        ids
        for doc_id, _, ids in sorted(actual_pieces, key=lambda piece: piece[1])
        if doc_id == 8
    ]
    assert (
        Tokenizer.from_file(vocabulary.path).decode(
            np.concatenate(long_doc_pieces).tolist()
        )
        == rows[8][1]
    )
    matrices = [np.load(file)["input_ids"] for file in shard_dir.glob("*.npz")]
    assert len(matrices) == 3 and np.vstack(matrices).shape == (len(sequences), 256)
    assert matrices[0].dtype == np.uint16
