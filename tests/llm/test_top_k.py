"""Histogram-based top-k selection matches a full sort of the scores."""

import random

import pytest
from pyspark.sql.functions import col, lit

from flatledger.llm.top_k import quantise, find_top_k_neighbours
from tests.llm.texts import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, is_query, k):
    rows = [
        (vec_id, v)
        for vec_id, v in rows
        if vec_id is not None and v is not None and None not in v
    ]
    neighbours = []
    for i, (query_id, query) in enumerate(rows):
        candidates = rows[:i] + rows[i + 1 :] if is_query(query_id) else []
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbours, key=repr)


def test_multiple_blocks_and_passes_match_brute_force_with_ties_and_edge_cases(spark):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randint(-4, 4) for _ in range(3)]) for vec_id in range(-20, 100)
    ]
    rows += [(vec_id, [4, 4, 4]) for vec_id in range(100, 160)]
    rows += [
        (200, None),
        (210, [1, None, 2]),
        (None, [9, 9, 9]),
        (220, []),
        (230, [4]),
        rows[20],
    ]
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        {"row": lit(1), "low": lit(2)}
    )
    options = {"bits_per_pass": 3, "queries_per_block": 8, "candidates_per_block": 40}
    neighbours = find_top_k_neighbours(vectors, col("vec_id") % 10 == 0, 5, **options)
    assert collect_sorted_rows(neighbours) == brute_force_top_k(
        rows, lambda vec_id: vec_id % 10 == 0, 5
    )


def test_returns_all_candidates_when_fewer_than_k_with_exact_large_scores(spark):
    rows = [
        (0, [2**29 + 1, 1]),
        (1, [2**29 + 1, 2]),
        (2, [2**29 + 1, 3]),
        (3, [-(2**29), 0]),
    ]
    neighbours = find_top_k_neighbours(
        spark.createDataFrame(rows, VECTORS_SCHEMA), lit(True), 5, bits_per_pass=20
    )
    assert collect_sorted_rows(neighbours) == brute_force_top_k(
        rows, lambda vec_id: True, 5
    )


def test_single_vector_has_no_neighbours(spark):
    vectors = spark.createDataFrame([(0, [0, 0])], VECTORS_SCHEMA)
    assert find_top_k_neighbours(vectors, lit(True), 5).count() == 0


def test_scores_exceeding_64_bits_raise_overflow_error(spark):
    with pytest.raises(OverflowError):
        find_top_k_neighbours(
            spark.createDataFrame([(0, [2**40])], VECTORS_SCHEMA), lit(True), 5
        )


def test_quantise_rounds_down_and_returns_null_for_non_finite_input(spark):
    rows = [[0.5, -0.001], [float("nan")], [float("-inf")], [0.1, None], None]
    vectors = spark.createDataFrame([(row,) for row in rows], "embedding array<float>")
    result = vectors.select(quantise(col("embedding"))).collect()
    assert [row[0] for row in result] == [[128, -1], None, None, None, None]
