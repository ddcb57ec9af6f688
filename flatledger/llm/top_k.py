"""Exact top-k search by integer inner product, using distributed histogram selection.

Queries and candidates are partitioned into blocks, and a task scores one tile (a pair of blocks)
at a time. The score matrix is never stored or shuffled. Each pass recomputes it and emits only
counts: for each query, a histogram of the score range containing its k-th highest score. The
merged histograms narrow that range to one bin, until it is a single value. A final pass selects
the candidates that meet this threshold.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from flatledger.llm.arrays import lengths_to_offsets
from flatledger.llm.tasks import map_groups, quoted
from flatledger.sources.workspace import checkpointed

MAX_EXACT_DOUBLE_INT = 2**53
MAX_SCORE = 2**60
SCORES_PER_BATCH = 1 << 21


def quantise(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def find_top_k_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    vector_col: str = "vector",
    bits_per_pass: int = 10,
    queries_per_block: int = 2048,
    candidates_per_block: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    ``vectors`` must have ``vec_id`` and an integer array column; other columns are only used by
    ``is_query``. Every row except the query itself is a candidate, so duplicates match each other.
    Ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns all of
    them. Rows with a null id, vector or component are excluded. Shorter vectors are zero-padded.
    Raises ``OverflowError`` if scores could overflow 64 bits.
    """
    if k < 1 or bits_per_pass < 1:
        raise ValueError("k and bits_per_pass must be at least 1")
    projected = vectors.select(
        col("vec_id").cast("long"),
        quoted(vector_col).cast("array<long>").alias("vector"),
        is_query.alias("is_query"),
    )
    valid_rows = projected.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    rows = checkpointed(valid_rows.withColumn("row", monotonically_increasing_id()))
    squared_norm = expr("aggregate(vector, 0d, (total, x) -> total + pow(x, 2))")
    n_rows, n_queries, max_squared_norm = rows.agg(
        count("*"), count_if("is_query"), coalesce(F.max(squared_norm), lit(0.0))
    ).first()
    # The maximum squared norm bounds every inner product; the margin covers rounding error.
    bound = math.ceil(max_squared_norm * (1 + 1e-9))
    if bound > MAX_SCORE:
        raise OverflowError("the vectors are too long for 64-bit scores")

    to_tiles = partial(
        _assign_tiles,
        rows.select("row", "vec_id", "vector"),
        max(1, math.ceil(n_queries / queries_per_block)),
        max(1, math.ceil(n_rows / candidates_per_block)),
    )
    queries = rows.filter("is_query").selectExpr(
        "row",
        "vec_id",
        "vector",
        f"{-bound}L AS low",
        f"{min(k, n_rows - 1)}L AS wanted",
    )
    span = 1 << (2 * bound).bit_length()
    while span > 1:
        width = max(1, span >> bits_per_pass)
        histogram_fn = partial(_build_score_histograms, bound, span, width)
        counts = map_groups(
            to_tiles(queries), ["tile"], histogram_fn, "row long, bin long, scores long"
        )
        queries = checkpointed(_narrow_score_ranges(queries, counts, width))
        span = width

    schema = "row long, query_id long, vec_id long, score long"
    matches = map_groups(
        to_tiles(queries), ["tile"], partial(_select_top_k_candidates, bound), schema
    )
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "vec_id"))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _assign_tiles(
    candidates: DataFrame, query_blocks: int, candidate_blocks: int, queries: DataFrame
) -> DataFrame:
    """Hash rows into blocks and replicate each row to every tile that includes its block."""

    def replicate(
        df: DataFrame, n_blocks: int, n_other_blocks: int, tile: str
    ) -> DataFrame:
        block_cols = {
            "own": pmod(xxhash64("row"), lit(n_blocks)),
            "other": explode(expr(f"sequence(0L, {n_other_blocks - 1})")),
        }
        return (
            df.withColumns(block_cols).withColumn("tile", expr(tile)).drop(*block_cols)
        )

    left = replicate(
        queries, query_blocks, candidate_blocks, f"own * {candidate_blocks} + other"
    )
    right = replicate(
        candidates, candidate_blocks, query_blocks, f"other * {candidate_blocks} + own"
    )
    return left.unionByName(right, allowMissingColumns=True)


def _narrow_score_ranges(
    queries: DataFrame, counts: DataFrame, width: int
) -> DataFrame:
    """Narrow each query's range to the bin of its k-th score and update the count still needed."""
    bins_desc_window = Window.partitionBy("row").orderBy(desc("bin"))
    return (
        counts.groupBy("row", "bin")
        .agg(F.sum("scores").alias("scores"))
        .withColumn("above", F.sum("scores").over(bins_desc_window) - col("scores"))
        .join(queries.hint("merge"), "row")
        .filter("above < wanted AND wanted <= above + scores")
        .selectExpr(
            "row",
            "vec_id",
            "vector",
            f"low + bin * {width}L AS low",
            "wanted - above AS wanted",
        )
    )


def _build_score_histograms(
    bound: int, span: int, width: int, tile: pa.Table
) -> np.ndarray:
    """Build a score histogram for each query in a tile.

    Bins below the tile's local k-th score cannot contain the global one, so they are pruned.
    """
    histograms = [np.empty((3, 0), np.int64)]
    for query, _, margins in _score_tile(tile, bound):
        counts = np.bincount(margins[(margins >= 0) & (margins < span)] // width)
        counts_above = lengths_to_offsets(counts[::-1])[-2::-1]
        bins = np.flatnonzero((counts > 0) & (counts_above < query["wanted"]))
        histograms.append([np.full(len(bins), query["row"]), bins, counts[bins]])
    return np.hstack(histograms)


def _select_top_k_candidates(bound: int, tile: pa.Table) -> np.ndarray:
    """Select a tile's candidates above each query's k-th score, plus at most ``wanted`` ties."""
    matches = [np.empty((4, 0), np.int64)]
    for query, ids, margins in _score_tile(tile, bound):
        selected = np.append(
            np.flatnonzero(margins > 0), np.flatnonzero(margins == 0)[: query["wanted"]]
        )
        query_cols = [np.full(len(selected), query[name]) for name in ("row", "vec_id")]
        matches.append([*query_cols, ids[selected], margins[selected] + query["low"]])
    return np.hstack(matches)


def _score_tile(
    tile: pa.Table, bound: int
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each query, the candidate ids in ascending order, and their scores minus ``low``."""
    queries = tile.filter(tile["low"].is_valid())
    candidates = tile.filter(tile["low"].is_null()).sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    row_ids = candidates["row"].to_numpy()
    exact_dtype = np.float64 if bound < MAX_EXACT_DOUBLE_INT else np.int64
    left, right = (
        _to_matrix(side["vector"], exact_dtype) for side in (queries, candidates)
    )
    n_dims = min(left.shape[1], right.shape[1])

    batch_size = max(1, SCORES_PER_BATCH // max(1, len(ids)))
    states = queries.drop_columns("vector").to_pylist()
    for start in range(0, len(states), batch_size):
        scores = (
            left[start : start + batch_size, :n_dims] @ right[:, :n_dims].T
        ).astype(np.int64)
        for query, query_scores in zip(
            states[start : start + batch_size], scores, strict=True
        ):
            yield query, ids, np.where(
                row_ids == query["row"], -1, query_scores - query["low"]
            )


def _to_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix
