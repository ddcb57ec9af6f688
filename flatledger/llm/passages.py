"""Remove long passages that are exact or near duplicates of text in an earlier document.

In this module, a token is a word shingle, and a stretch is a sliding window with as many tokens
as a minimum-length passage.

1. For each of several hash functions, a Cartesian tree over the token hashes splits a document
   into compact windows. All stretches in a window share one min-hash, the window's root (Peng,
   Wang and Deng, SIGMOD 2023). There are only about two windows per stretch length of text.
2. Windows are grouped by min-hash, and those that collide across documents are regrouped by row.
3. An interval join within each document finds the stretches that fall in colliding windows for
   enough hash functions. An exact duplicate collides for all of them. An edited stretch may be
   missed by chance, but it always keeps some run of tokens intact. Windows of that narrower
   width, called seeds, are therefore guaranteed to collide, and one matching seed is enough.
4. A passage is verified if enough of its tokens occur in earlier documents. If an earlier document
   contains a whole window verbatim, one content hash confirms all of its tokens. Only the
   remaining tokens around the candidates are looked up individually.

No step compares documents pairwise, so a passage in a billion documents costs a billion lookups.
"""

import math
import re
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from flatledger.llm.arrays import (
    to_list_array,
    find_covered_intervals,
    draws,
    lengths_to_offsets,
    parent_indices,
    hash_ranges,
    concat_ranges,
    run_offsets,
)
from flatledger.llm.tasks import add_columns, map_slices, text_or_empty
from flatledger.llm.words import WORD_PATTERN, compute_shingle_hashes
from flatledger.operators.sparse_joins import join_sparse
from flatledger.sources.workspace import Measured, measured

MAX_DOC_ID = 2**63 - 1
LOW_32_MASK = (1 << 32) - 1
# An odd multiplier, which permutes the 32-bit integers, and its modular inverse.
PERMUTATION_MULTIPLIER = 0x9E3779B1
INVERSE_PERMUTATION_MULTIPLIER = pow(PERMUTATION_MULTIPLIER, -1, 1 << 32)

# A ``span`` packs a token range into a long: start in the high 32 bits, end in the low 32 bits.
OCCURRENCE_SCHEMA = "key long, rank long, row long, span long, is_met boolean"
WINDOW_SCHEMA = f"{OCCURRENCE_SCHEMA}, kind long"
SPAN_SCHEMA = "row long, spans array<long>"
CANDIDATE_SCHEMA = f"{SPAN_SCHEMA}, copied array<long>"
MIN_HASH, CONTENT, SEED = range(3)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for duplicate passage detection. Words are lowercased before comparison.

    A duplicate passage has at least ``min_words`` words, and starts and ends with a shingle found
    in an earlier document. It has enough such shingles for two passages of its length to reach the
    Jaccard ``similarity``. Exact duplicates are always detected, as are copies with substituted or
    inserted words. A passage assembled from fragments shorter than ``intact_run`` is detected if
    ``min_collisions`` of the ``hashes`` functions collide near the fragments and their sources.

    Passages have no maximum length. Their duplicate words are removed, along with gaps of fewer
    than ``shingle_words`` new words between them. Longer runs of new words are kept.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    min_collisions: int = 2

    @property
    def stretch(self) -> int:
        """Number of tokens in a passage of ``min_words`` words."""
        return self.min_words - self.shingle_words + 1

    @property
    def density(self) -> Fraction:
        """Minimum fraction of a passage's tokens that must be duplicates."""
        similarity = Fraction(self.similarity).limit_denominator()
        return 2 * similarity / (1 + similarity)

    @property
    def edit_gap(self) -> int:
        """Number of tokens changed by the smallest edit, a deletion."""
        return max(self.shingle_words - 1, 1)

    @property
    def intact_run(self) -> int:
        """Length of the unedited token run guaranteed in any copy, even with evenly spaced edits."""
        min_shared = math.ceil(self.density * self.stretch)
        edits_per_token = (1 / self.density - 1) / self.edit_gap
        return min(
            math.ceil(num_shared / (1 + math.floor(num_shared * edits_per_token)))
            for num_shared in range(min_shared, 2 * min_shared + 1)
        )

    @property
    def reach(self) -> int:
        """Maximum number of tokens outside intact runs that one token in a run compensates for."""
        max_fragment_density = Fraction(
            self.intact_run - 1, self.intact_run - 1 + self.edit_gap
        )
        return math.ceil((1 - self.density) / (self.density - max_fragment_density))


class CompactWindows(NamedTuple):
    """Windows where every subrange of ``start:end`` containing ``root`` has its min-hash there."""

    start: np.ndarray
    root: np.ndarray
    end: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, repeats: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return every row of ``docs`` with duplicate passages removed from its ``text``.

    A passage is kept in the document with the smallest ``doc_id``. ``removed_passages`` lists the
    removed ``[start, end)`` ranges in code points of the original text, and ``removed_words``
    counts their words. A range includes trailing whitespace, or leading whitespace at end of text.

    Duplicates within a document are kept. Rows with the same id count as one document, as do all
    rows with a null id, which are ordered last. Null, empty and short texts are unchanged. The two
    output columns overwrite existing columns of the same name; all others pass through.
    """
    texts = docs.select(
        _row_key(), _document_rank(), text_or_empty("text").alias("text")
    )
    windows = map_slices(texts, partial(_window_occurrences, repeats), WINDOW_SCHEMA)
    collisions = (
        _filter_matched_occurrences(windows, earliest_too=col("kind") != CONTENT)
        .groupBy("row")
        .agg(
            expr(f"collect_list(span) FILTER (WHERE kind = {MIN_HASH}) AS spans"),
            expr(f"collect_list(span) FILTER (WHERE kind = {CONTENT}) AS copied"),
            expr(f"collect_list(span) FILTER (WHERE kind = {SEED}) AS seeds"),
        )
    )
    candidate_spans = map_slices(
        collisions, partial(_find_candidate_spans, repeats), CANDIDATE_SCHEMA
    )
    candidates = measured(candidate_spans.filter("size(spans) + size(copied) > 0"))

    candidate_texts = join_sparse(
        texts, candidates.part(candidates.rows.drop("copied")), "row", "inner"
    )
    tokens = map_slices(
        candidate_texts, partial(_token_occurrences, repeats), OCCURRENCE_SCHEMA
    )
    repeated = (
        _filter_matched_occurrences(tokens, earliest_too=lit(False))
        .select("row", "span")
        .union(candidates.rows.select("row", explode("copied")))
        .groupBy("row")
        .agg(collect_list("span").alias("spans"))
    )
    passages = map_slices(repeated, partial(_verify_passages, repeats), SPAN_SCHEMA)
    return _strip_passages(docs, measured(passages.filter("size(spans) > 0")))


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, min_width: int
) -> CompactWindows:
    """Return the nodes of each list's Cartesian tree that span at least ``min_width`` tokens.

    All trees are built together, top-down and level by level. Hashes are compared on their high
    32 bits. Ties are broken by permuted position, which keeps trees shallow for repetitive text.
    """
    permuted_positions = np.arange(len(hashes), dtype=np.uint32) * np.uint32(
        PERMUTATION_MULTIPLIER
    )
    sort_keys = np.append(
        hashes & ~np.uint64(LOW_32_MASK) | permuted_positions, np.uint64(0)
    )
    starts, ends = offsets[:-1], offsets[1:]
    levels = [np.empty((3, 0), np.int64)]
    while (meets_min_width := ends - starts >= min_width).any():
        starts = starts[meets_min_width]
        ends = ends[meets_min_width]
        min_keys = np.minimum.reduceat(sort_keys, _interleave(starts, ends))[::2]
        roots = (
            min_keys.astype(np.uint32) * np.uint32(INVERSE_PERMUTATION_MULTIPLIER)
        ).astype(np.int64)
        levels.append([starts, roots, ends])
        starts = _interleave(starts, roots + 1)
        ends = _interleave(roots, ends)
    return CompactWindows(*np.hstack(levels))


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.column_stack([first, second]).ravel()


def _document_rank() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("rank")


def _row_key() -> Column:
    """Build a surrogate key that distinguishes rows even when ids are null or duplicated."""
    return xxhash64(_document_rank(), text_or_empty("text")).alias("row")


def _window_occurrences(
    repeats: PassageDedupConfig, rows: pa.Array, ranks: pa.Array, texts: pa.Array
) -> list:
    """Emit each window keyed by min-hash, spanning the start positions of its stretches.

    Windows from one hash function are also emitted keyed by content hash, spanning all their
    tokens. Seeds are likewise emitted with their full token spans.
    """
    tokens, offsets = compute_shingle_hashes(texts, repeats.shingle_words)

    def build_occurrences(
        keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: int
    ) -> list:
        doc_idx = np.searchsorted(offsets, starts, side="right") - 1
        spans = _pack_spans(starts - offsets[doc_idx], ends - offsets[doc_idx])
        columns = _preaggregate_occurrences(
            rows, ranks, doc_idx, keys, spans, earliest_too=kind != CONTENT
        )
        return [*columns, np.full(len(columns[0]), kind)]

    min_hash_windows = []
    for hash_idx in range(repeats.hashes):
        hashes = draws(tokens, hash_idx)
        start, root, end = build_compact_windows(hashes, offsets, repeats.stretch)
        first_start = np.maximum(start, root - repeats.stretch + 1)
        last_start = np.minimum(root, end - repeats.stretch)
        min_hash_windows.append(
            [hashes[root].view(np.int64), first_start, last_start + 1]
        )
    bounds = first_start, last_start + repeats.stretch
    by_content = build_occurrences(
        hash_ranges(tokens, *bounds).view(np.int64), *bounds, CONTENT
    )
    by_min_hash = build_occurrences(*np.hstack(min_hash_windows), MIN_HASH)
    by_seed = build_occurrences(*_generate_seeds(repeats, tokens, offsets), SEED)
    columns = list(
        map(np.concatenate, zip(by_min_hash, by_content, by_seed, strict=True))
    )
    # Shuffle data compresses better when each document's windows are contiguous.
    rank_order = np.argsort(columns[1], kind="stable")
    return [column[rank_order] for column in columns]


def _generate_seeds(
    repeats: PassageDedupConfig, tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return seed keys and token ranges. Seeds shared by two documents cover their intact runs.

    Each key hashes two tokens one shingle apart, because single tokens often match by chance.
    """
    step = min(repeats.shingle_words, repeats.intact_run // 2)
    width = repeats.intact_run - step
    counts = np.maximum(np.diff(offsets) - step, 0)
    positions = concat_ranges(offsets[:-1], counts)
    hashes = draws(tokens[positions], 0) + tokens[positions + step]
    start, root, end = build_compact_windows(hashes, lengths_to_offsets(counts), width)
    first_start = np.maximum(start, root - width + 1)
    last_start = np.minimum(root, end - width)
    return (
        hashes[root].view(np.int64),
        positions[first_start],
        positions[last_start] + repeats.intact_run,
    )


def _token_occurrences(
    repeats: PassageDedupConfig,
    rows: pa.Array,
    ranks: pa.Array,
    texts: pa.Array,
    candidates: pa.Array,
) -> list:
    tokens, offsets = compute_shingle_hashes(texts, repeats.shingle_words)
    doc_idx, starts, ends = _unpack_spans(candidates)
    lengths = np.maximum(np.minimum(ends, np.diff(offsets)[doc_idx]) - starts, 0)
    doc_idx = np.repeat(doc_idx, lengths)
    positions = concat_ranges(starts, lengths)
    keys = tokens[offsets[doc_idx] + positions].view(np.int64)
    return _preaggregate_occurrences(
        rows,
        ranks,
        doc_idx,
        keys,
        _pack_spans(positions, positions + 1),
        earliest_too=False,
    )


def _preaggregate_occurrences(
    rows: pa.Array,
    ranks: pa.Array,
    doc_idx: np.ndarray,
    keys: np.ndarray,
    spans: np.ndarray,
    earliest_too: bool,
) -> list:
    """Resolve matches within the batch to avoid hot keys in the shuffle.

    For each key, only the batch's earliest document is shuffled by that key. The others are already
    matched and use their row key instead. ``earliest_too`` marks both sides of a match.
    Duplicate rows in the batch are emitted once.
    """
    is_first_copy = np.zeros(len(rows), bool)
    is_first_copy[np.unique(rows, return_index=True)[1]] = True
    order = np.argsort(keys)
    rows = rows.to_numpy()[doc_idx]
    ranks = ranks.to_numpy()[doc_idx]

    group_offsets = run_offsets(keys[order])
    group_idx = np.empty(len(keys), np.int64)
    group_idx[order] = parent_indices(group_offsets)
    min_rank = np.minimum.reduceat(ranks[order], group_offsets[:-1])[group_idx]
    max_rank = np.maximum.reduceat(ranks[order], group_offsets[:-1])[group_idx]
    is_matched = (max_rank if earliest_too else ranks) > min_rank
    columns = [np.where(ranks > min_rank, rows, keys), ranks, rows, spans, is_matched]
    return [column[is_first_copy[doc_idx]] for column in columns]


def _filter_matched_occurrences(
    occurrences: DataFrame, earliest_too: Column
) -> DataFrame:
    """Keep occurrences whose key is in an earlier document, or in any other if ``earliest_too``."""
    key_window = Window.partitionBy("key")
    comparison_rank = when(earliest_too, F.max("rank").over(key_window)).otherwise(
        col("rank")
    )
    is_matched = col("is_met") | (F.min("rank").over(key_window) < comparison_rank)
    return occurrences.withColumn("is_met", is_matched).filter("is_met")


def _find_candidate_spans(
    repeats: PassageDedupConfig,
    rows: pa.Array,
    windows: pa.Array,
    contents: pa.Array,
    seeds: pa.Array,
) -> list:
    """Return the token spans to look up and those known to be copied from an earlier document.

    Lookup spans cover stretches with enough collisions, padded by one stretch on each side, and
    the furthest a passage could extend from each seed. Known copies are excluded: later documents
    do not need them either, because they can match the earlier document instead.
    """
    doc_idx, starts, ends = _unpack_spans(contents)
    copied_spans = find_covered_intervals(
        _pack_spans(doc_idx, starts), _pack_spans(doc_idx, ends)
    )
    doc_idx, starts, ends = _unpack_spans(windows)
    starts, ends = find_covered_intervals(
        _pack_spans(doc_idx, starts), _pack_spans(doc_idx, ends), repeats.min_collisions
    )
    collision_spans = _expand_spans(starts, ends + repeats.stretch, repeats.stretch)
    doc_idx, starts, ends = _unpack_spans(seeds)
    starts, ends = find_covered_intervals(
        _pack_spans(doc_idx, starts), _pack_spans(doc_idx, ends)
    )
    intact_counts = np.bincount(starts >> 32, ends - starts).astype(np.int64)[
        starts >> 32
    ]
    seed_spans = _expand_spans(starts, ends, repeats.reach * intact_counts)
    expanded_spans = map(np.append, collision_spans, seed_spans)
    # An interval with swapped endpoints has coverage -1, which subtracts it from the result.
    lookup_spans = find_covered_intervals(
        *map(np.append, find_covered_intervals(*expanded_spans), copied_spans[::-1])
    )
    return [
        rows,
        _group_spans_by_row(len(rows), *lookup_spans),
        _group_spans_by_row(len(rows), *copied_spans),
    ]


def _expand_spans(
    starts: np.ndarray, ends: np.ndarray, padding: int | np.ndarray
) -> tuple[np.ndarray, ...]:
    return np.maximum(starts - padding, starts & ~LOW_32_MASK), np.minimum(
        ends + padding, ends | LOW_32_MASK
    )


def _verify_passages(
    repeats: PassageDedupConfig, rows: pa.Array, repeated: pa.Array
) -> list:
    """Return duplicate word spans of verified passages, including edits shorter than a shingle."""
    doc_idx, starts, ends = _unpack_spans(repeated)
    starts, ends = find_covered_intervals(
        _pack_spans(doc_idx, starts), _pack_spans(doc_idx, ends)
    )
    run_idx = np.arange(len(starts))
    last_run = _find_furthest_dense_runs(starts, ends, repeats.density)
    last_covered = np.maximum.accumulate(
        np.where(ends[last_run] - starts >= repeats.stretch, last_run, -1)
    )
    word_ends = ends + repeats.shingle_words - 1
    next_starts = np.roll(starts, -1)
    is_edit = (last_covered > run_idx) & (
        next_starts - word_ends < repeats.shingle_words
    )
    word_spans = (
        starts[last_covered >= run_idx],
        np.where(is_edit, next_starts, word_ends)[last_covered >= run_idx],
    )
    return [rows, _group_spans_by_row(len(rows), *find_covered_intervals(*word_spans))]


def _find_furthest_dense_runs(
    starts: np.ndarray, ends: np.ndarray, density: Fraction
) -> np.ndarray:
    """For each token run, find the last run in its row up to which coverage meets ``density``.

    Including its first and last runs in full only makes a range longer and denser, so only run
    boundaries are checked. A range qualifies if the cumulative surplus ends no lower than it began.
    """
    cumulative_lengths = lengths_to_offsets(ends - starts)
    positions = np.append(starts, ends)
    surplus = (
        np.append(cumulative_lengths[:-1], cumulative_lengths[1:]) * density.denominator
    )
    surplus -= (positions & LOW_32_MASK) * density.numerator
    # Rank each row's surplus below that of all preceding rows, so no range crosses a row boundary.
    start_levels, end_levels = _pack_spans(
        -(positions >> 32), np.unique_inverse(surplus)[1]
    ).reshape(2, -1)
    suffix_max = np.maximum.accumulate(end_levels[::-1])[::-1]
    return np.searchsorted(-suffix_max, -start_levels, side="right") - 1


def _pack_spans(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high << 32 | low


def _unpack_spans(
    span_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    spans = span_lists.flatten().to_numpy()
    return (
        parent_indices(span_lists.offsets.to_numpy()),
        spans >> 32,
        spans & LOW_32_MASK,
    )


def _group_spans_by_row(
    rows: int, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Build per-row span lists from sorted ranges with the row index in their high 32 bits."""
    offsets = np.searchsorted(starts >> 32, np.arange(rows + 1))
    return to_list_array(offsets, _pack_spans(starts & LOW_32_MASK, ends & LOW_32_MASK))


def _strip_passages(docs: DataFrame, passages: Measured) -> DataFrame:
    docs_with_spans = join_sparse(
        docs.select(_row_key(), struct("*").alias("document")), passages, "row"
    )
    has_passages = col("spans").isNotNull()
    stripped = add_columns(
        docs_with_spans,
        [when(has_passages, col("document.text")), col("spans")],
        _strip_passages_from_batch,
        "text string, removed_words long, removed_passages array<struct<start: long, end: long>>",
    )
    document = col("document").withField("text", coalesce("text", "document.text"))
    for name in ("removed_words", "removed_passages"):
        document = document.withField(name, col(name))
    return stripped.select(document.alias("document")).select("document.*")


def _strip_passages_from_batch(texts: pa.Array, passages: pa.Array) -> list:
    results = [
        (
            _strip_passages_from_text(text, [divmod(span, 1 << 32) for span in spans])
            if spans
            else (None, 0, [])
        )
        for text, spans in zip(texts.to_pylist(), passages.to_pylist(), strict=True)
    ]
    return [list(column) for column in zip(*results, strict=True)]


def _strip_passages_from_text(
    text: str, passages: list[tuple[int, int]]
) -> tuple[str, int, list]:
    word_spans = [word.span() for word in re.finditer(WORD_PATTERN, text)]
    removed_spans, text_parts, cursor = [], [], 0
    for start, end in passages:
        if end < len(word_spans):
            removed_spans.append((word_spans[start][0], word_spans[end][0]))
        else:
            removed_spans.append((word_spans[start - 1][1] if start else 0, len(text)))
        text_parts.append(text[cursor : removed_spans[-1][0]])
        cursor = removed_spans[-1][1]
    return (
        "".join([*text_parts, text[cursor:]]),
        sum(end - start for start, end in passages),
        removed_spans,
    )
