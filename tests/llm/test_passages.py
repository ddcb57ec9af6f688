"""Compact windows match their definition, and deduplication removes the expected passages."""

import random
from itertools import combinations, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from flatledger.llm.arrays import draws, lengths_to_offsets, hash_ranges
from flatledger.llm.passages import build_compact_windows, remove_repeated_passages
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    replace_words,
    make_edge_case_documents,
    generate_text,
    collect_sorted_rows,
    words,
)


def run_passage_deduplication(spark, rows, partitions=3):
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).repartition(partitions)
    return {row.doc_id: row for row in remove_repeated_passages(docs).collect()}


def brute_force_remaining_words(rows):
    """Return each document's words after deduplication, by checking every shingle range."""
    seen, remaining_words = set(), {}
    for doc_id, text in sorted(rows):
        doc_words, removed = text.split(), set()
        shingles = [
            tuple(doc_words[pos : pos + 5]) for pos in range(len(doc_words) - 4)
        ]
        repeated = [pos for pos, shingle in enumerate(shingles) if shingle in seen]
        longest_ranges = {
            first: last
            for first, last in combinations(range(len(repeated)), 2)
            if 46 <= repeated[last] - repeated[first] + 1 <= (last - first + 1) * 9 / 8
        }
        for first, last in longest_ranges.items():
            for pos, next_pos in pairwise(repeated[first : last + 1]):
                gap = range(pos + 5, next_pos)
                removed.update(range(pos, pos + 5), range(next_pos, next_pos + 5))
                removed.update(gap if len(gap) < 5 else [])
        remaining_words[doc_id] = [
            word for pos, word in enumerate(doc_words) if pos not in removed
        ]
        seen.update(shingles)
    return remaining_words


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=25), max_size=4), st.integers(1, 6)
)
def test_each_long_range_is_in_exactly_one_window_rooted_at_its_minimum(
    sequences, width
):
    values = [value for sequence in sequences for value in sequence]
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    hashes = np.array(values, np.uint64) << np.uint64(32)
    covered_ranges = [
        (first, end, values[root])
        for start, root, stop in zip(
            *build_compact_windows(hashes, offsets, width), strict=True
        )
        for first in range(start, root + 1)
        for end in range(max(root + 1, first + width), stop + 1)
    ]
    assert sorted(covered_ranges) == [
        (first, end, min(values[first:end]))
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True)
        for first in range(start, stop)
        for end in range(first + width, stop + 1)
    ]


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 2), max_size=20))
def test_range_hashes_are_equal_iff_values_are_equal(values):
    starts, ends = np.triu_indices(len(values) + 1, 1)
    hashes = hash_ranges(draws(np.array(values, np.uint64), 0), starts, ends).tolist()
    contents = [
        tuple(values[start:end]) for start, end in zip(starts, ends, strict=True)
    ]
    assert (
        len(set(hashes))
        == len(set(contents))
        == len(set(zip(hashes, contents, strict=True)))
    )


def test_detects_excerpt_spanning_duplicate_passage_boundary(either):
    old, new = words("old", 300), words("new", 300)
    texts = [old, old + new, old + new, ["begins", *old[-30:], *new[:30], "ends"]]
    result = run_passage_deduplication(
        either, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    assert [result[doc_id].text.split() for doc_id in range(4)] == [
        old,
        new,
        [],
        ["begins", "ends"],
    ]


def test_removes_fifty_word_repeats_and_keeps_shorter_or_dissimilar_passages(either):
    threshold_text = generate_text("fifty", 50)
    short_text = generate_text("short", 49)
    long_text = generate_text("long", 200)
    rows = [
        (
            1,
            f"one {threshold_text} two {short_text} three {long_text} four {long_text}",
        ),
        (2, f"é😀 begins\n{threshold_text.upper()}\nand ends"),
        (3, f"five {short_text} six"),
        (4, f"seven {replace_words(long_text, [47, 120])} eight"),
        (5, replace_words(long_text, range(5, 200, 12), "other")),
        (6, threshold_text),
        (7, f"{threshold_text} {generate_text(7, 30)} {long_text} "),
    ]
    result = run_passage_deduplication(either, rows)
    assert {doc_id: row.text for doc_id, row in result.items()} == dict(rows) | {
        2: "é😀 begins\nand ends",
        4: "seven eight",
        6: "",
        7: generate_text(7, 30),
    }
    assert [result[doc_id].removed_words for doc_id in range(1, 8)] == [
        0,
        50,
        0,
        200,
        0,
        50,
        250,
    ]
    assert list(map(tuple, result[2].removed_passages)) == [
        (10, 11 + len(threshold_text))
    ]


def test_removes_all_exact_repeats_and_preserves_unique_words(spark):
    rng = random.Random(4)
    source = words("source", 1_500)
    rows = []
    for doc_id in range(90):
        start = rng.randrange(1_400)
        excerpt = source[start : start + rng.randint(20, 110)]
        boilerplate = words("everywhere", 55) if doc_id % 3 == 0 else []
        unique_words = [
            [f"fresh{doc_id}.{part}.{pos}" for pos in range(20)] for part in range(2)
        ]
        rows.append(
            (
                doc_id,
                " ".join([*unique_words[0], *excerpt, *unique_words[1], *boilerplate]),
            )
        )
    result = run_passage_deduplication(spark, rows)
    assert result == run_passage_deduplication(spark, rows[::-1], partitions=1)

    seen = set()
    for doc_id, text in rows:
        doc_words, remaining_words = text.split(), result[doc_id].text.split()
        windows, remaining_windows = (
            {tuple(tokens[pos : pos + 50]) for pos in range(len(tokens) - 49)}
            for tokens in (doc_words, remaining_words)
        )
        starts = [
            pos
            for pos in range(len(doc_words))
            if tuple(doc_words[pos : pos + 50]) in seen
        ]
        assert len(doc_words) - len(remaining_words) >= len(
            {pos + offset for pos in starts for offset in range(50)}
        )
        assert not remaining_windows & seen
        assert result[doc_id].text.count("fresh") == 40
        seen |= windows
    assert (
        sum(generate_text("everywhere", 55) in row.text for row in result.values()) == 1
    )


def test_removes_passages_of_varying_length_despite_multi_word_edits(either):
    edits = [
        (100, [49, 50]),
        (60, [29, 30]),
        (151, [49, 50, 100, 101]),
        (400, [30, 31, 32]),
    ]
    rows = []
    for doc_id, (length, positions) in enumerate(
        [*edits, (58, [28, 29]), (57, [28, 29])]
    ):
        source = generate_text(doc_id, length)
        rows += [
            (doc_id, source),
            (10 + doc_id, f"begins {replace_words(source, positions)} ends"),
        ]
    result = run_passage_deduplication(either, rows)
    assert [result[doc_id].removed_words for doc_id in range(10, 16)] == [
        100,
        60,
        151,
        400,
        58,
        0,
    ]
    assert {
        doc_id: row.text.split() for doc_id, row in result.items()
    } == brute_force_remaining_words(rows)


def test_deduplication_of_edited_copies_matches_brute_force(spark):
    rng, rows = random.Random(8), []
    for doc_id in range(150):
        length = rng.randint(50, 220)
        starts = rng.sample(range(length - 8), rng.randint(1, 3))
        positions = {
            start + offset for start in starts for offset in range(rng.randint(1, 8))
        }
        source = generate_text(doc_id, length)
        rows += [
            (doc_id, source),
            (1_000 + doc_id, replace_words(source, positions, f"changed{doc_id}.")),
        ]
    result = run_passage_deduplication(spark, rows)
    assert {
        doc_id: row.text.split() for doc_id, row in result.items()
    } == brute_force_remaining_words(rows)


def test_no_false_negatives_at_threshold(spark):
    rows = []
    for doc_id in range(600):
        source = generate_text(doc_id, 50)
        rows += [
            (doc_id, source),
            (1_000 + doc_id, replace_words(source, [5 + doc_id % 40])),
        ]
    result = run_passage_deduplication(spark, rows)
    assert [doc_id for doc_id in range(1_000, 1_600) if result[doc_id].text] == []


def test_long_match_extends_into_heavily_edited_suffix(spark):
    source = generate_text("far", 2_000)
    rows = [
        (1, source),
        (2, replace_words(source, [*range(1_500, 1_650), *range(1_660, 2_000)])),
    ]
    assert run_passage_deduplication(spark, rows)[2].text.split() == [
        word for word in rows[1][1].split() if word.startswith("changed")
    ]


def test_duplicate_rows_do_not_double_count_shingles(spark):
    source = generate_text("source", 57)
    rows = [(1, source), *[(2, replace_words(source, [28, 29]))] * 6]
    docs = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), DOCUMENTS_SCHEMA
    )
    assert collect_sorted_rows(remove_repeated_passages(docs), "doc_id", "text") == rows


def test_handles_edge_case_rows(spark):
    duplicate_text = generate_text("twice", 60)
    repetitive_text = "la " * 40_000
    rows = [
        *make_edge_case_documents(),
        (70, duplicate_text),
        (70, duplicate_text),
        (80, repetitive_text),
    ]
    later_duplicates = [
        (None, duplicate_text),
        (81, repetitive_text),
        (50, generate_text("long", 30_000)),
    ]
    extra_columns = {
        name: lit(name) for name in ("row", "spans", "document", "removed_words")
    }
    docs = (
        spark.createDataFrame(rows + later_duplicates, DOCUMENTS_SCHEMA)
        .coalesce(2)
        .withColumns(extra_columns)
    )
    result = remove_repeated_passages(docs)
    assert result.columns == [*docs.columns, "removed_passages"]
    expected = [
        (*row, "spans")
        for row in rows + [(doc_id, "") for doc_id, _ in later_duplicates]
    ]
    assert collect_sorted_rows(result, "doc_id", "text", "spans") == sorted(
        expected, key=repr
    )
