"""Test the operators against brute-force references, on both the default and hot-key code paths."""

from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, spark_partition_id

from flatledger.operators.clipping import sigma_clip
from flatledger.operators.components import connected_components
from flatledger.operators.copies import expand_counters
from flatledger.operators.joins import join_lookup
from flatledger.operators.near_names import build_fuzzy_edges, find_fuzzy_matches
from flatledger.operators.overlaps import overlap_join
from flatledger.operators.quantiles import exact_quantiles
from flatledger.operators.regression import fit_within_groups
from flatledger.operators.running import add_running_aggregates
from flatledger.operators.skyline import skyline
from tests.brute_force import connected_sets, edit_distance
from tests.samples import make_dataframe


@pytest.fixture
def random():
    return Random(7)


def generate_skewed_keys(rng, count):
    """Return keys split roughly equally between one hot key, nulls and rare keys."""
    return [
        rng.choice(["hot", None, f"rare {rng.randrange(60)}"]) for _ in range(count)
    ]


def generate_short_names(rng, count):
    return sorted(
        {"".join(rng.choices("ABÉ🏠", k=rng.randrange(10))) for _ in range(count)}
    )


def add_typos(name, rng):
    """Apply up to three random insertions, deletions or substitutions to the name."""
    for _ in range(3):
        pos = rng.randint(0, len(name))
        name = name[:pos] + rng.choice(["", "A", "\0"]) + name[pos + rng.randrange(2) :]
    return name


def collect_as_multiset(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(either, random, how, nulls_match):
    df = make_dataframe(
        either,
        enumerate(generate_skewed_keys(random, 200)),
        number="bigint",
        key="string",
    )
    entries = [("hot", 1), ("hot", 2), (None, 3), ("rare 1", 4), ("unused", 5)]
    lookup_df = make_dataframe(either, entries, key="string", entry="bigint")
    join_condition = expr("key <=> other" if nulls_match else "key = other")
    expected_df = df.join(
        lookup_df.withColumnRenamed("key", "other"), join_condition, how
    ).drop("other")

    joined_df = join_lookup(df.repartition(4), lookup_df, ["key"], how, nulls_match)
    assert collect_as_multiset(
        joined_df.select(expected_df.columns)
    ) == collect_as_multiset(expected_df)


def test_running_aggregates_include_tied_rows(either, random):
    rows = [
        (key, random.randrange(40), random.randrange(9))
        for key in generate_skewed_keys(random, 300)
    ]
    result = add_running_aggregates(
        make_dataframe(either, rows, key="string", place="bigint", value="bigint"),
        ["key"],
        ["place"],
        running={"so_far": (F.sum, "value")},
        totals={"last_place": (F.max, "place")},
    )

    def build_expected_row(key, position, value):
        group = [row for row in rows if row[0] == key]
        running_sum = sum(row[2] for row in group if row[1] <= position)
        return key, position, value, running_sum, max(row[1] for row in group)

    assert collect_as_multiset(result) == Counter(
        build_expected_row(*row) for row in rows
    )


def test_exact_quantiles_match_numpy(either, random):
    rows = [
        (key, random.choice([None, *range(50)]))
        for key in generate_skewed_keys(random, 400)
    ]
    probabilities = {"least": 0, "low": 0.1, "middle": 0.5, "most": 1}
    df = make_dataframe(either, rows, key="string", value="double")
    result = exact_quantiles(df, ["key"], "value", probabilities).collect()

    assert {group.key for group in result} == {
        key for key, value in rows if value is not None
    }
    for group in result:
        values = [
            value for key, value in rows if key == group.key and value is not None
        ]
        expected = np.quantile(values, list(probabilities.values()))
        assert [group[name] for name in probabilities] == pytest.approx(expected)
        assert group.size == len(values)


def test_sigma_clip_iterates_until_convergence(either, random):
    groups = {
        "long tail": [100.0 + i % 3 for i in range(40)]
        + [10.0**n for n in range(3, 9)],
        None: [random.lognormvariate(0, 1) for _ in range(60)],
        "on the bound": [1.0] * 9 + [11.0],
        "equal": [0.1] * 30,
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    result = sigma_clip(
        make_dataframe(either, rows, key="string", value="double"), ["key"], "value"
    )

    def compute_expected_stats(values):
        inliers, iterations = np.array(values), 0
        while (is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std()).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        return len(values), len(inliers), pytest.approx(inliers.mean()), iterations

    stats_by_key = {row.key: tuple(row[1:]) for row in result.collect()}
    assert stats_by_key == {
        key: compute_expected_stats(values) for key, values in groups.items()
    }


def test_skyline_returns_exactly_the_non_dominated_points(either, random):
    costs = {
        (
            key,
            random.randrange(12),
            random.choice([*range(20), 2**63 - 1]),
        ): random.randrange(30)
        for key in generate_skewed_keys(random, 500)
    }
    points = [
        (*coords, cost + 2 * coords[1] + min(coords[2], 20))
        for coords, cost in costs.items()
    ]
    df = make_dataframe(
        either, points, key="string", size="bigint", term="bigint", cost="bigint"
    )

    def dominates(a, b):
        return (
            a != b and a[0] == b[0] and a[1] >= b[1] and a[2] >= b[2] and a[3] <= b[3]
        )

    non_dominated = [
        point
        for point in points
        if not any(dominates(other, point) for other in points)
    ]
    assert collect_as_multiset(skyline(df, ["key"], "cost", "size", "term")) == Counter(
        non_dominated
    )


def test_connected_components_on_path_star_and_random_graphs(either, random):
    edges = [(node, node + 1) for node in range(60)] + [
        (150, node) for node in range(100, 150)
    ]
    edges += [tuple(random.sample(range(200, 300), 2)) for _ in range(50)]
    components_df = connected_components(
        make_dataframe(either, edges, a="bigint", b="bigint")
    ).rows
    members = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in members) == connected_sets(edges)


def test_fuzzy_matching_finds_all_pairs_within_two_edits(either, random):
    names = generate_short_names(random, 120)
    known_names = generate_short_names(random, 60)
    matches_df = find_fuzzy_matches(
        make_dataframe(either, zip(names), name="string"),
        make_dataframe(either, zip(known_names), name="string"),
    )
    distances = {(*pair, edit_distance(*pair)) for pair in product(names, known_names)}
    assert set(collect_as_multiset(matches_df)) == {
        match for match in distances if match[2] <= 2
    }


@pytest.mark.parametrize("crowd_per_character", [0, 4])
def test_fuzzy_edge_components_match_brute_force(
    either, random, monkeypatch, crowd_per_character
):
    monkeypatch.setattr(
        "flatledger.operators.near_names.CROWD_PER_CHARACTER", crowd_per_character
    )
    similar_names = [
        f"LOT {letter}{digit}" for letter in "ABCDEFGHIJ" for digit in range(10)
    ]
    groups = {
        "a": generate_short_names(random, 70),
        "b": [*similar_names, "LOT", "LOT A1XY", "PLOTS A1", "LOTTERY"],
    }
    for i, name in enumerate(generate_short_names(random, 300) * 4):
        groups[f"pair {i}"] = [name, add_typos(name, random)]
    rows = [
        (key, name, f"{key}/{n}")
        for key in groups
        for n, name in enumerate(groups[key])
    ]
    edges_df = build_fuzzy_edges(
        make_dataframe(either, rows, key="string", name="string", node="string"),
        ["key"],
    )

    expected_edges = [
        (a[2], b[2])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and edit_distance(a[1], b[1]) <= 2
    ]
    assert connected_sets(edges_df.filter("a != b").collect()) == connected_sets(
        expected_edges
    )


def test_overlap_join_returns_each_overlapping_pair_once(either, random):
    def generate_ranges():
        edge_cases = [(None, 3), (9, 2), (0, 2**63 - 1)]
        starts = (random.randrange(200) for _ in range(40))
        return edge_cases + [
            (start, start + random.choice([0, 1, 3, 4, 50])) for start in starts
        ]

    left, right = generate_ranges(), generate_ranges()
    joined_df = overlap_join(
        make_dataframe(either, left, a="bigint", b="bigint"),
        make_dataframe(either, right, c="bigint", d="bigint"),
        ("a", "b"),
        ("c", "d"),
    )
    pairs = (
        left_range + right_range
        for left_range, right_range in product(left[1:], right[1:])
    )
    overlapping = [(a, b, c, d) for a, b, c, d in pairs if max(a, c) <= min(b, d)]
    assert collect_as_multiset(joined_df) == Counter(overlapping)


def test_expand_counters_splits_long_range_across_partitions(huge):
    ranges_df = make_dataframe(
        huge, [(3, 402), (1000, 1001)], first_counter="bigint", last_counter="bigint"
    )
    rows = expand_counters(ranges_df).withColumn("task", spark_partition_id()).collect()
    assert sorted(row.row_counter for row in rows) == [*range(3, 403), 1000, 1001]
    assert max(Counter(row.task for row in rows).values()) <= 110


def test_regression_recovers_slopes_with_group_fixed_effects(spark, random):
    def make_observation(group):
        x, z = group + random.random(), random.random()
        return group, x, z, 1.0, 100 * group + 2 * x - 3 * z

    schema = {"key": "bigint", **dict.fromkeys(["x", "z", "constant", "y"], "double")}
    df = make_dataframe(spark, [make_observation(i % 5) for i in range(200)], **schema)
    terms = fit_within_groups(df, ["key"], ["x", "z", "constant"], "y", ridge=1e-6)
    assert [term.weight for term in terms] == pytest.approx([2, -3, 0], abs=1e-3)
