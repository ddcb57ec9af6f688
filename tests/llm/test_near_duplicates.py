"""ProbMinHash signatures estimate probability Jaccard similarity, and clusters match brute force."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from flatledger import settings
from flatledger.llm.components import find_connected_components
from flatledger.llm.link_verification import TEXTS_PER_BLOCK_CONF
from flatledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from flatledger.llm.probminhash import (
    compute_signatures,
    similarity,
    similarity_upper_bounds,
    build_weighted_shingles,
)
from tests.conftest import create_session_with_conf
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    replace_words,
    make_edge_case_documents,
    generate_text,
    collect_sorted_rows,
)


def weights(text, width=5):
    words = (text or "").lower().encode().split()
    counts = Counter(
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def reference_probability_jaccard(x, y):
    union = x.keys() | y.keys()
    pair_counts = Counter((x[i], y[i]) for i in x.keys() & y.keys())
    return sum(
        n / sum(max(x[j] / xi, y[j] / yi) for j in union)
        for (xi, yi), n in pair_counts.items()
    )


def brute_force_clusters(rows):
    shingle_sets = [weights(text) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (
            labels[a] != labels[b]
            and reference_probability_jaccard(shingle_sets[a], shingle_sets[b])
            >= 0.8 - 1e-9
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    labelled_ids = [
        (doc_id, label) for (doc_id, _), label in zip(rows, labels, strict=True)
    ]
    min_id_by_label = {
        label: doc_id
        for doc_id, label in sorted(
            (pair for pair in labelled_ids if pair[0] is not None)
        )[::-1]
    }
    return sorted(
        ((doc_id, min_id_by_label.get(label)) for doc_id, label in labelled_ids),
        key=repr,
    )


def test_similarity_estimate_and_upper_bound_agree_with_reference():
    rng = random.Random(3)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(size))
        for size in (1, 3, 20, 30, 200, 300, 5_000)
    ]
    shingle_sets = build_weighted_shingles(pa.array(texts), 1)
    signatures = compute_signatures(shingle_sets, 4_096)
    bounds = similarity_upper_bounds(shingle_sets)
    for a, b in combinations(range(len(texts)), 2):
        exact = reference_probability_jaccard(
            weights(texts[a], 1), weights(texts[b], 1)
        )
        assert similarity(
            shingle_sets.part(a, a + 1), shingle_sets.part(b, b + 1)
        ) == pytest.approx(exact)
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(exact, abs=0.03)
        assert bounds[a, b] >= exact - 1e-5


def test_signatures_are_independent_of_batching():
    texts = pa.array([generate_text(seed, seed * 7) for seed in range(40)])
    batched = compute_signatures(build_weighted_shingles(texts, 5), 64)
    individual = [
        compute_signatures(build_weighted_shingles(texts[i : i + 1], 5), 64)[0]
        for i in range(40)
    ]
    assert (batched == individual).all()


def test_clusters_match_brute_force_on_edge_cases_and_at_threshold(spark):
    base = generate_text("base", 49)
    chain = generate_text("chain", 104)
    rows = make_edge_case_documents() + [
        (100, base),
        (101, replace_words(base, [24])),
        (102, base.upper().replace(" ", "\n")),
        (103, generate_text("below", 48)),
        (104, replace_words(generate_text("below", 48), [24])),
        (105, replace_words(generate_text("long", 30_000), range(0, 30_000, 100))),
        *(
            (110 + step, replace_words(chain, range(5, 5 + 12 * step, 6)))
            for step in range(6)
        ),
    ]
    clusters = collect_sorted_rows(
        near_duplicate_classes(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)
        )
    )
    assert clusters == brute_force_clusters(rows)
    assert {(101, 100), (102, 100), (104, 104), (105, 8), (115, 110), (2, 0)} < set(
        clusters
    )


def test_no_edges_are_lost_in_multi_block_groups(spark):
    template = generate_text("template", 200)
    chain = generate_text("chain", 204)
    texts = [template] * 40 + [replace_words(template, [i]) for i in range(10, 70)]
    texts += [f"{template} {generate_text(seed, 55 + seed)}" for seed in range(20)]
    texts += [f"{template} {generate_text(5, 60)} more"]
    texts += [replace_words(chain, range(5, 5 + 20 * step, 5)) for step in range(10)]
    rows = list(enumerate(texts))
    docs = (
        create_session_with_conf(spark, {TEXTS_PER_BLOCK_CONF: "3"})
        .createDataFrame(rows, DOCUMENTS_SCHEMA)
        .coalesce(2)
    )
    assert collect_sorted_rows(near_duplicate_classes(docs)) == brute_force_clusters(
        rows
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text("text", 200)
    rows = [
        (5, text),
        (3, replace_words(text, [9])),
        (3, replace_words(text, [9])),
        (None, text),
        (3, "other"),
    ]
    rows += [(None, "lone"), (8, None), (9, "")]
    extra_columns = {
        name: lit(name) for name in ("digest", "document", "salt", "first")
    }
    docs = (
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
        .coalesce(2)
        .withColumns(extra_columns)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sorted(
        [rows[1], *rows[4:7]], key=repr
    )


def test_finds_connected_components_when_edges_do_not_fit_in_one_task(spark):
    session = create_session_with_conf(spark, {settings.BROADCAST_BYTES_KEY: "2000"})
    edges = session.range(200).filter("id != 99").selectExpr("id AS a", "id + 1 AS b")
    labels = dict(find_connected_components(edges).rows.collect())
    assert [labels[node] for node in range(201)] == [labels[0]] * 100 + [
        labels[200]
    ] * 101
    assert labels[0] != labels[200]
