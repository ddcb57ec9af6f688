"""A bitmap prefilter changes which rows are shuffled without changing the join result."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flatledger.llm.copies import deduplicate_by_key
from flatledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from flatledger.llm.passages import remove_repeated_passages
from flatledger.operators.sparse_joins import join_sparse
from flatledger.sources.workspace import measured
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    replace_words,
    generate_text,
    collect_sorted_rows,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_plain_join(cramped, capsys, how):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 != 1 THEN id END AS key"
    left_df = cramped.range(900, numPartitions=3).selectExpr(key_expr, "id")
    right_df = cramped.range(0, 1200, 7).selectExpr(
        "int(id) AS key", "explode(array(1, 2)) AS n"
    )
    joined_df = join_sparse(left_df, measured(right_df.filter("key < 700")), "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df.filter("key < 700"), "key", how)
    )
    joined_df.explain()
    assert "bitmap_bits" in capsys.readouterr().out


@pytest.mark.parametrize("session", ["spark", "cramped", "huge"])
def test_deduplicate_by_key_shuffles_wide_rows_once(request, capsys, session):
    session = request.getfixturevalue(session)
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id < 60 THEN id DIV 2 ELSE id END AS key"
    )
    df = session.range(900, numPartitions=3).selectExpr(
        key_expr, "id", "repeat('x', id) AS wide"
    )
    excluded_keys = measured(session.range(0, 900, 20).toDF("key"))
    deduplicated_df = deduplicate_by_key(
        df, "key", col("id"), keys_from=df, without=excluded_keys
    )
    expected_df = (
        df.filter("key % 20 != 0").groupBy("key").agg(F.min("id"), F.min("wide"))
    )
    assert collect_sorted_rows(
        deduplicated_df, "key", "id", "wide"
    ) == collect_sorted_rows(expected_df)

    deduplicated_df.explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    shuffle_inputs = [
        node.splitlines()[1] for node in plan_nodes if ") Exchange\n" in node
    ]
    assert sum(not columns.startswith("Input [1]") for columns in shuffle_inputs) == 1


@pytest.mark.parametrize(
    "operator", [near_duplicate_classes, drop_near_duplicates, remove_repeated_passages]
)
def test_bitmap_prefilter_does_not_change_deduplication_results(
    spark, cramped, operator
):
    texts = [generate_text(seed, 200) for seed in range(30)]
    rows = list(
        enumerate(
            [
                *texts,
                *texts[:5],
                *(replace_words(text, [90]) for text in texts[:12]),
                None,
            ]
        )
    )
    rows += [(None, texts[0]), rows[31]]
    baseline_df, prefiltered_df = (
        operator(session.createDataFrame(rows, DOCUMENTS_SCHEMA))
        for session in (spark, cramped)
    )
    assert collect_sorted_rows(prefiltered_df) == collect_sorted_rows(baseline_df)
