"""End-to-end tests of the operators and pipeline on sample, hand-crafted and empty tables."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flatledger.llm import queries
from tests.llm.texts import replace_words, generate_text, collect_sorted_rows

TABLES = ("documents", "embeddings", "pages")


@pytest.fixture(scope="module")
def empty_corpus(small_data, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        table = pq.read_schema(f"{small_data}/{name}.parquet").empty_table()
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL, id="search"
        ),
        pytest.param(queries.archived_pages, queries.ARCHIVED_PAGES_SQL, id="archives"),
        pytest.param(
            queries.quality_verdicts, queries.BASE_MEASUREMENTS_SQL, id="quality"
        ),
    ],
)
def test_query_matches_reference_sql(spark, small_data, query, sql):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{small_data}/{name}.parquet").create_view(name)
    expected = connection.sql(sql)
    actual = collect_sorted_rows(query(spark, small_data), *expected.columns)
    assert actual and actual == sorted(expected.fetchall(), key=repr)


def test_language_predictions_are_accurate_on_held_out_documents(spark, medium_data):
    true_labels = dict(
        collect_sorted_rows(
            queries.read_table(spark, medium_data, "documents"), "doc_id", "lang"
        )
    )
    held_out = (
        queries.document_languages(spark, medium_data).filter("held_out").collect()
    )
    expected_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert sorted(row.doc_id for row in held_out) == sorted(expected_ids)
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) > 0.98 * len(held_out)


@pytest.mark.parametrize(
    "query",
    [
        queries.sentence_piece_digests,
        queries.nearest_embeddings,
        queries.archived_pages,
        queries.duplicate_classes,
        queries.document_languages,
        queries.token_matrices,
        queries.quality_verdicts,
        queries.documents_without_repeats,
        queries.packed_sequences,
        queries.page_articles,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    passage = generate_text("passage", 60)
    texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(6)} | {
        10: None,
        11: "1 2 3",
        12: generate_text(12, 120).replace(" ", "### "),
        13: generate_text(0, 120),
        14: replace_words(generate_text(1, 120), [60]),
        15: f"{generate_text(15, 100)} {passage}",
        16: f"{passage} {generate_text(16, 100)}",
        17: passage,
    }
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx" if doc_id else None,
            "source": "s",
        }
        | {"n_chars": len(text or ""), "removed_words": "own", "score": "own"}
        for doc_id, text in [*texts.items(), (2, texts[2])]
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [sorted(table["doc_id"].to_pylist()) for table in stage_outputs] == [
        [0, 1, 2, 2, 3, 4, 5, 12, 13, 14, 15, 16, 17],
        [0, 1, 2, 2, 3, 4, 5, 13, 14, 15, 16, 17],
        [0, 1, 2, 3, 4, 5, 15, 16, 17],
        [0, 1, 2, 3, 4, 5, 15, 16],
    ]
    assert all(
        table.schema == pa.Table.from_pylist(rows).schema for table in stage_outputs
    )
    final_docs = {row["doc_id"]: row for row in stage_outputs[-1].to_pylist()}
    assert final_docs[15] == rows[11]
    assert final_docs[16] == rows[12] | {
        "text": generate_text(16, 100),
        "n_chars": len(generate_text(16, 100)),
    }
    assert sorted(row.doc_id for row in packed_df.collect()) == sorted(final_docs)
