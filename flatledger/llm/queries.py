"""Queries that run each operator on a full table in a data directory, with production settings."""

from datetime import datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from flatledger import settings
from flatledger.llm import quality
from flatledger.llm.language import identify_languages, train_language_model
from flatledger.llm.main_text import extract_main_text
from flatledger.llm.near_duplicates import near_duplicate_classes
from flatledger.llm.packing import pack_documents
from flatledger.llm.passages import remove_repeated_passages
from flatledger.llm.segments import resolve_model_path
from flatledger.llm.sentence_pieces import decode_ids, encode_with_offsets
from flatledger.llm.tasks import new_shared_path
from flatledger.llm.token_pieces import byte_vocabulary, word_vocabulary
from flatledger.llm.token_shards import read_token_shards, write_token_shards
from flatledger.llm.top_k import quantise, find_top_k_neighbours
from flatledger.llm.warc import index_captures, read_archives, write_archives
from flatledger.sources.folders import join_path

# DuckDB SQL reference implementations of three queries, used by the tests to verify results.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""

BASE_MEASUREMENTS_SQL = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS text
    FROM parts
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, text) > 1), range(8) t(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       n_words < 20 OR 100 * coalesce(repeats.n_repeat_words, 0) > 30 * n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests for comparing runs.

    ``aligned_bytes`` is the length of the source text covered by the token spans.
    """
    model_path = resolve_model_path("piece_bpe_32k.model", tokenizer_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_with_offsets(docs, model_path).selectExpr(
        "doc_id",
        "ids",
        "element_at(byte_offsets, -1) - byte_offsets[0] AS aligned_bytes",
    )
    return decode_ids(encoded, model_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "aligned_bytes",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding, by quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise(col("embedding")).alias("vector"))
    return find_top_k_neighbours(vectors, col("vec_id") % 50 == 0, k=5)


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in the new directory ``target``, and return their index."""
    target = target or new_shared_path(spark, "archives")
    captured_at = datetime.combine(settings.run_day(spark), time.min)
    write_archives(read_table(spark, data_dir, "pages"), target, captured_at)
    return index_captures(read_archives(spark, target))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, labelling each cluster with its minimum id."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained without the ``held_out`` quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(_fold_id() != 2))
    is_held_out = _fold_id().eqNullSafe(2).alias("held_out")
    return identify_languages(docs.select("doc_id", is_held_out, "text"), model).drop(
        "text"
    )


def token_matrices(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token shards to the new directory ``target``, and read them back."""
    target = target or new_shared_path(spark, "token-shards")
    docs = read_table(spark, data_dir, "documents")
    write_token_shards(docs, target, byte_vocabulary(tokenizer_dir))
    return read_token_shards(spark, target)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality ledger with pass/fail flags for the base and default policies."""
    ledger = quality.with_quality_metrics(read_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id",
        *quality.QUALITY_METRICS[:5],
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        quality.DEFAULT_POLICY.keeps().alias("kept"),
        "failed_rules",
        *quality.QUALITY_METRICS[5:],
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report what was removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens, and return each piece's position."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, word_vocabulary(tokenizer_dir)).pieces


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def _fold_id() -> Column:
    return crc32(col("doc_id").cast("string")) % 4
