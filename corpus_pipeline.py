"""Build a training packing plan from raw documents: filter, deduplicate and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns, including extra columns with arbitrary names.
Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from flatledger.llm.language import filter_known_languages, train_language_model
from flatledger.llm.near_duplicates import drop_near_duplicates
from flatledger.llm.packing import pack_documents
from flatledger.llm.passages import remove_repeated_passages
from flatledger.llm.quality import apply_quality_policy
from flatledger.llm.queries import read_table
from flatledger.llm.tasks import new_shared_path, quoted
from flatledger.llm.token_pieces import word_vocabulary
from flatledger.sources.folders import join_path


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or are mostly outside the corpus's labelled languages.

    Null and empty texts count as having no letters. Rows with a null ``lang`` are excluded from
    training but still classified; if every ``lang`` is null, all rows are dropped. Duplicate rows
    are kept or dropped together.
    """
    return filter_known_languages(docs, train_language_model(docs))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy.

    Only the text is evaluated, so duplicate rows are kept or dropped together. Null and empty
    texts are rejected as too short.
    """
    return apply_quality_policy(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates.

    The document with the smallest id is kept (nulls last), and identical rows collapse to one.
    Null texts and texts without words form a single cluster.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in earlier documents, and drop documents that become empty.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or empty are kept.
    Rows with the same id are never deduplicated against each other, and null ids sort last.
    """
    metadata = struct(*map(quoted, docs.drop("text").columns)).alias("others")
    deduplicated = remove_repeated_passages(docs.select("doc_id", "text", metadata))
    is_modified = col("removed_words") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("others.n_chars"))
    return (
        deduplicated.filter(~is_modified | (col("text") != ""))
        .select("text", col("others").withField("n_chars", n_chars).alias("others"))
        .select("text", "others.*")
        .select(*map(quoted, docs.columns))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a sequence of at most 4,096 tokens.

    A null or empty text yields a single end token. Rows with null or duplicate ids are all packed.
    """
    return pack_documents(docs, word_vocabulary()).pieces


STAGES = [
    ("language_id", filter_by_language),
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to ``target/<stage>`` as Parquet."""
    target = target or new_shared_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(join_path(target, name))
        docs = spark.read.parquet(join_path(target, name))
    return docs
