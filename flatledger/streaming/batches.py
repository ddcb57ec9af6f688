"""Helpers for reading file streams, processing micro-batches and replaying stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import DataStreamWriter

from flatledger.schemas import to_ddl
from flatledger.sources import folders
from flatledger.sources.csv_files import as_text_files
from flatledger.sources.inputs import as_downloads
from flatledger.sources.tables import Store

REPLAY_BATCH_COUNT = 3
PARTITIONED_FILES_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
    "snapshot_date": "date",
}


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: dict[str, str]
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories."""
    return (
        spark.readStream.schema(to_ddl(schema))
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


def read_download_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """A stream of the CSV files that appear in ``snapshot_date=<day>`` folders of ``inbox``."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(to_ddl(PARTITIONED_FILES_SCHEMA))
        .load(input_dir)
    )
    return as_downloads(as_text_files(files))


def for_each_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, str], object],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` on each micro-batch and checkpoints to the store.

    A micro-batch retried after a restart has the same rows and label. Table writes are idempotent
    per label, which gives exactly-once results.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", store.path("_streams", name)
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"{batch_id:012d}")
    )


def replay(
    df: DataFrame,
    store: Store,
    name: str,
    build_writer: Callable[[DataFrame, Store], DataStreamWriter],
) -> None:
    """Replay a stored table through a streaming job in several batches, each with a mix of all dates.

    The query stops after each batch and resumes from its checkpoint, as it would under a
    scheduler. Only rows not yet delivered to the store are replayed, so a rerun resumes after an
    interruption and picks up any rows added to the table since.
    """
    spark = store.spark
    input_dir = store.path("_replays", name, "inbox")

    def process_available() -> None:
        writer = build_writer(
            read_parquet_stream(spark, input_dir, dict(df.dtypes)), store
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    pending_df = df
    if existing_batches := folders.list_suffixes(spark, input_dir, "delivery-"):
        process_available()
        reader = spark.read.schema(df.schema).option("recursiveFileLookup", True)
        pending_df = df.exceptAll(reader.parquet(input_dir))
    bucket_col = pmod(monotonically_increasing_id(), lit(REPLAY_BATCH_COUNT))
    with folders.temporary_path(
        spark, store.path("_replays", name, "waiting-")
    ) as staging_dir:
        pending_df.withColumn("turn", bucket_col).write.partitionBy("turn").parquet(
            staging_dir
        )
        for index, bucket in enumerate(
            folders.list_suffixes(spark, staging_dir, "turn="), len(existing_batches)
        ):
            folders.move(
                spark, f"{staging_dir}/turn={bucket}", f"{input_dir}/delivery-{index}"
            )
            process_available()
