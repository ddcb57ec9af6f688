"""Run the daily pipeline as two streaming queries, for downloads that arrive throughout the day."""

from pyspark.sql import SparkSession

from flatledger.schemas import ARCHIVE_SCHEMA
from flatledger.sources import folders
from flatledger.sources.inputs import DOWNLOADS_TABLE
from flatledger.sources.tables import Store
from flatledger.streaming.batches import read_parquet_stream, read_download_stream
from flatledger.streaming.ingest import land_files, landed_rows, merge_arrivals


def ingest_arrivals(
    spark: SparkSession, source: str, target: str, trigger_interval: str | None = None
) -> None:
    """Land new CSV files from the ``source`` data directory and merge them into the main table.

    With a ``trigger_interval`` such as ``5 minutes``, run until a query stops or fails.
    Otherwise, process all available data and return.
    """
    store = Store.at(spark, target)
    landing_table = landed_rows(store)
    landing_table.create_if_absent()
    writers = [
        land_files(
            read_download_stream(spark, folders.join_path(source, DOWNLOADS_TABLE)),
            store,
        ),
        merge_arrivals(
            read_parquet_stream(spark, landing_table.current(), ARCHIVE_SCHEMA), store
        ),
    ]
    if trigger_interval is None:
        for writer in writers:
            writer.trigger(availableNow=True).start().awaitTermination()
        return

    queries = [
        writer.trigger(processingTime=trigger_interval).start() for writer in writers
    ]
    try:
        while not any(query.awaitTermination(timeout=1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()
