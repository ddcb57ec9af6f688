"""Streaming alternative to the daily batch load: land files and merge snapshots on arrival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.streaming import DataStreamWriter

from flatledger import settings
from flatledger.functions.identity import row_hash
from flatledger.functions.measures import sum_columns
from flatledger.functions.parsing import read_price
from flatledger.ingest.landing import inspected_downloads
from flatledger.ingest.merging import get_main_table, next_load_label
from flatledger.ingest.snapshots import Snapshots
from flatledger.ingest.staging import cast_to_main_schema
from flatledger.operators.codes import join_dictionary_encoded
from flatledger.operators.copies import build_counter_ranges, expand_counters
from flatledger.operators.sparse_joins import split_by_keys
from flatledger.schemas import ARCHIVE_SCHEMA, PRICE_TYPE, RAW_COLUMNS
from flatledger.sources.counts import CountTable
from flatledger.sources.csv_files import STATUS_OK, parse_valid_files, unusable_files
from flatledger.sources.inputs import read_archive, read_downloads
from flatledger.sources.lock import single_run
from flatledger.sources.tables import LoadedTable, Store, MutableTable
from flatledger.sources.workspace import BYTES_PER_FIELD, Measured, measured
from flatledger.streaming.batches import for_each_batch, replay

INGEST_METRICS_SCHEMA = {
    "snapshot_date": "date",
    "files": "bigint",
    "unusable_files": "bigint",
    "rows_landed": "bigint",
    "total_price": PRICE_TYPE,
}
HASH_SCHEMA = {"row_md5sum": "string"}
HASH_AND_DAY_SCHEMA = {**HASH_SCHEMA, "snapshot_date": "date"}
HASH_BYTES = 32 + BYTES_PER_FIELD


def landed_rows(store: Store) -> LoadedTable:
    """Return the table of records landed from valid files, with their ``snapshot_date``."""
    return LoadedTable(store.spark, store.path("landed_rows"), ARCHIVE_SCHEMA)


def landing_tally(store: Store) -> MutableTable:
    """Return the ingest metrics table: running file, row and price totals per download date."""
    return MutableTable(store.spark, store.path("landing_tally"), INGEST_METRICS_SCHEMA)


def land_files(files: DataFrame, store: Store) -> DataStreamWriter:
    """Append incoming CSV files to ``landed_rows`` or ``refused_files`` and update the metrics."""
    landed_table = landed_rows(store)
    metrics_table = landing_tally(store)

    def land_batch(batch_df: DataFrame, label: str) -> None:
        with inspected_downloads(batch_df) as inspected_df:
            rejected_df = unusable_files(inspected_df)
            quarantine_table = LoadedTable(
                store.spark, store.path("refused_files"), dict(rejected_df.dtypes)
            )
            quarantine_table.append(rejected_df, label)
            landed_table.append(
                parse_valid_files(inspected_df, RAW_COLUMNS, keep=["snapshot_date"]),
                label,
            )

            file_metrics_df = inspected_df.selectExpr(
                "snapshot_date",
                "1 AS files",
                f"int(status != '{STATUS_OK}') AS unusable_files",
                "coalesce(records, 0) AS rows_landed",
            )
            prices_df = landed_table.read_load(label).select(
                "snapshot_date", read_price(col("resale_price")).alias("total_price")
            )
            metrics_df = file_metrics_df.unionByName(
                prices_df, allowMissingColumns=True
            ).unionByName(metrics_table.read())
            metrics_table.update(
                metrics_df.groupBy("snapshot_date").agg(
                    *sum_columns(*metrics_df.columns[1:])
                ),
                label,
            )

    return for_each_batch(files, store, "landing", land_batch)


def merge_arrivals(rows: DataFrame, store: Store) -> DataStreamWriter:
    """Merge snapshots into the main table, even if interleaved or split across micro-batches.

    Whether a duplicate row is new depends on how often it has already occurred in its snapshot and
    in the main table. Both sets of counts grow with the dataset and are too large for a state
    store, so they are persisted in ``arrived_copies`` and ``stored_copies``. These are bucketed by
    hash: a batch of any size shuffles only its own rows and reads only the latest main table loads.
    """
    main_table = get_main_table(store)
    arrival_counts = CountTable(
        store.spark, store.path("arrived_copies"), HASH_AND_DAY_SCHEMA
    )

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        rows_per_day = dict(batch_df.groupBy("snapshot_date").count().collect())
        if not (snapshot_dates := sorted(rows_per_day)):
            return
        hashed_df = batch_df.withColumn("row_md5sum", row_hash())
        arrival_counts.add(hashed_df, label)
        can_broadcast = sum(
            rows_per_day.values()
        ) * HASH_BYTES <= settings.broadcast_bytes(store.spark)
        batch_keys_df = (
            broadcast(hashed_df.select("row_md5sum")) if can_broadcast else None
        )
        with single_run(store.spark, store.folder):
            snapshot_counts_df = arrival_counts.totals(batch_keys_df).filter(
                col("snapshot_date").isin(*snapshot_dates)
            )
            missing_copies = measured(
                find_missing_copies(
                    snapshot_counts_df, stored_copies(store).totals(batch_keys_df)
                )
            )
            main_table.create_if_absent()
            main_table.append(
                _build_missing_rows(
                    missing_copies, Snapshots(hashed_df, snapshot_dates)
                ),
                next_load_label(main_table, snapshot_dates[-1]),
            )

    return for_each_batch(rows, store, "main", merge_batch)


def stream_land_csv_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Land the downloads as a stream, each file exactly once, and return daily ingest metrics.

    Rows go to ``landed_rows``. Invalid files and their content go to ``refused_files``.
    """
    store = Store.at(spark, target)
    replay(read_downloads(spark, data_dir), store, "landing", land_files)
    return landing_tally(store).read()


def stream_merge_snapshots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the archive into the main table as a stream and return the stored row identifiers.

    Snapshots may be interleaved or split across micro-batches. The IDs match those of daily loads.
    """
    store = Store.at(spark, target)
    replay(read_archive(spark, data_dir, checked=True), store, "main", merge_arrivals)
    return get_main_table(store).read().select("unique_id", "row_md5sum", "row_counter")


def stored_copies(store: Store) -> CountTable:
    """Incrementally refresh and return the main table's row counts per hash.

    The label records the last load counted and its index. Removing a load or rebuilding the main
    table invalidates the label, which triggers a full recount.
    """
    main_table = get_main_table(store)
    count_table = CountTable(store.spark, store.path("stored_copies"), HASH_SCHEMA)
    loads = main_table.loads()
    labels = ["", *(f"{load}_{index}" for index, load in enumerate(loads))]
    if (last_label := count_table.label()) in labels:
        count_table.add(main_table.read(loads[labels.index(last_label) :]), labels[-1])
    else:
        count_table.restart(main_table.read(loads), labels[-1])
    return count_table


def find_missing_copies(
    snapshot_counts_df: DataFrame, stored_counts_df: DataFrame
) -> DataFrame:
    """Return hashes whose maximum count in any snapshot (``held``) exceeds the ``stored`` count."""
    return (
        snapshot_counts_df.groupBy("row_md5sum")
        .agg(F.max("copies").alias("held"))
        .join(stored_counts_df.hint("merge"), "row_md5sum", "left")
        .selectExpr("row_md5sum", "held", "coalesce(copies, 0) AS stored")
        .filter("held > stored")
    )


def _build_missing_rows(missing_copies: Measured, batch: Snapshots) -> DataFrame:
    """Build the missing main table rows from the batch, offsetting counters by the stored count."""
    matched_df, _ = split_by_keys(batch.rows, missing_copies, "row_md5sum")
    offset_counters = {
        "first_counter": expr("stored + first_counter"),
        "last_counter": expr("least(stored + last_counter, held)"),
    }
    snapshots = Snapshots(matched_df, batch.days)
    ranges_df = build_counter_ranges(snapshots.histories(), snapshots.count)
    joined_df = join_dictionary_encoded(
        ranges_df, missing_copies, ["row_md5sum"], "inner", values_from=batch.rows
    )
    missing_ranges_df = joined_df.withColumns(offset_counters).filter(
        "first_counter <= last_counter"
    )
    return cast_to_main_schema(expand_counters(missing_ranges_df))
