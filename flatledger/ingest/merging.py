"""Merge snapshots into the insert-only main table, which stores every row ever published once."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, every, expr, substring

from flatledger import settings
from flatledger.functions.identity import unpack_id, pack_id
from flatledger.ingest.snapshots import Snapshots
from flatledger.ingest.staging import STAGING, cast_to_main_schema, build_staging_rows
from flatledger.operators.copies import number_duplicates
from flatledger.operators.skew import repartition_by_keys
from flatledger.operators.sparse_joins import split_by_keys
from flatledger.schemas import MAIN_SCHEMA
from flatledger.sources.inputs import read_archive, read_snapshot
from flatledger.sources.lock import single_run
from flatledger.sources.tables import LoadedTable, Store, stored_meanwhile
from flatledger.sources.workspace import checkpointed, measured

log = logging.getLogger(__name__)

MAIN_TABLE = "main"
SMALL_LOAD_RATIO = 0.25


def get_main_table(store: Store) -> LoadedTable:
    """Return the store's main table."""
    return LoadedTable(store.spark, store.path(MAIN_TABLE), MAIN_SCHEMA)


def unseen_rows(staged: DataFrame, main: LoadedTable) -> DataFrame:
    """Return the staged rows whose id is not in the main table. Scans ``staged`` three times.

    Finding new ids shuffles only ids; they are unique hashes, so there is no hot key. On a typical
    day the new ids are small enough to broadcast, which avoids shuffling the wide rows. Otherwise
    only potentially new rows are shuffled. Small loads pre-filter the stored ids before the shuffle.
    """
    if not main.loads():
        return staged
    packed_id = pack_id("unique_id").alias("id")
    staged_ids_df = staged.select(packed_id)
    stored_ids_df = main.read().select(packed_id)
    staged_count = staged_ids_df.count()
    stored_count = stored_ids_df.count()
    if staged_count < SMALL_LOAD_RATIO * stored_count:
        measured_ids = measured(staged_ids_df)
        staged_ids_df, (stored_ids_df, _) = measured_ids.rows, split_by_keys(
            stored_ids_df, measured_ids, "id"
        )
    combined_df = staged_ids_df.selectExpr("id", "true AS is_new").union(
        stored_ids_df.selectExpr("id", "false")
    )
    grouped_by_id = repartition_by_keys(
        combined_df, ["id"], staged_count + stored_count
    ).groupBy("id")
    unmatched_df = grouped_by_id.agg(every("is_new").alias("is_new")).filter("is_new")
    new_ids = measured(unmatched_df.select(unpack_id("id").alias("unique_id")))
    if not new_ids.fits_broadcast:
        staged, _ = split_by_keys(staged, new_ids, "unique_id")
    return staged.join(new_ids.for_join(), "unique_id", "left_semi")


def merge(main: LoadedTable, staged: DataFrame, day: date) -> int:
    """Append the :func:`unseen_rows` as a load for ``day``, and return the inserted row count."""
    main.create_if_absent()
    inserted_count = main.append(unseen_rows(staged, main), next_load_label(main, day))
    log.info("%s: inserted %d rows into %s", day, inserted_count, main.path)
    return inserted_count


def merge_snapshots(main: LoadedTable, snapshots: Snapshots) -> int:
    """Merge all snapshots in one pass, producing the same rows as merging them day by day."""
    day = max(snapshots.days, default=settings.run_day(main.spark))

    def merge_histories(histories_df: DataFrame) -> int:
        return merge(
            main,
            cast_to_main_schema(number_duplicates(histories_df, count=snapshots.count)),
            day,
        )

    if not main.loads():
        return merge_histories(snapshots.histories())
    with stored_meanwhile(
        snapshots.histories(), f"{main.path}.histories-"
    ) as histories_df:
        return merge_histories(histories_df)


def merge_snapshot_into_main(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge today's snapshot into the main table, and return that table.

    If the target has no main table yet, it is first backfilled from the archive.
    """
    store = Store.at(spark, target)
    main = get_main_table(store)
    with single_run(spark, store.folder):
        if not main.loads():
            merge_snapshots(
                main, Snapshots.of(read_archive(spark, data_dir, checked=True))
            )
        staged = store.replace(
            STAGING, build_staging_rows(read_snapshot(spark, data_dir, checked=True))
        )
        merge(main, staged, settings.run_day(spark))
    return main.read()


def new_rows_since_last_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows today's merge would insert, as a dry run or a downstream change feed."""
    archive = Snapshots.of(read_archive(spark, data_dir))
    snapshots = archive.followed_by(read_snapshot(spark, data_dir))
    numbered_df = number_duplicates(
        snapshots.histories(), since=len(archive.days), count=snapshots.count
    )
    return cast_to_main_schema(numbered_df)


def backfill_snapshot_archive(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the main table from the archive alone, and return a load audit per snapshot.

    ``rows_known`` counts rows seen in an earlier snapshot. ``rows_dropped`` counts rows removed
    since the previous snapshot; a high value indicates a truncated download.
    """
    store = Store.at(spark, target)
    main = get_main_table(store)
    archive = Snapshots.of(read_archive(spark, data_dir, checked=True))
    with single_run(spark, store.folder):
        load_label = next_load_label(
            main, max(archive.days, default=settings.run_day(spark))
        )
        with stored_meanwhile(
            archive.histories(), f"{main.path}.histories-"
        ) as histories_df:
            main.replace(
                cast_to_main_schema(
                    number_duplicates(histories_df, count=archive.count)
                ),
                load_label,
            )
            return checkpointed(build_load_audit(archive, histories_df))


def build_load_audit(
    snapshots: Snapshots, histories_df: DataFrame | None = None
) -> DataFrame:
    """Compute load metrics per snapshot. A high ``rows_dropped`` indicates a truncated download.

    Pass precomputed raw-row histories as ``histories_df`` to avoid re-aggregating the snapshots.
    """
    return (
        snapshots.steps(snapshots.hash_histories(histories_df))
        .groupBy("snapshot_date")
        .agg(
            F.sum("copies").alias("rows_read"),
            F.sum("new_copies").alias("rows_inserted"),
            F.sum(expr("copies - new_copies")).alias("rows_known"),
            F.sum(expr("greatest(previous_copies - copies, 0)")).alias("rows_dropped"),
            F.sum(expr("array_max(slice(history, 1, step + 1))")).alias("main_rows"),
        )
    )


def extract_load_date() -> Column:
    """Extract the date from a row's ``load`` label."""
    return substring("load", -10, 10).cast("date")


def count_rows_by_load_date(main: LoadedTable) -> DataFrame:
    """Count ``rows_inserted`` per ``snapshot_date`` in the stored table."""
    day = extract_load_date().alias("snapshot_date")
    return main.read_labelled().groupBy(day).agg(count("*").alias("rows_inserted"))


def next_load_label(main: LoadedTable, day: date) -> str:
    """Return a label that sorts after all existing ones, even for a late or repeated load."""
    labels = [*main.loads(), *main.withdrawn_loads()]
    last_sequence = max((int(label.partition("-")[0]) for label in labels), default=0)
    return f"{last_sequence + 1:06d}-{day}"
