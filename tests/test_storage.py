"""Tests for table storage, the run lock and the checkpoint directory, especially on write failure."""

import os
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, repeat, when

from flatledger.sources.counts import CountTable
from flatledger.sources.lock import RunInProgress, single_run
from flatledger.sources.tables import LoadedTable, Store, MutableTable
from flatledger.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    measured,
    get_checkpoint_dir,
)
from tests.samples import make_dataframe

COLUMNS = {"key": "string", "value": "bigint"}


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_dataframe(spark, pairs, **COLUMNS)


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame whose last task fails, possibly after other tasks have written files."""
    value = when(col("id") == 99, raise_error("lost")).otherwise(col("id"))
    return spark.range(100, numPartitions=4).select(
        lit("x").alias("key"), value.alias("value")
    )


@pytest.fixture
def loaded(store):
    return LoadedTable(store.spark, store.path("loaded"), COLUMNS)


@pytest.fixture
def updated(store):
    return MutableTable(store.spark, store.path("updated"), COLUMNS)


def test_create_if_absent_writes_schema_and_is_idempotent(spark, loaded, rows):
    loaded.create_if_absent()
    assert spark.read.parquet(loaded.current()).drop("load").dtypes == list(
        COLUMNS.items()
    )
    loaded.append(rows(("a", 1)), "1")
    loaded.create_if_absent()
    assert loaded.read().collect() == [("a", 1)]


def test_append_skips_duplicate_and_empty_loads(loaded, rows):
    assert loaded.append(rows(("a", 1), ("b", 2)), "1") == 2
    assert loaded.append(rows(("c", 3)), "1") == 0
    assert loaded.append(rows(), "2") == 0
    assert loaded.loads() == ["1"]


def test_failed_append_leaves_table_unchanged(store, loaded, rows, failing_rows):
    loaded.append(rows(("a", 1)), "1")
    with pytest.raises(Exception, match="lost"):
        loaded.append(failing_rows, "2")
    assert loaded.read().collect() == [("a", 1)]
    assert loaded.append(rows(("b", 2)), "2") == 1


def test_failed_replace_preserves_previous_state(store, rows, failing_rows):
    for previous_value in (None, 1, 2):
        if previous_value:
            store.replace("table", rows(("a", previous_value)))
        with pytest.raises(Exception, match="lost"):
            store.replace("table", failing_rows)
        assert store.has("table") == bool(previous_value)
        assert not previous_value or store.read("table", COLUMNS).collect() == [
            ("a", previous_value)
        ]


def test_failed_update_preserves_current_version(updated, rows, failing_rows):
    updated.update(rows(("a", 1)), "1")
    updated.update(rows(("a", 2)), "2")
    with pytest.raises(Exception, match="lost"):
        updated.update(failing_rows, "3")
    assert (updated.version(), updated.read().collect()) == ("2", [("a", 2)])


def test_upsert_replaces_by_key_and_ignores_older_versions(updated, rows):
    updated.upsert(rows(("a", 1), (None, 1)), ["key"], "1")
    updated.upsert(rows((None, 2), ("b", 2)), ["key"], "2")
    updated.upsert(rows((None, 2), ("b", 2)), ["key"], "2")
    updated.upsert(rows(("a", 0)), ["key"], "1")
    assert dict(updated.read().collect()) == {"a": 1, None: 2, "b": 2}


def test_lock_rejects_concurrent_runs_on_same_target(spark, store):
    with single_run(spark, store.folder):
        with pytest.raises(RunInProgress), single_run(spark, store.folder):
            pass
    with single_run(spark, store.folder):
        pass


def test_lock_ignores_expired_lease_of_killed_run(spark, store):
    lock_file = Path(store.path("_runs", "claim-of-a-killed-run"))
    lock_file.parent.mkdir(parents=True)
    lock_file.touch()
    os.utime(lock_file, (0, time.time() - 600))
    with single_run(spark, store.folder):
        assert lock_file.exists()


def test_active_run_renews_lease(spark, store):
    with single_run(spark, store.folder, lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(RunInProgress), single_run(
            spark, store.folder, lease_seconds=2
        ):
            pass


def test_store_defaults_to_checkpoint_dir(spark):
    assert Store.at(spark, None).folder.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_broadcast_check_accounts_for_row_size(spark):
    narrow = measured(spark.range(40))
    wide = measured(spark.range(40).select(repeat(lit("x"), 1_000_000).alias("text")))
    assert (narrow.count, narrow.fits_broadcast) == (40, True)
    assert (wide.count, wide.fits_broadcast) == (40, False)


def test_counts_are_idempotent_per_label_and_survive_compaction(
    spark, tmp_path, rows, failing_rows
):
    counts = CountTable(
        spark, str(tmp_path / "today's counts"), {"key": "string"}, max_loads=2
    )
    for label in "11234455673":
        counts.add(rows(("a", 0), ("a", 0), (None, 0)), label)
    with pytest.raises(Exception, match="lost"):
        counts.restart(
            failing_rows.select(col("value").cast("string").alias("key")), "8"
        )
    assert dict(counts.totals().collect()) == {"a": 14, None: 7}
    assert counts.label() == "7"
    assert len(list(Path(counts.path).glob("*/load=*"))) <= 4
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_counts_preserve_bucketing_when_shuffle_partitions_change(
    spark, huge, tmp_path
):
    huge.conf.set("spark.sql.shuffle.partitions", "7")
    for label, session in (("1", spark), ("2", huge)):
        counts = CountTable(
            session, os.path.relpath(tmp_path / "counts"), {"id": "bigint"}
        )
        counts.add(session.range(50), label)
    assert dict(counts.totals().collect()) == dict.fromkeys(range(50), 2)
