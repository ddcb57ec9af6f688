"""Tests for shuffle counts and shuffled columns in queries over wide or large tables."""

import re
from collections import Counter
from datetime import date
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import greatest, lit, spark_partition_id

from flatledger import settings
from flatledger.history import chains
from flatledger.history.changes import corrected_prices, late_published_rows
from flatledger.history.publication import STATUS_SCHEMA, apply_snapshot
from flatledger.history.restatements import stale_row_price_bias
from flatledger.ingest import merging
from flatledger.ingest.merging import (
    build_load_audit,
    get_main_table,
    merge,
    unseen_rows,
)
from flatledger.ingest.snapshots import MAX_COUNTERS_PER_ROW, Snapshots
from flatledger.ingest.staging import build_staging_rows
from flatledger.market.flats import link_sales_to_flats
from flatledger.models.suspicion import suspicious_sale_scores
from flatledger.plans.cleaning import repaired_sales
from flatledger.sources.counts import CountTable
from flatledger.sources.inputs import read_archive, read_snapshot, read_town_lookup
from flatledger.sources.tables import (
    Store,
    sort_by_date,
    empty_dataframe,
    stored_meanwhile,
)
from flatledger.sources.workspace import checkpointed
from flatledger.warehouse.clean import clean_transactions
from flatledger.warehouse.fact import DimensionKeys, fact_rows
from tests.comparison import assert_same_rows
from tests.conftest import create_session_with_conf
from tests.samples import make_sale, write_input_tables

DAY = date(2025, 6, 29)


@pytest.fixture
def tight(spark):
    """Return a session whose broadcast limit fits the towns but not the blocks of ``register``."""
    conf = {
        settings.BROADCAST_BYTES_KEY: "10000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return create_session_with_conf(spark, conf)


@pytest.fixture
def large(spark):
    """Return a session that targets 25 rows per partition."""
    return create_session_with_conf(spark, {settings.LARGE_TABLE_ROWS_KEY: "50"})


def max_partition_rows(df):
    return max(Counter(df.select(spark_partition_id()).collect()).values())


@pytest.fixture(scope="module")
def register(tmp_path_factory):
    sales = [make_sale(block=str(block)) for block in range(1, 401)]
    return write_input_tables(
        tmp_path_factory.mktemp("register"), sales, archive={DAY: sales}
    )


@pytest.fixture(scope="module")
def repriced(tmp_path_factory):
    """Write sales with null flat_model; reprice one in the archive, the rest in the current snapshot."""
    sales = [make_sale(block=str(block), flat_model=None) for block in range(200)]
    current_sales = [row | {"resale_price": "900000"} for row in sales]
    archive = {date(2025, 6, 1): sales, DAY: [current_sales[0], *sales[1:]]}
    return write_input_tables(
        tmp_path_factory.mktemp("repriced"), current_sales, archive=archive
    )


@pytest.fixture
def shuffles(capsys):
    """Provide a function that returns the set of input columns for each shuffle in a query."""

    def get_shuffle_columns(df):
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return [
            set(re.findall(r"(\w+)#", column_list)) for column_list in exchange_inputs
        ]

    return get_shuffle_columns


def test_large_fact_table_sort_shuffles_encoded_columns(spark, odd_data, shuffles):
    def build_facts(session):
        clean_df = clean_transactions(
            checkpointed(build_staging_rows(read_snapshot(session, odd_data)))
        )
        return fact_rows(clean_df, DimensionKeys.read(session, odd_data), DAY)

    large_facts_df = build_facts(
        create_session_with_conf(spark, {settings.LARGE_TABLE_ROWS_KEY: "500"})
    )
    [shuffle_columns] = shuffles(large_facts_df)
    assert "codes_0" in shuffle_columns and "unique_id" not in shuffle_columns
    assert_same_rows(large_facts_df.toArrow(), build_facts(spark).toArrow())


def test_count_table_aggregates_in_one_shuffle(spark, huge, store, shuffles):
    def count_by_id(session):
        df = session.range(200).select(greatest("id", lit(197)).alias("id"))
        return CountTable(session, store.path("counts"), {"id": "bigint"})._counted(df)

    assert len(shuffles(count_by_id(spark))) == 1
    for session in (spark, huge):
        assert sorted(count_by_id(session).collect()) == [
            (197, 198),
            (198, 1),
            (199, 1),
        ]


def test_large_merge_filters_out_existing_rows_before_shuffle(
    tight, register, tmp_path, capsys
):
    store = Store.at(tight, str(tmp_path))
    staged_df = store.replace(
        "staging", build_staging_rows(read_snapshot(tight, register))
    )
    merge(get_main_table(store), staged_df.filter("int(block) <= 100"), DAY)
    new_df = unseen_rows(staged_df, get_main_table(store))
    new_df.explain()
    assert re.search(
        r"(?s)Exchange hashpartitioning\(unique_id.*bitmap", capsys.readouterr().out
    )
    assert sorted(int(row.block) for row in new_df.collect()) == list(range(101, 401))


def test_archive_hashes_are_shuffled_as_binary(spark, register, capsys):
    histories_df = Snapshots.of(read_archive(spark, register)).hash_histories()
    histories_df.explain()
    assert re.search(r"(?s)Exchange.*unhex\(md5", capsys.readouterr().out)
    staged_rows = build_staging_rows(read_snapshot(spark, register)).collect()
    assert dict(histories_df.collect()) == {row.row_md5sum: [1] for row in staged_rows}


def test_repair_shuffles_only_sales_with_missing_area(tight, register, shuffles):
    staged_df = build_staging_rows(read_snapshot(tight, register))
    repaired_df = repaired_sales(staged_df, read_town_lookup(tight, register))
    assert sum("unique_id" in columns for columns in shuffles(repaired_df)) == 1
    assert [row.changes for row in repaired_df.collect()] == [[]] * 400


def test_sales_are_compared_and_linked_in_one_shuffle(spark, huge, odd_data, shuffles):
    linked_df = link_sales_to_flats(spark, odd_data)
    assert (
        sum(
            {"unique_id", "implied_start"} <= columns for columns in shuffles(linked_df)
        )
        == 1
    )
    assert_same_rows(linked_df.toArrow(), link_sales_to_flats(huge, odd_data).toArrow())


def test_scoring_joins_sales_on_address_in_one_shuffle(tight, register, shuffles):
    tight.conf.set(settings.BROADCAST_BYTES_KEY, "0")
    scores_df = suspicious_sale_scores(tight, register)
    sales_shuffles = [
        columns for columns in shuffles(scores_df) if "row_md5sum" in columns
    ]
    assert sum("storey_quartiles" not in columns for columns in sales_shuffles) == 1


def test_status_update_shuffles_ids_as_binary(spark, register, capsys):
    updates = []
    status_table = SimpleNamespace(
        read=lambda: empty_dataframe(spark, STATUS_SCHEMA),
        update=lambda rows, version: updates.append(rows),
    )
    ids_df = checkpointed(
        build_staging_rows(read_snapshot(spark, register)).select("unique_id")
    )
    apply_snapshot(status_table, ids_df, DAY)
    updates[0].explain()
    assert re.search(r"(?s)Exchange.*unhex", capsys.readouterr().out)
    expected = [(*row, DAY, DAY, 1, True) for row in ids_df.collect()]
    assert sorted(updates[0].collect()) == sorted(expected)


def test_audit_with_precomputed_histories_skips_archive_scan(spark, odd_data, store):
    archive = Snapshots.of(read_archive(spark, odd_data))
    with stored_meanwhile(
        archive.histories(), store.path("histories-")
    ) as histories_df:
        audit_df = build_load_audit(archive, histories_df)
        assert not any("resale_archive" in file for file in audit_df.inputFiles())
        assert_same_rows(audit_df.toArrow(), build_load_audit(archive).toArrow())


def test_merge_does_not_materialize_existing_ids(spark, register, store, monkeypatch):
    staged_df = store.replace(
        "staging", build_staging_rows(read_snapshot(spark, register))
    )
    merge(get_main_table(store), staged_df.filter("int(block) > 3"), DAY)
    measured_spy = Mock(wraps=merging.measured)
    monkeypatch.setattr(merging, "measured", measured_spy)
    assert merge(get_main_table(store), staged_df, DAY) == 3
    assert [call.args[0].count() for call in measured_spy.call_args_list] == [3]


def test_merge_snapshots_aggregates_before_comparing_with_existing_rows(
    spark, register, store, monkeypatch
):
    merge(
        get_main_table(store),
        build_staging_rows(read_snapshot(spark, register).filter("block = '1'")),
        DAY,
    )
    unseen_rows_spy = Mock(wraps=unseen_rows)
    monkeypatch.setattr(merging, "unseen_rows", unseen_rows_spy)
    archive = Snapshots.of(read_archive(spark, register))
    assert merging.merge_snapshots(get_main_table(store), archive) == 399
    assert not any(
        "resale_archive" in file
        for file in unseen_rows_spy.call_args.args[0].inputFiles()
    )


def test_large_table_is_sorted_in_bounded_partitions(large):
    df = large.range(1000).selectExpr("id", "make_date(2020, 1 + id % 12, 1) AS date")
    sorted_df = sort_by_date(df)
    assert max_partition_rows(sorted_df) <= 50
    assert [row.date for row in sorted_df.collect()] == sorted(
        row.date for row in df.collect()
    )


def test_versions_are_linked_in_one_shuffle(spark, repriced, shuffles, monkeypatch):
    components_spy = Mock(wraps=chains.connected_components)
    monkeypatch.setattr(chains, "connected_components", components_spy)
    assert [
        row.chain_size for row in chains.correction_chains(spark, repriced).collect()
    ] == [2, 2]
    [shuffle_columns] = shuffles(components_spy.call_args.args[0])
    assert "unchanged" not in shuffle_columns


def test_new_rows_with_nulls_are_numbered_in_bounded_partitions(large, repriced):
    new_df = merging.new_rows_since_last_load(large, repriced)
    assert max_partition_rows(new_df) <= 25
    assert sorted(int(row.block) for row in new_df.collect()) == list(range(1, 200))


def test_corrected_prices_are_counted_and_paired_in_one_shuffle(
    large, repriced, shuffles
):
    corrections_df = corrected_prices(large, repriced)
    assert len(shuffles(corrections_df)) == 1
    assert corrections_df.select("snapshot_date", "block", "price_ratio").collect() == [
        (DAY, "0", 2)
    ]


def test_long_archive_is_aggregated_in_one_shuffle_with_bounded_partitions(
    large, tmp_path, shuffles
):
    days = [date.fromordinal(739_000 + day) for day in range(MAX_COUNTERS_PER_ROW + 3)]
    sales = [make_sale(block=str(block)) for block in range(len(days))]
    input_dir = write_input_tables(
        tmp_path, archive={day: sales[: i + 1] for i, day in enumerate(days)}
    )
    histories_df = Snapshots.of(read_archive(large, input_dir)).histories()
    assert (
        len(shuffles(histories_df)) == 1
        and max_partition_rows(histories_df) < len(sales) / 3
    )
    late_df = late_published_rows(large, input_dir).select("snapshot_date", "new_rows")
    assert sorted(late_df.collect()) == [(day, 1) for day in days[1:]]


def test_rows_with_nulls_are_shuffled_once_for_all_snapshots(spark, repriced, shuffles):
    bias_df = stale_row_price_bias(spark, repriced)
    [hash_shuffle_columns] = [
        columns for columns in shuffles(bias_df) if "row_md5sum" in columns
    ]
    assert "history" in hash_shuffle_columns and "step" not in hash_shuffle_columns
    assert bias_df.select("main_sales", "current_sales", "bias_factor").collect() == [
        (400, 200, 0.75)
    ]
