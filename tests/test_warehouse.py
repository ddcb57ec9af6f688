"""Tests for building, incrementally refreshing and querying the star schema."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flatledger.dashboard.averages import compute_average_prices
from flatledger.dashboard.exports import selected_sales_extract
from flatledger.dashboard.selection import Selection
from flatledger.dashboard.star import query_average_prices
from flatledger.ingest.merging import get_main_table, merge
from flatledger.ingest.staging import build_staging_rows
from flatledger.plans.end_to_end import star_schema_prices
from flatledger.plans.refresh import (
    full_refresh_warehouse,
    incremental_fact_refresh,
    refresh_warehouse,
)
from flatledger.quality.integrity import run_integrity_checks
from flatledger.warehouse.catalog import open_warehouse
from flatledger.warehouse.dimensions import date_dimension
from flatledger.warehouse.fact import FACT_TABLE, build_fact_transactions, fact_table
from flatledger.warehouse.lookups import load_lookups
from flatledger.warehouse.upkeep import FullRefreshNeeded
from tests.comparison import assert_same_rows
from tests.conftest import get_test_data_dir
from tests.samples import (
    TOWNS,
    make_dataframe,
    make_edge_case_tables,
    make_sale,
    write_input_tables,
)

RUN_DAY = date(2025, 6, 30)


@pytest.fixture
def refreshed(spark, store, tmp_path):
    """Provide a helper that merges rows into the main table and returns the refreshed warehouse tables."""

    def refresh(rows, run_day=RUN_DAY, towns=TOWNS, **options):
        merge(
            get_main_table(store),
            build_staging_rows(make_dataframe(spark, rows)),
            run_day,
        )
        lookup_dir = write_input_tables(tmp_path / "lookups", towns=towns)
        return refresh_warehouse(
            spark, store.folder, store.folder, run_day, lookup_dir, **options
        )

    return refresh


@pytest.fixture
def lists(tmp_path):
    (tmp_path / "storey_lookup.csv").write_text(
        "storey_range,storey_id,storey_category\n01 TO 04,9007199254740993,NA\n"
    )
    return tmp_path


def test_date_dimension_includes_end_date_and_leap_days(spark):
    assert date_dimension(spark, date(2020, 2, 29)).tail(1) == [
        (date(2020, 2, 29), 2020, 2, "February")
    ]
    assert date_dimension(spark, date(2016, 12, 31)).isEmpty()


def test_lookups_load_from_csv_with_correct_types(spark, lists):
    (lists / "town_lookup.csv").write_text(
        'town_id,town,region,is_mature_estate\n1," É, ""x"" ",,TRUE\n', encoding="utf-8"
    )
    assert set(load_lookups(spark, str(lists)).collect()) == {
        ("town", 1, ' É, "x" ', None, True),
        ("storey", 9007199254740993, "01 TO 04", "NA", None),
    }


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (
            "town_id,town,region,is_mature_estate\none,ALDER,,TRUE\n",
            "town_id is not a bigint",
        ),
        ("town_id,town\n1,ALDER\n", "missing_column"),
        ("", "empty"),
    ],
)
def test_invalid_lookup_csv_writes_no_tables(spark, store, lists, text, complaint):
    (lists / "town_lookup.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        load_lookups(spark, str(lists), store.folder)
    assert not store.has("town_lookup") and not store.has("storey_lookup")


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (build_fact_transactions, FACT_TABLE),
        (full_refresh_warehouse, FACT_TABLE),
        (selected_sales_extract, "selected_sales"),
    ],
)
def test_files_are_written_in_date_order(huge, odd_data, store, job, table):
    huge.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    job(huge, odd_data, store.folder)
    files = sorted(Path(store.path(table)).rglob("*.parquet"))
    dates = [day for file in files for day in pq.read_table(file)["date"].to_pylist()]
    assert len(files) > 1
    assert dates == sorted(dates)


@pytest.mark.parametrize(
    ("bad_row", "complaint"),
    [
        (make_sale(month="March"), "unreadable month: March"),
        (make_sale(floor_area_sqm="0"), "zero floor"),
    ],
)
def test_strict_build_fails_on_invalid_row_and_preserves_facts(
    store, refreshed, bad_row, complaint
):
    refreshed([make_sale(), make_sale(month=None)], strict=True)
    with pytest.raises(Exception, match=complaint):
        refreshed([bad_row], strict=True)
    assert fact_table(store).read().count() == 1


def test_incremental_refresh_matches_full_refresh(refreshed):
    july = date(2025, 7, 1)
    assert (
        refreshed([make_sale(), make_sale(month="2025-07")], incremental=True)[
            FACT_TABLE
        ].count()
        == 1
    )
    refreshed(
        [make_sale(), make_sale(), make_sale(month="2018-01")], july, incremental=True
    )
    incremental_facts = refreshed([], july, incremental=True)[FACT_TABLE].toArrow()
    assert incremental_facts.num_rows == 4
    assert_same_rows(incremental_facts, refreshed([], july)[FACT_TABLE].toArrow())


@pytest.mark.parametrize(
    "change", [{"run_day": date(2025, 1, 1)}, {"towns": TOWNS[1:]}]
)
def test_incremental_refresh_rejects_changes_that_invalidate_facts(
    spark, store, refreshed, change
):
    refreshed([make_sale()])
    with pytest.raises(FullRefreshNeeded):
        refreshed([], incremental=True, **change)
    tables = open_warehouse(spark, store.folder)
    assert (tables["dim_town"].count(), tables["dim_date"].count()) == (2, 3103)


def test_failed_full_refresh_does_not_mask_lookup_change(refreshed):
    refreshed([make_sale(floor_area_sqm="0")])
    with pytest.raises(Exception, match="zero floor"):
        refreshed([], towns=TOWNS[1:], strict=True)
    with pytest.raises(FullRefreshNeeded, match="lookup"):
        refreshed([], towns=TOWNS[1:], incremental=True)


def test_incremental_refresh_is_idempotent(spark, store, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "data", [make_sale()] * 3, {date(2025, 6, 1): [make_sale()]}
    )
    metric_columns = ["rows_before", "rows_added"]
    assert incremental_fact_refresh(spark, data_dir, store.folder).select(
        metric_columns
    ).first() == (1, 2)
    assert incremental_fact_refresh(spark, data_dir, store.folder).select(
        metric_columns
    ).first() == (3, 0)


def test_star_schema_averages_match_snapshot_averages(spark, refreshed, tmp_path):
    rows = make_edge_case_tables(seed=2)["snapshot"]
    data_dir = write_input_tables(tmp_path / "data", rows)
    tables = refreshed(rows)
    queries = [
        (["flat_type", "lease_value_category"], Selection()),
        (["year", "region", "town"], Selection(flat_types=["3 ROOM"])),
        (["price_tier"], Selection(years=[2017, 2024], regions=["uplands"])),
    ]
    for group_keys, filters in queries:
        expected = compute_average_prices(
            spark, data_dir, group_keys, filters
        ).toArrow()
        assert expected.num_rows > 1
        assert_same_rows(
            query_average_prices(tables, group_keys, filters).toArrow(), expected
        )


def test_duplicate_dimension_ids_do_not_fan_out_or_misattribute_sales(spark, tmp_path):
    towns = [
        (1, "ALDER", "lakeside", True),
        (1, "BIRCH", "lakeside", True),
        (2, "ELM", "up", True),
    ]
    rows = [make_sale(), make_sale(town="ELM", storey_range="09 TO 12")]
    data_dir = write_input_tables(
        tmp_path, rows, towns=towns, storeys=[(1, "01 TO 04", "Low")] * 2
    )
    assert set(
        star_schema_prices(spark, data_dir).drop("priced_sales", "avg_price").collect()
    ) == {
        (2024, "lakeside", None, "Low", 2),
        (2024, "up", "ELM", None, 1),
    }


def test_star_schema_counts_each_fact_row_once_on_edge_case_data(spark, store):
    if not Path(get_test_data_dir("odd")).exists():
        pytest.skip("the test data have no folder of odd tables")
    total_sales_df = star_schema_prices(
        spark, get_test_data_dir("odd"), store.folder
    ).agg(F.sum("sales"))
    assert total_sales_df.first()[0] == fact_table(store).read().count()


@pytest.mark.parametrize(
    ("prices", "mean"),
    [(["1e25", "450000", "-1e25"], 150_000), (["9e28", "9e28", "3e28"], 7e28)],
)
def test_averages_preserve_precision_and_handle_overflow(spark, tmp_path, prices, mean):
    towns = ["NOWHERE", "NOWHERE", "ELSEWHERE"]
    data_dir = write_input_tables(
        tmp_path, [make_sale(town=t, resale_price=p) for t, p in zip(towns, prices)]
    )
    for group_keys in (["flat_type"], ["region"]):
        assert compute_average_prices(
            spark, data_dir, group_keys
        ).first().avg_price == pytest.approx(mean, rel=1e-12)


def test_price_per_sqm_rounds_floating_point_quotient(refreshed):
    midpoint_cases = [("450003.3", "60"), ("450010", "80")]
    fact_df = refreshed(
        [make_sale(resale_price=p, floor_area_sqm=a) for p, a in midpoint_cases]
    )[FACT_TABLE]
    assert sorted(row.price_per_sqm for row in fact_df.collect()) == [5625.13, 7500.05]


def test_integrity_checks_detect_corrupted_fact_table(refreshed):
    tables = refreshed(
        [make_sale(block="1"), make_sale(block="2"), make_sale(month="2016-01")]
    )
    assert run_integrity_checks(tables).filter("failing_rows > 0").isEmpty()

    fact_df = tables[FACT_TABLE].filter("block = '1'")
    orphan_df = fact_df.withColumns(
        {"transaction_id": lit("stray"), "town_id": lit(99)}
    )
    corrupted_tables = tables | {FACT_TABLE: fact_df.union(fact_df).union(orphan_df)}
    assert set(
        run_integrity_checks(corrupted_tables).filter("failing_rows > 0").collect()
    ) == {
        ("dim_town", "unlisted_key", 1),
        (FACT_TABLE, "missing_sale", 1),
        (FACT_TABLE, "unknown_sale", 1),
        (FACT_TABLE, "multiplied_sale", 1),
    }
