"""Tests that repairs use the output of earlier repairs and that every change is logged."""

from flatledger.plans.cleaning import publish_repaired_sales
from flatledger.schemas import RAW_COLUMNS
from tests.cases import for_job, parametrize_cases
from tests.comparison import query
from tests.samples import make_sale, write_input_tables


def test_block_lookup_uses_repaired_town_and_street(either, store, tmp_path):
    invalid_sale = make_sale(
        town="aldr", street_name="OAK ROAB", lease_commence_date="x", floor_area_sqm="0"
    )
    rows = [
        invalid_sale,
        *[make_sale()] * 2,
        *[make_sale(block="2", floor_area_sqm="70")] * 3,
    ]
    data_dir = write_input_tables(
        tmp_path / "data", [*rows, dict.fromkeys(RAW_COLUMNS)]
    )
    sales = publish_repaired_sales(either, data_dir, store.folder).collect()

    [repaired_sale] = [row for row in sales if row.repaired]
    assert len(sales) == 7
    assert repaired_sale.repaired == [
        "town",
        "street_name",
        "lease_commence_date",
        "floor_area_sqm",
    ]
    assert sorted(either.read.parquet(store.current("repair_log")).collect()) == [
        (repaired_sale.unique_id, "floor_area_sqm", "0.0", "90.0"),
        (repaired_sale.unique_id, "lease_commence_date", None, "1990"),
        (repaired_sale.unique_id, "street_name", "OAK ROAB", "OAK ROAD"),
        (repaired_sale.unique_id, "town", "aldr", "ALDER"),
    ]


@for_job("publish_repaired_sales")
@parametrize_cases("odd")
def test_ids_are_preserved_and_each_address_has_one_lease_start(result, data_dir):
    sales = result.to_pandas()
    staged = query(data_dir, "SELECT unique_id FROM staged WHERE feed = 'today'")
    assert sorted(sales.unique_id) == sorted(staged.unique_id)
    lease_starts = sales.groupby(["town", "street_name", "block"]).lease_commence_date
    assert lease_starts.nunique(dropna=False).max() == 1
