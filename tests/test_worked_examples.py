"""Tests for the history, quality and enquiry reports, using small inputs and hand-computed results."""

from datetime import date
from hashlib import md5

import pytest

from flatledger.jobs import discover_all_jobs
from flatledger.schemas import RAW_COLUMNS
from tests.samples import TOWNS, make_sale, write_input_tables

MARCH, APRIL, MAY = (date(2025, month, 1) for month in (3, 4, 5))
SOLD = make_sale()
CORRECTED = make_sale(resale_price="900000")


def compute_row_hash(row):
    return md5("|".join(row[name] or "" for name in RAW_COLUMNS).encode()).hexdigest()


def make_sales_with_prices(*prices, **overrides):
    return [make_sale(resale_price=str(price), **overrides) for price in prices]


CORRECTION = {
    "archive": {MARCH: [SOLD], APRIL: [CORRECTED]},
    "snapshot": [CORRECTED] * 2,
}
ENQUIRY = {
    "snapshot": make_sales_with_prices(100, 200, 300, 400)
    + make_sales_with_prices(500, floor_area_sqm="100")
    + make_sales_with_prices(50, town="BIRCH")
    + make_sales_with_prices(1, month="2024-04"),
    "enquiries": [
        {"asked_on": date(2024, 4, 9), "town": "ALDER", "street_name": "OAK ROAD"}
        | {"flat_type": "4 ROOM", "floor_area_sqm": 99.0, "budget": 300}
    ],
}

# Job name -> (input tables, columns to compare, expected rows).
EXAMPLES = {
    "snapshot_diff": (
        CORRECTION,
        "copies_before copies_after change",
        [(1, 2, "more_copies")],
    ),
    "corrected_prices": (
        CORRECTION,
        "snapshot_date old_price price_ratio",
        [(APRIL, "450000", 2)],
    ),
    "stale_row_price_bias": (CORRECTION, "main_sales main_avg_price", [(3, 750_000)]),
    "monthly_figure_restatements": (
        CORRECTION,
        "snapshot_date avg_price_before avg_price_after",
        [(APRIL, 450_000, 900_000)],
    ),
    "late_published_rows": (CORRECTION, "*", [(APRIL, 13, 1, 1)]),
    "correction_chains": (
        CORRECTION,
        "first_seen chain_size",
        [(MARCH, 2), (APRIL, 2)],
    ),
    "row_validity_history": (
        {"archive": {MARCH: [SOLD] * 2, APRIL: [SOLD], MAY: [SOLD] * 2}},
        "*",
        [
            (f"{compute_row_hash(SOLD)}-1", MARCH, None),
            (f"{compute_row_hash(SOLD)}-2", MARCH, APRIL),
            (f"{compute_row_hash(SOLD)}-2", MAY, None),
        ],
    ),
    "respelt_duplicates": (
        {"snapshot": make_sales_with_prices(5, 5, "5.0", " 5", 6)},
        "spellings",
        [(3,)],
    ),
    "identity_collisions": (
        {"snapshot": [make_sale(block=None), make_sale(block=""), SOLD, SOLD]},
        "*",
        [(compute_row_hash(make_sale(block="")), 2, "null_or_empty")],
    ),
    "repeated_sales_report": (
        {"snapshot": make_sales_with_prices(5, 5, "5.0")},
        "resale_price copies",
        [("5", 2)],
    ),
    "quarantine_invalid_rows": (
        {"snapshot": [SOLD, *make_sales_with_prices(0, month="2016-12", town="alder")]},
        "reasons",
        [(["outside_calendar", "unknown_town", "bad_price"],)],
    ),
    "snapshot_column_profile": (
        {
            "archive": {
                MARCH: [
                    make_sale(resale_price=None),
                    *make_sales_with_prices("", " 5", "x"),
                ]
            }
        },
        "nulls empties padded distinct_values unreadable",
        [(0, 0, 0, 1, 0)] * 10 + [(1, 1, 1, 3, 2)],
    ),
    "fact_reconciliation": (
        {
            "snapshot": make_sales_with_prices(1, 2)
            + make_sales_with_prices(4, town="X")
            + make_sales_with_prices(8, month="2030-01")
        },
        "*",
        [("after_calendar", 1, 0, 8), ("matched", 2, 2, 3), ("no_town", 1, 1, 4)],
    ),
    "lookup_key_checks": (
        {
            "snapshot": [SOLD] * 3,
            "towns": [*TOWNS, (9, "ALDER", None, None)],
            "storeys": [],
        },
        "*",
        [("town", "ALDER", 2, 3, 3, "repeated"), ("town", "BIRCH", 1, 0, 0, "unused")],
    ),
    "unmatched_town_suggestions": (
        {"snapshot": [SOLD, make_sale(town="NOWHERE"), make_sale(town="aldr ")]},
        "*",
        [("NOWHERE", 1, None, None), ("aldr ", 1, "ALDER", 1)],
    ),
    "storey_band_mismatches": (
        {"snapshot": [SOLD, make_sale(storey_range="01 TO 05")]},
        "*",
        [("01 TO 05", 1, 1, 5, [1], [1, 2])],
    ),
    "block_lease_conflicts": (
        {
            "snapshot": [
                make_sale(lease_commence_date=year)
                for year in ("1991", " 1991", "1990")
            ]
        },
        "years usual_year deviating_rows",
        [([1990, 1991], 1991, 1)],
    ),
    "fill_missing_floor_area": (
        {
            "snapshot": [
                SOLD,
                make_sale(floor_area_sqm="0"),
                make_sale(floor_area_sqm="x", block="2"),
            ]
        },
        "block filled_area source",
        [("1", 90, "block"), ("2", 90, "town")],
    ),
    "street_spelling_clusters": (
        {"snapshot": [SOLD, SOLD, make_sale(street_name="OAK ROAB")]},
        "street_name standard_name cluster_size",
        [("OAK ROAB", "OAK ROAD", 2), ("OAK ROAD", "OAK ROAD", 2)],
    ),
    "price_outliers": (
        {"snapshot": make_sales_with_prices(1, 2, 3, 4, 8)},
        "q1 q3 side",
        [(2, 4, "high")],
    ),
    "clipped_average_prices": (
        {"snapshot": make_sales_with_prices(*[10] * 11, 1000)},
        "sales kept_sales rounds clipped_avg_price",
        [(12, 11, 1, 10)],
    ),
    "enquiry_price_guide": (ENQUIRY, "*", [(0, "street", 5, 200, 300, 400)]),
    "enquiry_budget_reach": (ENQUIRY, "*", [(0, 5, 3, 0.6, 90)]),
    "enquiry_affordable_towns": (ENQUIRY, "*", [(0, 2, ["ALDER", "BIRCH"])]),
    "enquiry_comparable_sales": (
        ENQUIRY,
        "rank resale_price",
        [(1, 500), (2, 100), (3, 200), (4, 300), (5, 400)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(spark, tmp_path, name):
    tables, columns, expected = EXAMPLES[name]
    report_df = discover_all_jobs()[name](spark, write_input_tables(tmp_path, **tables))
    assert sorted(map(tuple, report_df.select(*columns.split()).collect())) == expected


@pytest.mark.parametrize(
    ("prices", "mean"),
    [
        (["1e25", "1e25", "450000", "-2e25"], 112_500),
        (["0.000000003", "0.000000003", "-0.000000003"], 1e-9),
        (["-2.5", "-2.5", "8.75"], 1.25),
    ],
)
def test_main_table_average_preserves_precision(spark, tmp_path, prices, mean):
    data_dir = write_input_tables(
        tmp_path,
        archive={MARCH: make_sales_with_prices(*prices)},
        snapshot=make_sales_with_prices(*prices),
    )
    (row,) = discover_all_jobs()["stale_row_price_bias"](spark, data_dir).collect()
    assert (row.main_avg_price, row.bias_factor) == pytest.approx(
        (mean, 1), rel=1e-12, abs=0
    )
