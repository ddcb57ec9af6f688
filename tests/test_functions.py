"""Tests for column expressions against literal expected values."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from flatledger.functions import csv_text, measures, months, names, parsing
from flatledger.functions.identity import may_have_hash_collision, row_hash
from tests.samples import make_dataframe, make_sale


def unreadable(*texts):
    return dict.fromkeys([None, "", *texts])


# The malformed strings are synthetic test data.
PARSING_CASES = {
    parsing.read_month: {
        "2021-03": date(2021, 3, 1),
        "2021-3": date(2021, 3, 1),
        " 2021-12\t": date(2021, 12, 1),
        **unreadable("2021-13", "2021-00", "0000-01", "year-01", "20 1-01", "+202-01"),
        **unreadable("2021-03-15", "03/2021", "2021", "2021-3\xa0"),
    },
    parsing.read_area: {
        "60.3": 60.3,
        " 9.3e1 ": 93.0,
        "-.5": -0.5,
        **unreadable("93 sqm", "93,5", "93d", "0x5D", "NaN", "inf", "1e999", "."),
    },
    parsing.read_year: {
        " 1990": 1990,
        "-5": -5,
        **unreadable("1990.0", "'90", "1e3", "9223372036854775808"),
    },
    parsing.read_price: {
        "452000": Decimal(452000),
        "4.5e5": Decimal(450000),
        "0.0000000005": Decimal("0.000000001"),
        "-0.0000000005": Decimal("-0.000000001"),
        "1e-999999999": Decimal(0),
        "9" * 29: Decimal("9" * 29),
        **unreadable("452,000", "$452000", "1e29", "1e999999999", "٤٥"),
    },
    parsing.lower_storey: {
        "09 TO 12": 9,
        "09-12": 9,
        **unreadable(" 05 TO 08", "9" * 20),
    },
    parsing.upper_storey: {
        "09 TO 12": 12,
        "TO x TO 7": 7,
        **unreadable("09 to 12", "09-12"),
    },
    parsing.lease_years: {
        "61 years 04 months": 61,
        "61.5 years": 5,
        **unreadable("1 year 3 months", "61", "61 YEARS", "9" * 20 + " years"),
    },
    parsing.lease_months: {
        "61 years 04 months": 4,
        "62 years 01 month": 1,
        "75 years": 0,
        None: 0,
    },
    csv_text.split_records: {
        '\ufeffa,b\r\n\r\n"c\nd",e\n': ["a,b", '"c\nd",e'],
        'a"b\nc': ['a"b', "c"],
        'a\n"b\nc': ["a", '"b\nc'],
        "\n\r\n": [],
    },
    csv_text.split_fields: {
        "a,, b ,": ["a", "", " b ", ""],
        '"p ""q"", r",s\\,""': ['p "q", r', "s\\", ""],
    },
    csv_text.count_fields: {"a": 1, ",,": 3, '"a,b",c': 2},
    csv_text.has_open_quote: {'"a"': False, 'a"': False, '"a""': True, 'a,"': True},
    names.plain_street: {
        "oak rd  11": "OAK ROAD 11",
        "A|Oak Road, rear": "OAK ROAD",
        " ": None,
    },
    names.plain_block: {"012a": "12A", "0": "0", "12|B": "12"},
    names.storeys_named: {
        "9-12": [9, 12],
        "12 to 09": [12, 9],
        "Ground": [1],
        "ROOFTOP": [],
    },
}


def apply_to_values(spark, function, values, dtype="string"):
    df = make_dataframe(spark, [(value,) for value in values], value=dtype).repartition(
        1
    )
    return dict(df.select("value", function(col("value"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "function", PARSING_CASES, ids=lambda function: function.__name__
)
def test_parsers_return_expected_values(spark, function, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert (
        apply_to_values(session, function, PARSING_CASES[function])
        == PARSING_CASES[function]
    )


def test_parses_multi_megabyte_field_without_truncation(spark):
    value = 'a "b",\n' * 300_000
    record = 'x,"' + value.replace('"', '""') + '"'
    fields = apply_to_values(
        spark,
        lambda text: csv_text.split_fields(csv_text.split_records(text)[0]),
        [record],
    )
    assert fields[record] == ["x", value]


def test_lease_bands_include_their_lower_bound(spark):
    bands = {
        75.0: "75+ years",
        74.99: "60-75 years",
        60.0: "60-75 years",
        30.0: "30-60 years",
        29.92: "0-30 years",
        None: "0-30 years",
    }
    assert apply_to_values(spark, measures.lease_band, bands, "double") == bands


def test_price_tiers_include_their_lower_bound(spark):
    tiers = {
        -1.0: "Budget Range (< $400k)",
        399_999.99: "Budget Range (< $400k)",
        400_000.0: "Medium Range ($400k-$600k)",
        600_000.0: "High Range ($600k-$800k)",
        800_000.0: "Premium Range ($800k+)",
        None: "Premium Range ($800k+)",
    }
    assert apply_to_values(spark, measures.price_tier, tiers, "double") == tiers


def test_price_per_sqm_rounds_halves_away_from_zero(spark):
    expected = {200.0: 2000.01, -200.0: -2000.01, 3.0: 133333.67, 0.0: None, None: None}
    price = lit(Decimal(400_001))
    actual = apply_to_values(
        spark, lambda area: measures.price_per_sqm(price, area), expected, "double"
    )
    assert actual == expected


def test_month_index_converts_back_to_month_start(spark):
    days = [date(2016, 12, 31), date(2017, 1, 1), date(2024, 2, 29)]
    month_starts = apply_to_values(
        spark, lambda day: months.month_start(months.month_index(day)), days, "date"
    )
    assert month_starts == {day: day.replace(day=1) for day in days}


def test_row_hash_uses_raw_text_and_treats_null_as_empty(spark):
    rows = [
        make_sale(),
        make_sale(floor_area_sqm="90.0"),
        make_sale(town=None),
        make_sale(town=""),
        make_sale(block="é|"),
    ]
    expected = [
        hashlib.md5(
            "|".join(value or "" for value in row.values()).encode()
        ).hexdigest()
        for row in rows
    ]
    actual = (
        make_dataframe(spark, rows)
        .select(row_hash(), may_have_hash_collision())
        .collect()
    )
    assert actual == list(zip(expected, [False, False, True, True, True]))
