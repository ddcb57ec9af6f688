"""Tests for market jobs with no SQL reference: regressions, sketches, sampling, record linkage."""

from datetime import date
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest

from flatledger.market.flats import link_sales_to_flats
from flatledger.market.indices import repeat_sales_price_index
from flatledger.market.sample import stratified_sales_sample
from flatledger.market.sketches import approx_busiest_streets
from flatledger.market.streets import time_adjusted_street_prices
from tests.brute_force import connected_sets, edit_distance
from tests.cases import for_job, parametrize_cases
from tests.comparison import assert_same_rows, query
from tests.samples import make_sale, write_input_tables


@for_job("repeat_sales_price_index")
@parametrize_cases("medium", "huge")
def test_repeat_sales_index_matches_least_squares_fit(result, data_dir):
    pairs = query(
        data_dir,
        """SELECT lag(quarter) OVER flat AS earlier, quarter AS later,
                  ln(mean / lag(mean) OVER flat) AS growth
           FROM (SELECT town, street_name, block, flat_type, storey_range, area,
                        date_trunc('quarter', date)::DATE AS quarter, avg(price) AS mean
                 FROM priced_sales GROUP BY ALL)
           WHERE COLUMNS(*) IS NOT NULL
           WINDOW flat AS (PARTITION BY town, street_name, block, flat_type, storey_range, area
                           ORDER BY quarter)
           QUALIFY earlier IS NOT NULL""",
    )
    quarters = connected_sets(set(zip(pairs.earlier, pairs.later)))[0]
    design_matrix = np.array(
        [1.0 * (pairs.later == q) - (pairs.earlier == q) for q in quarters]
    ).T
    quarter_effects = np.linalg.lstsq(design_matrix[:, 1:], pairs.growth)[0]

    index = result.sort_by("quarter_start").to_pandas()
    assert list(index.quarter_start) == quarters
    assert list(index.pairs) == list(abs(design_matrix).sum(axis=0))
    assert list(index.price_index) == pytest.approx(100 * np.exp([0, *quarter_effects]))


@for_job("time_adjusted_street_prices")
@parametrize_cases("medium", "huge")
def test_adjusted_street_prices_match_least_squares_fit(result, data_dir):
    sales = query(
        data_dir,
        """SELECT town || '/' || street_name AS street, date, ln(unit_price) AS value
           FROM unit_priced_sales WHERE street IS NOT NULL""",
    )
    streets, months = (
        pd.get_dummies(sales[name], dtype=float) for name in ("street", "date")
    )
    coefficients = np.linalg.lstsq(np.hstack([streets, months]), sales.value)[0]
    street_effects, month_effects = np.split(coefficients, [streets.shape[1]])
    expected = dict(
        zip(streets.columns, np.exp(street_effects + (months @ month_effects).mean()))
    )

    rows = result.to_pandas().itertuples()
    actual = {f"{row.town}/{row.street_name}": row.adjusted_unit_price for row in rows}
    assert actual == pytest.approx(expected)


def test_regressions_keep_disconnected_components_separate(spark, tmp_path):
    sales = [
        ("A", "2018-01", 90),
        ("A", "2019-01", 360),
        ("B", "2021-01", 900),
        ("B", "2022-01", 9),
    ]
    rows = [
        make_sale(street_name=name, month=month, resale_price=str(price))
        for name, month, price in sales
    ]
    input_dir = write_input_tables(tmp_path, rows)
    prices_df = time_adjusted_street_prices(spark, input_dir).select(
        "street_name", "adjusted_unit_price"
    )
    index_df = repeat_sales_price_index(spark, input_dir).select(
        "quarter_start", "price_index"
    )
    assert dict(prices_df.collect()) == pytest.approx({"A": 2, "B": 1})
    assert dict(index_df.collect()) == pytest.approx(
        {date(2018, 1, 1): 100, date(2019, 1, 1): 400}
    )


@for_job("street_spelling_clusters")
@parametrize_cases("medium", "huge")
def test_spelling_clusters_match_brute_force(result, data_dir):
    spellings = query(
        data_dir,
        """SELECT town, street_name, count(*) AS sales, list_distinct(list(block)) AS blocks
           FROM resale_snapshot WHERE town || street_name IS NOT NULL GROUP BY ALL""",
    )
    blocks = {
        (town, -sales, name): set(block_ids)
        for town, name, sales, block_ids in spellings.values
    }
    edges = [(node, node) for node in blocks] + [
        (a, b)
        for a, b in combinations(blocks, 2)
        if a[0] == b[0]
        and blocks[a] & blocks[b]
        and edit_distance(a[2].upper().strip(" "), b[2].upper().strip(" ")) <= 2
    ]
    expected = [
        (town, name, -negated_sales, cluster[0][2], len(cluster))
        for cluster in connected_sets(edges)
        for town, negated_sales, name in cluster
    ]
    assert sorted(result.to_pandas().itertuples(index=False)) == sorted(expected)


@for_job("approx_price_percentiles")
@parametrize_cases("large", "odd")
def test_approx_percentile_rank_error_is_within_two_percent(result, data_dir):
    groups = query(
        data_dir,
        """SELECT sales, len(prices) AS size, unnest([0.1, 0.5, 0.9]) AS share,
                  unnest([len([p FOR p IN prices IF p < q]) FOR q IN [p10, p50, p90]]) AS below,
                  unnest([len([p FOR p IN prices IF p <= q]) FOR q IN [p10, p50, p90]]) AS reached
           FROM (SELECT town, flat_type, year, list(price::DOUBLE) AS prices
                 FROM priced_sales GROUP BY town, flat_type, ROLLUP (year)) e
           FULL JOIN result r ON (e.town, e.flat_type, e.year)
               IS NOT DISTINCT FROM (r.town, r.flat_type, r.year)""",
        result=result,
    )
    assert groups.sales.equals(groups["size"])
    assert (groups.below <= (groups.share + 0.02) * groups.sales + 1).all()
    assert (groups.reached >= (groups.share - 0.02) * groups.sales - 1).all()
    assert ((groups.reached > 0) & (groups.below < groups.sales)).all()


@for_job("approx_active_blocks")
@parametrize_cases("large", "odd")
def test_approx_block_counts_are_within_five_percent(result, data_dir):
    groups = query(
        data_dir,
        """SELECT r.*, true_sales, true_blocks
           FROM (SELECT town, year, count(*) AS true_sales,
                        count(DISTINCT (town, street_name, block)) AS true_blocks
                 FROM sales WHERE town || street_name || block IS NOT NULL
                 GROUP BY CUBE (town, year)) e
           FULL JOIN result r ON (e.town, e.year) IS NOT DISTINCT FROM (r.town, r.year)""",
        result=result,
    )
    assert groups.sales.equals(groups.true_sales)
    assert list(groups.blocks) == pytest.approx(
        list(groups.true_blocks), rel=0.05, abs=2
    )


def test_finds_busiest_streets_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    sales_by_street = {
        "HIGH STREET": 3000,
        "MILL LANE": 300,
        "BACK LANE": 120,
        None: 900,
    }
    sales_by_street |= {f"ALLEY {i}": 1 for i in range(9000)}
    names = [name for name, count in sales_by_street.items() for _ in range(count)]
    input_dir = write_input_tables(
        tmp_path, [make_sale(street_name=name) for name in names]
    )
    busiest = approx_busiest_streets(spark, input_dir).collect()
    assert {row.town_sales for row in busiest} == {12_420}
    estimates = {row.street_name: row.est_sales for row in busiest}
    assert estimates == pytest.approx(
        {"HIGH STREET": 3000, "MILL LANE": 300}, abs=0.005 * 12_420
    )


@for_job("stratified_sales_sample")
@parametrize_cases("large", "huge")
def test_sample_is_subset_of_sales_with_correct_stratum_weights(result, data_dir):
    unmatched_rows = query(
        data_dir,
        """SELECT * EXCLUDE (weight) FROM result EXCEPT ALL
           SELECT year, town, flat_type, date, street_name, block, storey_range, price
           FROM priced_sales""",
        result=result,
    )
    mismatched_strata = query(
        data_dir,
        """SELECT year, town, flat_type, least(count(*), 50) AS drawn, count(*) / drawn
           FROM priced_sales GROUP BY year, town, flat_type
           EXCEPT SELECT year, town, flat_type, count(*), weight FROM result GROUP BY ALL""",
        result=result,
    )
    assert unmatched_rows.empty and mismatched_strata.empty


def test_sample_is_deterministic_per_seed_and_preserves_mean(spark, huge, medium_data):
    sample = stratified_sales_sample(spark, medium_data).toArrow()
    assert_same_rows(stratified_sales_sample(huge, medium_data).toArrow(), sample)
    with pytest.raises(AssertionError):
        assert_same_rows(
            stratified_sales_sample(spark, medium_data, seed=1).toArrow(), sample
        )
    population_mean = query(medium_data, "SELECT avg(price) FROM priced_sales").iloc[
        0, 0
    ]
    weighted_mean = np.average(
        sample["resale_price"].cast("double"), weights=sample["weight"]
    )
    assert weighted_mean == pytest.approx(population_mean, rel=0.02)


def test_sampling_is_uniform_within_stratum(spark, tmp_path):
    stratum = [("a", "1"), ("b", "2"), ("b", "2"), ("c", "2"), ("d", "3")]
    rows = [
        make_sale(town=str(town), block=block, resale_price=price)
        for town in range(3000)
        for block, price in stratum
    ]
    sample_df = stratified_sales_sample(
        spark, write_input_tables(tmp_path, rows), per_stratum=2
    )
    counts = dict(sample_df.groupBy("block").count().collect())
    assert counts == pytest.approx(
        {"a": 1200, "b": 2400, "c": 1200, "d": 1200}, rel=0.08
    )


def test_links_sales_of_same_flat_across_spelling_variants(either, tmp_path):
    same_flat_sales = [
        make_sale(month="2017-01", resale_price="1"),
        make_sale(month="2019-01", resale_price="2", street_name="oak rd", block="01"),
        make_sale(
            month="2021-01",
            resale_price="3",
            street_name="OAK ROAB",
            storey_range="1-3",
        ),
        make_sale(
            month="2023-07", resale_price="4", town="Alder ", floor_area_sqm="90.00"
        ),
    ]
    other_sales = [
        make_sale(resale_price="5", storey_range="05 TO 08"),
        make_sale(resale_price="6", street_name="OAK ROAD 2"),
        make_sale(resale_price="7", block="2"),
        make_sale(resale_price="8", block="2", month="2024-05"),
        make_sale(resale_price="9", block=None),
    ]
    linked_df = link_sales_to_flats(
        either, write_input_tables(tmp_path, same_flat_sales + other_sales)
    )
    rows = linked_df.orderBy("resale_price").collect()
    assert [(row.flat_id, row.sale_number, row.months_held) for row in rows[:4]] == [
        (rows[0].flat_id, number, months)
        for number, months in enumerate([None, 24, 24, 30], 1)
    ]
    assert len({row.flat_id for row in rows[3:8]}) == 5
    assert rows[8].flat_id is None


def test_linkage_precision_and_recall_against_ground_truth(spark, tmp_path):
    """Each block has four flats differing only in model and lease; every fifth adds a duplicate."""
    rng = Random(8)
    rows = []
    true_previous_prices = {}
    variants = [
        ("Courtyard", 1990),
        ("Loft", 1990),
        ("Courtyard", 2005),
        ("Loft", 2012),
    ]
    for block in range(1, 61):
        for flat_model, lease_start in variants + variants[: block % 5 == 0]:
            month = 2016 * 12 + rng.randrange(36)
            previous_price = None
            while month < 2025 * 12:
                price = len(rows) + 1
                months_left = (lease_start + 99) * 12 - month
                rows.append(
                    make_sale(
                        month=f"{month // 12}-{month % 12 + 1:02d}",
                        block=str(block),
                        flat_model=rng.choices(
                            [flat_model, flat_model[:-1], None], [96, 2, 2]
                        )[0],
                        lease_commence_date=str(
                            rng.choices([lease_start, 1909], [98, 2])[0]
                        ),
                        remaining_lease=f"{months_left // 12} years {months_left % 12:02d} months",
                        resale_price=str(price),
                    )
                )
                true_previous_prices[price], previous_price = previous_price, price
                month += rng.randint(14, 50)

    linked_df = link_sales_to_flats(spark, write_input_tables(tmp_path, rows))
    links = linked_df.where("previous_price IS NOT NULL").toPandas()
    is_correct = links.resale_price.map(
        true_previous_prices.get
    ) == links.previous_price.astype(float)
    assert is_correct.mean() > 0.93
    assert is_correct.sum() / sum(map(bool, true_previous_prices.values())) > 0.88
    assert is_correct[links.link_confidence == 1].mean() > 0.97
    assert is_correct[links.link_confidence < 1].mean() < 0.9


@for_job("link_sales_to_flats")
@parametrize_cases("medium", "huge")
def test_linkage_preserves_sales_and_enforces_minimum_holding_period(result, data_dir):
    linked_sales = result.to_pandas()
    assert linked_sales.unique_id.is_unique
    assert len(linked_sales) == len(query(data_dir, "SELECT date FROM today"))
    assert linked_sales.months_held.min() >= 12
