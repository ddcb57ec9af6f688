"""Tests for the models on held-out sales and edge-case rows."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from flatledger.jobs import discover_all_jobs
from flatledger.models.forecast import town_price_forecast
from flatledger.models.segments import block_market_segments
from flatledger.models.suspicion import suspicious_sale_scores
from flatledger.models.valuation import (
    enquiry_price_estimates,
    resale_price_model,
    resale_price_range_model,
)
from flatledger.sql import prepend_common_ctes
from tests.cases import for_job, parametrize_cases
from tests.comparison import assert_same_rows, connect, query
from tests.samples import make_sale, write_input_tables

# Join current-year results to a baseline: prior-year price percentiles for each flat type.
WITH_BASELINE_SQL = """
SELECT r.*, coalesce(of_type, (SELECT quantile_cont(price::DOUBLE, [0.1, 0.5, 0.9])
                               FROM unit_priced_sales WHERE year < 2025)) AS baseline
FROM result r
LEFT JOIN (SELECT flat_type, quantile_cont(price::DOUBLE, [0.1, 0.5, 0.9]) AS of_type
           FROM unit_priced_sales WHERE year < 2025 GROUP BY ALL) USING (flat_type)"""


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def is_valid_price(values):
    return np.isfinite(values) & (values > 0)


def test_price_model_outperforms_flat_type_median_baseline(spark, medium_data, store):
    result = resale_price_model(spark, medium_data, store.folder).toArrow()
    sales = query(medium_data, WITH_BASELINE_SQL, result=result)
    model_error = (sales.predicted_price / sales.resale_price - 1).abs().median()
    baseline_error = (sales.baseline.str[1] / sales.resale_price - 1).abs().median()
    assert model_error < 0.25 * baseline_error

    report = spark.read.parquet(store.current("price_model_report")).first()
    assert tuple(report) == pytest.approx(
        (len(sales), model_error, baseline_error), rel=0.02
    )


def test_fitted_and_saved_models_capture_town_and_flat_type_premiums(spark, tmp_path):
    market = {
        ("ALDER", "3 ROOM"): (400, 300_000),
        ("ALDER", "EXECUTIVE"): (400, 700_000),
        ("BIRCH", "3 ROOM"): (200, 2_000_000),
    }
    rows = [
        make_sale(
            town=town,
            flat_type=flat_type,
            month=month,
            resale_price=str(price),
            storey_range=None,
        )
        for (town, flat_type), (count, price) in market.items()
        for month in ["2024-03"] * count + ["2025-03"]
    ]
    enquiries = [
        {
            "asked_on": date(2024, 6, 1),
            "town": town,
            "flat_type": flat_type,
            "floor_area_sqm": 90.0,
        }
        for town, flat_type in market
    ]
    input_dir = write_input_tables(tmp_path, rows, enquiries=enquiries)
    expected = pytest.approx([300_000, 700_000, 2_000_000], rel=0.05)
    assert [
        row[1] for row in sorted(enquiry_price_estimates(spark, input_dir).collect())
    ] == expected
    predictions = resale_price_model(spark, input_dir).orderBy("resale_price").collect()
    assert [row.predicted_price for row in predictions] == expected


def test_forecast_learns_trend_from_early_years(spark, tmp_path):
    rows = [make_sale(month="2019-01", resale_price="300000")] * 500 + [
        make_sale(month="2024-12")
    ] * 500
    june = (
        town_price_forecast(spark, write_input_tables(tmp_path, rows))
        .orderBy("date")
        .tail(1)[0]
    )
    assert june.forecast_unit_price == pytest.approx(5_000 * 1.5 ** (6 / 71), rel=0.01)


def test_prediction_intervals_are_narrow_with_80_percent_coverage(
    spark, medium_data, store
):
    result = resale_price_range_model(spark, medium_data, store.folder).toArrow()
    sales = query(medium_data, WITH_BASELINE_SQL, result=result)
    coverage = sales.resale_price.between(sales.low_price, sales.high_price).mean()
    baseline_width = np.log(sales.baseline.str[2] / sales.baseline.str[0]).median()
    assert 0.72 < coverage < 0.88
    assert np.log(sales.high_price / sales.low_price).median() < 0.4 * baseline_width

    report = spark.read.parquet(store.current("price_range_report")).first()
    assert report.model_coverage == pytest.approx(coverage)


def test_recent_duplicates_do_not_narrow_prediction_intervals(
    spark, medium_data, tmp_path
):
    rows = read_rows(medium_data, "resale_snapshot")
    input_dir = write_input_tables(
        tmp_path, rows + [make_sale(month="2024-11")] * (len(rows) // 2)
    )
    sales = resale_price_range_model(spark, input_dir).toPandas()
    assert (
        0.72
        < sales.resale_price.between(sales.low_price, sales.high_price).mean()
        < 0.88
    )


@pytest.mark.parametrize(
    ("job", "predicted"),
    [
        ("resale_price_model", "predicted_price"),
        ("resale_price_range_model", "high_price"),
        ("town_price_forecast", "forecast_unit_price"),
    ],
)
@parametrize_cases("small")
def test_holdout_prices_do_not_leak_into_predictions(
    spark, job, predicted, result, data_dir, tmp_path
):
    valid_prices = set(
        query(data_dir, "SELECT resale_price FROM priced_sales").resale_price
    )
    holdout_months = set(
        query(data_dir, "SELECT month FROM sales WHERE year = 2025").month
    )
    rows = read_rows(data_dir, "resale_snapshot")
    for row in rows:
        if row["month"] in holdout_months and row["resale_price"] in valid_prices:
            row["resale_price"] = "987654"
    modified_dir = write_input_tables(
        tmp_path, rows, towns=read_rows(data_dir, "town_lookup")
    )
    new_predictions = (
        discover_all_jobs()[job](spark, modified_dir).select(predicted).toArrow()
    )
    assert_same_rows(new_predictions, result.select([predicted]))


@pytest.mark.parametrize(
    ("job", "predicted"),
    [
        ("resale_price_model", ["predicted_price"]),
        ("resale_price_range_model", ["low_price", "high_price"]),
    ],
)
@parametrize_cases("odd", "huge")
def test_every_edge_case_holdout_sale_gets_valid_prediction(
    predicted, result, data_dir
):
    sales_sql = """
        SELECT date, town, street_name, block, flat_type, storey_range, area AS floor_area_sqm,
               price AS resale_price
        FROM unit_priced_sales WHERE year = 2025"""
    expected = connect(data_dir).sql(prepend_common_ctes(sales_sql)).to_arrow_table()
    assert_same_rows(result.drop(predicted), expected)
    assert is_valid_price(
        np.diff(result.select(predicted).to_pandas(), prepend=0)
    ).all()


@for_job("enquiry_price_estimates")
@parametrize_cases("medium")
def test_enquiry_estimates_are_close_to_market_median(result, data_dir):
    ratios = query(
        data_dir,
        """SELECT estimated_price / (e.floor_area_sqm * median(unit_price)) AS ratio
           FROM result JOIN enquiries e USING (enquiry_id)
           JOIN unit_priced_sales USING (town, flat_type)
           WHERE year = year(asked_on) AND estimated_price IS NOT NULL
           GROUP BY enquiry_id, estimated_price, e.floor_area_sqm HAVING count(*) >= 20""",
        result=result,
    ).ratio
    assert len(ratios) > 100
    assert ratios.between(0.7, 1.3).mean() >= 0.85


@for_job("enquiry_price_estimates")
@parametrize_cases("odd", "huge")
def test_valid_enquiries_get_estimates_and_invalid_get_null(result, data_dir):
    enquiries = query(
        data_dir,
        """SELECT estimated_price,
                  (asked_on IS NOT NULL AND town IS NOT NULL AND flat_type IS NOT NULL
                   AND isfinite(floor_area_sqm) AND floor_area_sqm > 0) IS TRUE AS is_clear
           FROM enquiries JOIN result USING (enquiry_id)""",
        result=result,
    )
    assert len(enquiries) == len(read_rows(data_dir, "price_enquiries"))
    assert is_valid_price(enquiries.estimated_price[enquiries.is_clear]).all()
    assert enquiries.estimated_price[~enquiries.is_clear].isna().all()


@for_job("town_price_forecast")
@parametrize_cases("large")
def test_forecast_outperforms_previous_year_baseline(result, data_dir):
    months = query(
        data_dir,
        """FROM result JOIN (SELECT town, median(unit_price) AS last_year FROM unit_priced_sales
                             WHERE year = 2024 GROUP BY ALL) USING (town)
           WHERE sales >= 30""",
        result=result,
    )
    model_error = (
        (months.forecast_unit_price / months.actual_unit_price - 1).abs().mean()
    )
    assert (
        model_error
        < 0.8 * (months.last_year / months.actual_unit_price - 1).abs().mean()
    )


@for_job("town_price_forecast")
@parametrize_cases("odd", "huge")
def test_forecast_output_includes_actual_medians(result, data_dir):
    actuals_sql = """
        SELECT town, date, count(unit_price) AS sales, median(unit_price) AS actual_unit_price
        FROM (SELECT DISTINCT town, make_date(2025, unnest(range(1, 7)), 1) AS date
              FROM unit_priced_sales JOIN towns USING (town) WHERE year = 2024)
        LEFT JOIN unit_priced_sales USING (town, date) GROUP BY ALL"""
    expected = connect(data_dir).sql(prepend_common_ctes(actuals_sql)).to_arrow_table()
    assert_same_rows(result.drop("forecast_unit_price"), expected)
    assert is_valid_price(result["forecast_unit_price"].to_numpy()).all()


@for_job("block_market_segments")
@parametrize_cases("small", "medium", "odd")
def test_segments_are_compact_clusters_of_block_medians(result, data_dir):
    medians_sql = """
        SELECT town, street_name, block, median(unit_price) AS unit_price, median(area) AS area,
               median(lease_start) AS lease_start
        FROM unit_priced_sales WHERE town || street_name || block || lease_start IS NOT NULL
        GROUP BY ALL"""
    expected = connect(data_dir).sql(prepend_common_ctes(medians_sql)).to_arrow_table()
    assert_same_rows(result.drop("segment"), expected)

    blocks = result.to_pandas()
    features = np.log(blocks[["unit_price", "area"]]).assign(
        lease_start=blocks.lease_start
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(blocks.segment).mean()
    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        blocks.index, centroids.index.get_indexer(blocks.segment)
    ]
    assert list(centroids.index) == list(range(8))
    assert assigned_sq_distances.sum() <= 0.45 * (features.values**2).sum()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95


@pytest.mark.parametrize("prices", [["400000"], ["400000", "900000"]])
def test_segment_ids_follow_price_order_with_fewer_blocks_than_segments(
    spark, tmp_path, prices
):
    input_dir = write_input_tables(
        tmp_path, [make_sale(block=price, resale_price=price) for price in prices]
    )
    segments = (
        block_market_segments(spark, input_dir).select("segment", "block").collect()
    )
    assert sorted(segments) == list(enumerate(prices))


def test_injected_anomalies_get_top_scores_and_correct_reason(
    spark, medium_data, tmp_path
):
    rows = read_rows(medium_data, "resale_snapshot")
    base_sale = query(
        medium_data,
        """FROM unit_priced_sales WHERE lease > 40 AND high < 20
           ORDER BY count(*) OVER (PARTITION BY town, street_name, block) DESC, row_md5sum""",
    ).iloc[0][list(rows[0])]
    # Synthetic anomalies; flat_model labels each row with its expected reason.
    anomalies = {
        "price": {"resale_price": base_sale.resale_price + "0"},
        "area": {"floor_area_sqm": str(float(base_sale.floor_area_sqm) * 10)},
        "storey": {"storey_range": "197 TO 200", "resale_price": None},
        "lease": {"remaining_lease": "5 years", "resale_price": None},
        "month": {"month": "2052-03", "resale_price": None},
    }
    injected_rows = [
        dict(base_sale) | overrides | {"flat_model": name}
        for name, overrides in anomalies.items()
    ]
    input_dir = write_input_tables(tmp_path, rows + injected_rows)
    scores = query(
        input_dir,
        "FROM result JOIN (SELECT DISTINCT row_md5sum, flat_model FROM today) USING (row_md5sum)",
        result=suspicious_sale_scores(spark, input_dir).toArrow(),
    )
    injected_scores = scores[scores.flat_model.isin(anomalies)]
    assert len(injected_scores) == len(anomalies)
    assert list(injected_scores.main_reason) == list(injected_scores.flat_model)
    assert injected_scores.score.min() > 6 > scores.score.quantile(0.98)


@for_job("suspicious_sale_scores")
@parametrize_cases("medium")
def test_unparseable_lease_does_not_inflate_price_deviation(result, data_dir):
    sales = query(
        data_dir,
        """SELECT abs(price_deviation) AS deviation FROM result
           WHERE row_md5sum IN (SELECT row_md5sum FROM sales WHERE lease IS NULL)""",
        result=result,
    )
    assert len(sales) > 50
    assert sales.deviation.quantile(0.9) < 2


@for_job("suspicious_sale_scores")
@parametrize_cases("odd", "huge")
def test_every_edge_case_sale_gets_finite_score(result, data_dir):
    scores = result["score"].to_numpy()
    assert len(scores) == len(read_rows(data_dir, "resale_snapshot"))
    assert np.isfinite(scores).all()
