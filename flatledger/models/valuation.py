"""Evaluate the price model on the current year's sales and estimate prices for enquiries."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    grouping_id,
    lit,
    percentile_approx,
    when,
)

from flatledger import settings
from flatledger.enquiries.recent import read_dated_enquiries
from flatledger.functions.measures import safe_exp, is_valid_area
from flatledger.models.price_model import PriceModel, add_flat_features
from flatledger.operators.joins import join_lookup
from flatledger.operators.quantiles import grid_quantiles
from flatledger.sales import (
    parse_calendar_sales,
    read_unit_priced_sales,
    filter_unit_priced,
)
from flatledger.schemas import ADDRESS_COLUMNS
from flatledger.sources.inputs import read_snapshot
from flatledger.sources.tables import Store
from flatledger.sources.workspace import measured

log = logging.getLogger(__name__)

SALE_COLUMNS = (
    "date",
    *ADDRESS_COLUMNS,
    "flat_type",
    "storey_range",
    "floor_area_sqm",
    "resale_price",
)
INTERVAL_QUANTILES = [0.1, 0.9]
CALIBRATION_MONTHS = 3


def resale_price_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train on sales before the run date's year, save the model, and score that year's sales.

    ``price_model_report`` compares the model's median error with a baseline that predicts the
    median price for each flat type.
    """
    store = Store.at(spark, target)
    train_df, test_df = _read_train_test_split(spark, data_dir)
    PriceModel.fit(train_df).save(store)
    scored_df = (
        PriceModel.load(store).predict(test_df).select(*SALE_COLUMNS, "predicted_price")
    )
    scored_df = store.replace("predicted_prices", scored_df)

    def median_relative_error(prediction: Column) -> Column:
        return _median(F.abs(prediction / col("resale_price") - 1))

    report_df = _add_baseline(scored_df, train_df, [0.5]).agg(
        count("*").alias("sales"),
        median_relative_error(col("predicted_price")).alias("model_error"),
        median_relative_error(col("baseline")[0]).alias("baseline_error"),
    )
    _publish_report(store, "price_model_report", report_df)
    return scored_df


def resale_price_range_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute an 80% prediction interval for the price of each sale in the current year.

    The last months of training data are held out, and their residuals calibrate the width.
    ``price_range_report`` compares coverage and width with a baseline of flat type percentiles.
    """
    store = Store.at(spark, target)
    train_df, test_df = _read_train_test_split(spark, data_dir)
    last_month = train_df.agg(F.max("sale_month")).first()[0] or 0
    is_holdout = col("sale_month") > last_month - CALIBRATION_MONTHS
    model = PriceModel.fit(train_df.filter(~is_holdout))

    log_residual = F.log("resale_price") - F.log("predicted_price")
    residuals_df = model.predict(train_df.filter(is_holdout)).select(
        *SALE_COLUMNS, log_residual.alias("error")
    )
    # Deduplicate first: many identical sales would collapse the interval to a single residual.
    bounds_df = residuals_df.distinct().agg(
        grid_quantiles(col("error"), INTERVAL_QUANTILES, step=0.002)
    )
    lower_offset, upper_offset = bounds_df.first()[0] or (0.0, 0.0)
    intervals_df = model.predict(test_df).select(
        *SALE_COLUMNS,
        safe_exp(F.log("predicted_price") + lower_offset).alias("low_price"),
        safe_exp(F.log("predicted_price") + upper_offset).alias("high_price"),
    )
    intervals_df = store.replace("predicted_ranges", intervals_df)

    def interval_metrics(prefix: str, low: Column, high: Column) -> list[Column]:
        is_covered = col("resale_price").between(low, high).cast("int")
        width = _median(F.log(high) - F.log(low))
        return [
            avg(is_covered).alias(f"{prefix}_coverage"),
            width.alias(f"{prefix}_log_width"),
        ]

    report_df = _add_baseline(intervals_df, train_df, INTERVAL_QUANTILES).agg(
        count("*").alias("sales"),
        *interval_metrics("model", col("low_price"), col("high_price")),
        *interval_metrics("baseline", col("baseline")[0], col("baseline")[1]),
    )
    _publish_report(store, "price_range_report", report_df)
    return intervals_df


def enquiry_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price of each enquiry's flat as of the enquiry date, ignoring the budget.

    The estimate is null if the enquiry lacks a date, town, flat type or valid floor area.
    """
    model = PriceModel.fit(add_flat_features(read_unit_priced_sales(spark, data_dir)))
    enquiries_df = (
        read_dated_enquiries(spark, data_dir)
        .withColumnsRenamed(
            {"asked_month": "sale_month", "remaining_lease_years": "lease"}
        )
        .withColumn("block", lit(None).cast("string"))
    )
    has_required_fields = is_valid_area(col("floor_area_sqm")) & expr(
        "asked_on IS NOT NULL AND town IS NOT NULL AND flat_type IS NOT NULL"
    )
    estimate = when(has_required_fields, col("predicted_price"))
    return model.predict(enquiries_df).select(
        "enquiry_id", estimate.alias("estimated_price")
    )


def _read_train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return sales with features from before the run date's year (train) and within it (test)."""
    snapshot = read_snapshot(spark, data_dir)
    year = settings.run_day(spark).year
    train_df = parse_calendar_sales(snapshot, last_day=date(year - 1, 12, 31))
    test_df = parse_calendar_sales(snapshot, first_day=date(year, 1, 1))
    return add_flat_features(filter_unit_priced(train_df)), add_flat_features(
        filter_unit_priced(test_df)
    )


def _add_baseline(
    scored_df: DataFrame, train_df: DataFrame, quantiles: list[float]
) -> DataFrame:
    """Add ``baseline``: training price percentiles by flat type, falling back to overall ones."""
    percentiles = percentile_approx("price", quantiles, accuracy=1000).alias("baseline")
    baselines = measured(
        train_df.select("flat_type", col("resale_price").cast("double").alias("price"))
        .rollup("flat_type")
        .agg(percentiles, grouping_id().alias("is_overall"))
    )
    overall_baseline = (
        baselines.rows.filter("is_overall = 1").select("baseline").scalar()
    )
    return join_lookup(scored_df, baselines, ["flat_type"]).withColumn(
        "baseline", coalesce("baseline", overall_baseline)
    )


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5)


def _publish_report(store: Store, name: str, report_df: DataFrame) -> None:
    log.info("%s: %s", name, store.replace(name, report_df).first().asDict())
