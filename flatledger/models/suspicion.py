"""Score sales for anomalies in price, area, storey and lease to select records for review."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from flatledger.functions.identity import row_hash
from flatledger.models.price_model import PriceModel, add_flat_features
from flatledger.operators.codes import join_dictionary_encoded
from flatledger.operators.joins import join_lookup
from flatledger.operators.projection import with_columns_no_inline
from flatledger.sales import parse_all_sales, filter_not_null, filter_unit_priced
from flatledger.schemas import ADDRESS_COLUMNS
from flatledger.sources.inputs import read_snapshot
from flatledger.sources.workspace import checkpointed, measured

MIN_PEERS = 5
# Deviations grow logarithmically above roughly this size, so no single value dominates the score.
DAMPING_THRESHOLD = 50
INVALID_MONTH_DEVIATION = 10.0
MISTYPED_AREA_DEVIATION = 6
STANDARD_NORMAL_IQR = 1.349

# Lower bounds on the standard deviation, since peers often have identical values. Price and area
# are on a log scale, storey is in storeys and lease is in years.
MIN_SPREAD = {"price": 0.02, "area": 0.05, "storey": 4.0, "lease": 1.0}

OUTPUT_COLUMNS = (
    "row_md5sum",
    "date",
    *ADDRESS_COLUMNS,
    "flat_type",
    "storey_range",
    "remaining_lease",
)
SCORED_COLUMNS = ("floor_area_sqm", "resale_price", "storey", "lease", "sale_month")


def score_sales(sales: DataFrame) -> DataFrame:
    """Compute five deviations per sale and combine them into an anomaly ``score``.

    Area is compared within the flat type, storey and lease expiry year within the block, and price
    against the model's ``expected_price`` for that flat, location and month. Deviations are
    measured in standard deviations, and ``main_reason`` names the largest. A value that is null or
    has too few peers contributes nothing; a non-positive price or area gets an extreme deviation.
    A missing, unparseable or future month gets a fixed deviation.
    """
    sale_features = add_flat_features(sales)
    model = PriceModel.fit(filter_unit_priced(sale_features))
    flat_type_metrics = {"area": _clamped_log("floor_area_sqm")}
    block_metrics = {
        "storey": col("storey"),
        "lease": col("sale_month") / 12 + col("lease"),
    }

    # Combine all per-address statistics first, so the sales are shuffled at most once.
    addresses = checkpointed(sale_features.select(*ADDRESS_COLUMNS).distinct())
    block_quartiles = _quartiles(sale_features, ADDRESS_COLUMNS, block_metrics)
    block_stats = measured(
        join_lookup(
            model.locate(addresses),
            block_quartiles,
            ADDRESS_COLUMNS,
            keys_from=addresses,
        )
    )
    flats = join_dictionary_encoded(
        sale_features.select(*OUTPUT_COLUMNS, *SCORED_COLUMNS),
        block_stats,
        ADDRESS_COLUMNS,
        nulls_match=True,
    )
    flat_type_quartiles = _quartiles(sale_features, ["flat_type"], flat_type_metrics)
    flats = _add_deviations(
        join_lookup(flats, flat_type_quartiles, ["flat_type"], keys_from=sale_features),
        flat_type_metrics,
    )

    # A mistyped area would make a valid price look anomalous, so use the flat type's median area.
    stated_area = col("floor_area_sqm")
    is_area_plausible = F.abs(zeroifnull("area_deviation")) < MISTYPED_AREA_DEVIATION
    imputed_area = coalesce(when(is_area_plausible, stated_area), exp("usual_area"))
    flats = flats.withColumns(
        {"stated_area": stated_area, "floor_area_sqm": imputed_area}
    )
    log_residual = _clamped_log("resale_price") - log("predicted_price")
    price_deviation = _deviation("price", log_residual, lit(model.noise()))
    predictions = with_columns_no_inline(
        model.predict(flats, are_located=True), price_deviation=price_deviation
    )
    scored = _add_deviations(predictions, block_metrics)
    month_deviation = when(
        col("sale_month").isNull(), INVALID_MONTH_DEVIATION
    ).otherwise(0.0)
    scored = scored.withColumn("month_deviation", month_deviation)

    abs_deviations = {
        name: F.abs(zeroifnull(f"{name}_deviation")) for name in (*MIN_SPREAD, "month")
    }
    reasons = (
        struct(deviation, lit(name).alias("name"))
        for name, deviation in abs_deviations.items()
    )
    score = sqrt(sum(deviation * deviation for deviation in abs_deviations.values()))
    return scored.withColumn("score", score).select(
        *OUTPUT_COLUMNS,
        col("stated_area").alias("floor_area_sqm"),
        "resale_price",
        col("predicted_price").alias("expected_price"),
        *(f"{name}_deviation" for name in abs_deviations),
        "score",
        when(col("score") > 0, greatest(*reasons)["name"]).alias("main_reason"),
    )


def suspicious_sale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every snapshot row; scores above about 6 warrant review.

    ``row_md5sum`` is the join key to the sale and its duplicates in the main table.
    """
    hashed_snapshot = read_snapshot(spark, data_dir).withColumn(
        "row_md5sum", row_hash()
    )
    return score_sales(parse_all_sales(hashed_snapshot))


def _clamped_log(column: str) -> Column:
    """Return the natural log, mapping non-positive values to -700 instead of null."""
    return when(col(column) <= 0, -700.0).otherwise(log(column))


def _deviation(name: str, residual: Column, stddev: Column) -> Column:
    stddev = greatest(stddev, lit(MIN_SPREAD[name]))
    return DAMPING_THRESHOLD * asinh(residual / stddev / DAMPING_THRESHOLD)


def _quartiles(
    df: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Estimate ``<name>_quartiles`` per metric and group; null if too few values are non-null."""
    quartile_aggs = []
    for name in metrics:
        estimate = percentile_approx(name, [0.25, 0.5, 0.75], accuracy=200)
        quartile_aggs.append(
            when(count(name) >= MIN_PEERS, estimate).alias(f"{name}_quartiles")
        )
    return (
        filter_not_null(df, *keys)
        .withColumns(dict(metrics))
        .groupBy(*keys)
        .agg(*quartile_aggs)
    )


def _add_deviations(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Replace the quartile columns with ``usual_<name>`` (peer median) and ``<name>_deviation``."""
    new_columns = {}
    for name, value in metrics.items():
        q1, median, q3 = (col(f"{name}_quartiles")[index] for index in range(3))
        robust_stddev = (q3 - q1) / STANDARD_NORMAL_IQR
        new_columns[f"usual_{name}"] = median
        new_columns[f"{name}_deviation"] = _deviation(
            name, value - median, robust_stddev
        )
    return with_columns_no_inline(df, **new_columns).drop(
        *(f"{name}_quartiles" for name in metrics)
    )
