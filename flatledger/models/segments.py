"""Cluster blocks into market segments so buyers can find similar blocks in other towns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log,
    stddev_pop,
    when,
)

from flatledger.functions.measures import clamp
from flatledger.operators.quantiles import exact_quantiles
from flatledger.sales import filter_not_null, read_unit_priced_sales
from flatledger.schemas import ADDRESS_COLUMNS
from flatledger.sources.workspace import measured

FEATURE_COLUMNS = {
    "unit_price": "unit_price",
    "area": "floor_area_sqm",
    "lease_start": "lease_commence_date",
}


def compute_block_features(sales: DataFrame) -> DataFrame:
    """Return the exact medians of ``unit_price``, ``area`` and ``lease_start`` per block."""
    features = [
        col(source).cast("double").alias(name)
        for name, source in FEATURE_COLUMNS.items()
    ]
    valid_sales = filter_not_null(sales, *ADDRESS_COLUMNS, "lease_commence_date")
    unpivoted = valid_sales.unpivot(ADDRESS_COLUMNS, features, "trait", "value")
    medians = exact_quantiles(
        unpivoted, [*ADDRESS_COLUMNS, "trait"], "value", {"median": 0.5}
    )
    return medians.groupBy(*ADDRESS_COLUMNS).agg(
        *(
            F.max(when(col("trait") == name, col("median"))).alias(name)
            for name in FEATURE_COLUMNS
        )
    )


def block_market_segments(
    spark: SparkSession, data_dir: str, segments: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster blocks by unit price, floor area and age with k-means; segment 0 is the cheapest.

    Buyers can use a block's segment to find similar blocks in other towns.
    """
    blocks = measured(compute_block_features(read_unit_priced_sales(spark, data_dir)))
    if not blocks.count:
        return blocks.rows.withColumn("segment", lit(0))

    features = [
        log(clamp(col("unit_price"), 1e-300, 1e300)),
        log("area"),
        col("lease_start"),
    ]
    feature_stats = blocks.rows.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    training_df = blocks.rows.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    # Unlike the default solver, the row solver handles fewer distinct points than clusters.
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=0.02, solver="row").fit(
        training_df
    )
    centroid_prices = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_price = sorted(
        range(len(centroid_prices)), key=centroid_prices.__getitem__
    )
    segment = array_position(lit(clusters_by_price), col("prediction")).cast("int") - 1
    return model.transform(training_df).select(
        *blocks.rows.columns, segment.alias("segment")
    )
