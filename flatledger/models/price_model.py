"""A hedonic model of the price per square metre.

Log unit price is regressed on floor area, storey, lease and a piecewise linear time trend. Each
flat type has a per-town premium, shrunk towards that type's global premium. The remaining residuals
are averaged per town, street and block, with sparse locations shrunk towards their parent level.
Each town also has its own drift from the common trend. The number of locations grows with the data,
so their statistics are kept as DataFrames and joined to the flats.

All sales are used for training. Outliers within a location and flat type, such as mistyped prices,
are downweighted.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from flatledger.functions.measures import (
    clamp,
    safe_exp,
    lease_in_years,
    log_unit_price,
)
from flatledger.operators.codes import join_dictionary_encoded
from flatledger.operators.joins import join_lookup
from flatledger.operators.projection import with_columns_no_inline
from flatledger.operators.quantiles import grid_quantiles
from flatledger.operators.regression import Term, fit_within_groups
from flatledger.sales import filter_not_null
from flatledger.schemas import ADDRESS_COLUMNS
from flatledger.sources.tables import Store
from flatledger.sources.workspace import Measured, checkpointed, measured

# Trend knots in years before the last sale, and the maximum years to extrapolate beyond it.
TREND_KNOTS = (2, 4, 6)
TREND_EXTRAPOLATION_LIMIT = 1
RIDGE_PENALTY = 0.1
# Prior weight, as a pseudo-count of sales, for shrinking a location towards its parent level.
PRIOR_SALES = 2
# Prior weight for shrinking a town's drift, in sales times squared years.
PRIOR_SPAN = 50
# A sale gets half weight if its unit price differs from the peer median by this factor. Peers are
# sales of the same flat type in the same street, or in the same town if the street has too few.
HALF_WEIGHT_FACTOR = 2.5
MIN_STREET_PEERS = 5

PRICE_MODEL = "price_model"
LOCATION_LEVELS = {
    "town": ADDRESS_COLUMNS[:1],
    "street": ADDRESS_COLUMNS[:2],
    "block": ADDRESS_COLUMNS,
}
FORMULA_SCHEMA = {
    "level": "double",
    "last_month": "int",
    "terms": "array<struct<name:string,mean:double,weight:double>>",
}
# A row with a null town holds the flat type's global premium.
PREMIUMS_SCHEMA = {"town": "string", "flat_type": "string", "premium": "double"}
# Per location: the weighted sale count, weighted sums of residuals and times, the count of non-null
# leases and the sum of their expiry times.
SUMS_SCHEMA = {
    "sales": "double",
    "error": "double",
    "time": "double",
    "leases": "bigint",
    "lease_end": "double",
}
# Blocks also store mean-centred sums of squares and cross products.
BLOCK_STATS_SCHEMA = {
    **dict.fromkeys(ADDRESS_COLUMNS, "string"),
    **SUMS_SCHEMA,
    **dict.fromkeys(["error_error", "error_time", "time_time"], "double"),
}


def add_flat_features(sales: DataFrame) -> DataFrame:
    """Add the ``storey`` (range midpoint) and ``lease`` (years remaining) feature columns."""
    min_storey, max_storey = (
        col(f"storey_range_{bound}").cast("double") for bound in ("min", "max")
    )
    storey = coalesce((min_storey + max_storey) / 2, min_storey, max_storey)
    return sales.withColumns({"storey": storey, "lease": lease_in_years()})


@dataclass(frozen=True)
class Formula:
    """The location-independent linear predictor of log unit price."""

    level: float
    last_month: int
    terms: Sequence[Term]

    def apply(self, flats: DataFrame, lease: str = "lease") -> DataFrame:
        """Add the linear predictor as ``explained``. Null features are imputed with their mean."""
        contributions = (
            zeroifnull(coefficient * (col(name) - mean))
            for name, mean, coefficient in self.terms
        )
        linear_predictor = sum(contributions, lit(self.level))
        return flats.withColumns(_build_features(self.last_month, lease)).withColumn(
            "explained", linear_predictor
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the formula as a single-row DataFrame matching ``FORMULA_SCHEMA``."""
        terms = array(*(struct(*map(lit, term)) for term in self.terms))
        return spark.range(1, numPartitions=1).select(
            lit(self.level).alias("level"),
            lit(self.last_month).alias("last_month"),
            terms.cast(FORMULA_SCHEMA["terms"]).alias("terms"),
        )


@dataclass(frozen=True)
class PriceModel:
    """Predicts flat prices, allowing null or unseen values in any feature.

    Input rows need the address columns, ``flat_type``, ``floor_area_sqm``, ``storey``, ``lease``
    in years and ``sale_month``. A model fitted on empty input predicts one dollar per square metre.
    """

    formula: Formula
    premiums: Measured
    blocks: DataFrame

    @classmethod
    def fit(cls, flats: DataFrame) -> "PriceModel":
        """Fit the model. All flats must have a positive ``resale_price`` and floor area."""
        numeric_columns = ("storey", "lease", "sale_month")
        label = log_unit_price().alias("label")
        flats = checkpointed(
            flats.select(
                *ADDRESS_COLUMNS, "flat_type", "floor_area_sqm", *numeric_columns, label
            )
        )
        intercept, last_month, *feature_medians = flats.agg(
            _median(col("label"), step=0.01),
            zeroifnull(F.max("sale_month")),
            *(_median(col(name), step=1) for name in numeric_columns),
        ).first()

        weighted_flats = checkpointed(_add_robust_weight(flats))
        features = _build_features(last_month)
        imputed_flats = weighted_flats.fillna(
            dict(zip(numeric_columns, feature_medians))
        ).withColumns(features)
        group_keys = ["town", "flat_type"]
        terms = fit_within_groups(
            imputed_flats, group_keys, list(features), "label", RIDGE_PENALTY, "weight"
        )
        formula = Formula(intercept, last_month, terms)

        residuals = formula.apply(weighted_flats).withColumn(
            "error", expr("label - explained")
        )
        residuals = checkpointed(
            filter_not_null(residuals, "town").drop(
                "floor_area_sqm", "explained", "label"
            )
        )
        premiums = measured(_estimate_flat_type_premiums(residuals))
        residuals = _join_premiums(residuals, premiums, residuals)
        residuals = residuals.withColumn("error", expr("error - premium"))
        return cls(
            formula, premiums, checkpointed(_aggregate_block_residuals(residuals))
        )

    def locate(self, addresses: DataFrame) -> DataFrame:
        """Join the model's town, street and block statistics to each row."""
        enriched = addresses
        for level, join_keys in LOCATION_LEVELS.items():
            enriched = join_lookup(
                enriched, self._places[level], join_keys, keys_from=addresses
            )
        return enriched

    def predict(self, flats: DataFrame, are_located: bool = False) -> DataFrame:
        """Add ``predicted_price``, which is finite and positive whenever the floor area is.

        A null lease is imputed from the mean expiry at the most granular location with lease data.
        Set ``are_located`` if the input already has the columns added by :meth:`locate`.
        """
        enriched = flats if are_located else self.locate(flats)
        enriched = _join_premiums(enriched, self.premiums, flats)
        location_effect = lit(0.0)
        drift = zeroifnull("drift")
        for level in LOCATION_LEVELS:
            residual_sum = zeroifnull(
                col(f"{level}_error") - drift * col(f"{level}_time")
            )
            location_effect = (residual_sum + PRIOR_SALES * location_effect) / (
                zeroifnull(f"{level}_sales") + PRIOR_SALES
            )
        mean_lease_ends = (
            try_divide(f"{prefix}_lease_end", f"{prefix}_leases")
            for prefix in reversed(LOCATION_LEVELS)
        )
        imputed_lease = coalesce(*mean_lease_ends) - col("sale_month") / 12
        enriched = with_columns_no_inline(
            enriched, likely_lease=coalesce("lease", imputed_lease)
        )
        local_adjustment = col("premium") + location_effect + drift * zeroifnull("time")
        log_price = log("floor_area_sqm") + col("explained") + local_adjustment
        base_predictions = self.formula.apply(enriched, lease="likely_lease")
        predictions = with_columns_no_inline(
            base_predictions, predicted_price=safe_exp(log_price)
        )
        return predictions.select(*flats.columns, "predicted_price")

    def noise(self) -> float:
        """Return the pooled within-block standard deviation of the log price residuals."""
        variance = expr("try_divide(sum(error_error), sum(greatest(sales - 1, 0)))")
        return math.sqrt(max(self.blocks.agg(zeroifnull(variance)).first()[0], 0))

    def save(self, store: Store) -> None:
        """Overwrite the model in ``store``. Its parts share one table, so they update together."""
        parts = {
            "formula": self.formula.as_table(store.spark),
            "premiums": self.premiums.rows,
            "blocks": self.blocks,
        }
        tagged_parts = (df.withColumn("part", lit(name)) for name, df in parts.items())
        model_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_parts
        )
        store.replace(PRICE_MODEL, model_df, partition_by=["part"])

    @classmethod
    def load(cls, store: Store) -> "PriceModel":
        """Load the saved model from ``store``."""

        def read_part(name: str, schema: dict[str, str]) -> DataFrame:
            model_df = store.read(PRICE_MODEL, {**schema, "part": "string"})
            return model_df.filter(col("part") == name).drop("part")

        intercept, last_month, terms = read_part("formula", FORMULA_SCHEMA).first()
        formula = Formula(intercept, last_month, [Term(*term) for term in terms])
        return cls(
            formula,
            measured(read_part("premiums", PREMIUMS_SCHEMA)),
            read_part("blocks", BLOCK_STATS_SCHEMA),
        )

    @cached_property
    def _places(self) -> dict[str, Measured]:
        """Block statistics rolled up to each location level, including ``drift`` for towns."""
        stats_by_level = {}
        for level, group_keys in LOCATION_LEVELS.items():
            aggregates = [F.sum(name).alias(f"{level}_{name}") for name in SUMS_SCHEMA]
            if level == "town":
                aggregates.append(
                    expr(f"sum(error_time) / (sum(time_time) + {PRIOR_SPAN}) AS drift")
                )
            stats_by_level[level] = measured(
                self.blocks.groupBy(*group_keys).agg(*aggregates)
            )
        return stats_by_level


def _build_features(last_month: int, lease: str = "lease") -> dict[str, Column]:
    """Build the regression feature expressions, each clamped to a plausible range."""
    lease_years = clamp(col(lease).cast("double"), 1, 99)
    time = clamp((col("sale_month") - last_month) / 12, -100, TREND_EXTRAPOLATION_LIMIT)
    return {
        "log_area": log(clamp(col("floor_area_sqm"), 10, 1000)),
        "height": clamp(col("storey").cast("double"), 1, 100),
        "lease_years": lease_years,
        "log_lease": log(lease_years),
        "time": time,
        **{f"time_from_{years}": greatest(time, lit(-years)) for years in TREND_KNOTS},
    }


def _median(value: Column, step: float) -> Column:
    return zeroifnull(grid_quantiles(value, [0.5], step)[0])


def _add_robust_weight(flats: DataFrame) -> DataFrame:
    """Add a ``weight`` that is near 1 for typical sales and lower, but never 0, for outliers."""
    street_keys = [*LOCATION_LEVELS["street"], "flat_type"]
    town_keys = [*LOCATION_LEVELS["town"], "flat_type"]
    median = _median(col("label"), step=0.01)
    street_median = when(count("*") >= MIN_STREET_PEERS, median).alias("street_median")
    enriched = flats
    for keys, median_agg in (
        (street_keys, street_median),
        (town_keys, median.alias("town_median")),
    ):
        peer_medians = measured(flats.groupBy(*keys).agg(median_agg))
        enriched = join_dictionary_encoded(
            enriched, peer_medians, keys, nulls_match=True, values_from=flats
        )
    scaled_deviation = expr("label - coalesce(street_median, town_median)") / math.log(
        HALF_WEIGHT_FACTOR
    )
    return with_columns_no_inline(
        enriched, weight=1 / (1 + scaled_deviation**6)
    ).select(*flats.columns, "weight")


def _estimate_flat_type_premiums(residuals: DataFrame) -> DataFrame:
    aggregates = [F.sum("weight").alias("sales"), expr("sum(weight * error) AS error")]
    town_type_totals = checkpointed(
        residuals.groupBy("town", "flat_type").agg(*aggregates)
    )
    town_means = town_type_totals.groupBy("town").agg(
        expr("sum(error) / sum(sales) AS town_level")
    )
    town_type_totals = join_lookup(
        filter_not_null(town_type_totals, "flat_type"), town_means, ["town"]
    ).withColumn("excess", expr("error - sales * town_level"))
    global_premium_agg = expr(f"sum(excess) / (sum(sales) + {PRIOR_SALES}) AS premium")
    global_premiums = measured(
        town_type_totals.groupBy("flat_type").agg(global_premium_agg)
    )
    shrunk_premium_sql = (
        f"(excess + {PRIOR_SALES} * premium) / (sales + {PRIOR_SALES}) AS premium"
    )
    town_premiums = join_lookup(
        town_type_totals, global_premiums, ["flat_type"]
    ).selectExpr("town", "flat_type", shrunk_premium_sql)
    return town_premiums.unionByName(global_premiums.rows, allowMissingColumns=True)


def _join_premiums(
    flats: DataFrame, premiums: Measured, keys_from: DataFrame
) -> DataFrame:
    global_premiums = premiums.rows.filter("town IS NULL").selectExpr(
        "flat_type", "premium AS overall"
    )
    joined = join_lookup(flats, premiums, ["town", "flat_type"], keys_from=keys_from)
    joined = join_lookup(
        joined, premiums.part(global_premiums), ["flat_type"], keys_from=keys_from
    )
    return joined.withColumn("premium", expr("coalesce(premium, overall, 0)")).drop(
        "overall"
    )


def _aggregate_block_residuals(residuals: DataFrame) -> DataFrame:
    def weighted_sum(expression: str) -> Column:
        return expr(f"sum(weight * {expression})")

    cross_products = (
        (
            weighted_sum(f"{x} * {y}")
            - weighted_sum(x) * weighted_sum(y) / weighted_sum("1")
        ).alias(f"{x}_{y}")
        for x, y in (("error", "error"), ("error", "time"), ("time", "time"))
    )
    return residuals.groupBy(*ADDRESS_COLUMNS).agg(
        weighted_sum("1").alias("sales"),
        weighted_sum("error").alias("error"),
        weighted_sum("time").alias("time"),
        count(col("sale_month") + col("lease_years")).alias("leases"),
        F.sum(col("sale_month") / 12 + col("lease_years")).alias("lease_end"),
        *cross_products,
    )
