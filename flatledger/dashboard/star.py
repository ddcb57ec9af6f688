"""BI-style dashboard queries against the stored star schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flatledger.dashboard.averages import compute_averages_from_totals
from flatledger.dashboard.selection import NO_FILTERS, Selection
from flatledger.functions.measures import price_total_aggs
from flatledger.warehouse.dimensions import DIMENSION_KEYS
from flatledger.warehouse.fact import FACT_TABLE


def query_average_prices(
    tables: Mapping[str, DataFrame],
    keys: Sequence[str],
    selection: Selection = NO_FILTERS,
) -> DataFrame:
    """Compute sale counts and average prices grouped by any fact or dimension columns.

    Facts are pre-aggregated and joined only to the required dimensions. Each fact row is counted
    once. A dimension attribute is null if the foreign key is null or does not resolve to a single
    value.
    """
    fact = selection.fact_rows(tables[FACT_TABLE])
    dimension_columns = {*keys, *(["region"] if selection.regions else [])} - set(
        fact.columns
    )
    join_keys = {
        name: key
        for name, key in DIMENSION_KEYS.items()
        if dimension_columns & set(tables[name].columns)
    }
    grain = [
        column for column in fact.columns if column in (*keys, *join_keys.values())
    ]
    totals = fact.groupBy(*grain).agg(*price_total_aggs())
    for name, key in join_keys.items():
        totals = totals.join(_deduplicate_dimension(tables[name], key), key, "left")
    return compute_averages_from_totals(selection.in_regions(totals).groupBy(*keys))


def _deduplicate_dimension(dimension: DataFrame, key: str) -> DataFrame:
    """Return one row per key, setting attributes with conflicting values to null.

    Manually maintained ids may contain duplicates.
    """
    attribute_aggs = (
        expr(
            f"IF(min({name}) = max({name}) AND count({name}) = count(*), min({name}), NULL)"
        )
        for name in dimension.drop(key).columns
    )
    return (
        dimension.groupBy(key)
        .agg(*attribute_aggs)
        .toDF(key, *dimension.drop(key).columns)
    )
