"""Quarantine rows that would fail a strict build, or be dropped or misclassified downstream."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count_if,
    isnull,
    when,
    zeroifnull,
)

from flatledger import settings
from flatledger.functions.parsing import parse_text_columns, parse_numeric_columns
from flatledger.operators.joins import join_lookup
from flatledger.operators.projection import with_columns_no_inline
from flatledger.schemas import RAW_COLUMNS
from flatledger.sources.inputs import (
    read_snapshot,
    read_storey_lookup,
    read_town_lookup,
)
from flatledger.sources.tables import Store
from flatledger.warehouse.dimensions import storey_dimension

log = logging.getLogger(__name__)


def split_valid_invalid(
    snapshot: DataFrame, town_lookup: DataFrame, storey_lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into valid and invalid. Invalid rows list their failed rules in ``reasons``."""
    towns = town_lookup.selectExpr("town", "true AS town_is_listed").distinct()
    storeys = storey_dimension(storey_lookup)
    storeys = storeys.selectExpr(
        "storey_range_min", "true AS storey_is_listed"
    ).distinct()
    enriched = join_lookup(snapshot, towns, ["town"]).withColumns(parse_text_columns())
    enriched = join_lookup(enriched, storeys, ["storey_range_min"])

    failure_reasons = [
        when(condition, reason)
        for reason, condition in _build_validation_rules(snapshot.sparkSession).items()
    ]
    validated = with_columns_no_inline(
        enriched, failed=concat_ws(",", *failure_reasons)
    )
    return (
        validated.filter("failed = ''").selectExpr(*RAW_COLUMNS),
        validated.filter("failed != ''").selectExpr(
            *RAW_COLUMNS, "split(failed, ',') AS reasons"
        ),
    )


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the current snapshot into ``sound_rows`` and ``quarantined_rows``; return the latter.

    A row is quarantined if its month is unparseable or outside the calendar, if it has no match in
    a lookup, or if its area, lease or price is invalid. The row count per reason is logged.
    """
    valid_df, invalid_df = split_valid_invalid(
        read_snapshot(spark, data_dir),
        read_town_lookup(spark, data_dir),
        read_storey_lookup(spark, data_dir),
    )
    observation = Observation()
    counts = [
        count_if(array_contains("reasons", name)).alias(name)
        for name in _build_validation_rules(spark)
    ]

    store = Store.at(spark, target)
    store.replace("sound_rows", valid_df)
    quarantined = store.replace(
        "quarantined_rows", invalid_df.observe(observation, *counts)
    )
    log.info("quarantined rows per reason: %s", observation.get)
    return quarantined


def _build_validation_rules(spark: SparkSession) -> dict[str, Column]:
    numeric_cols = parse_numeric_columns()
    in_calendar = col("date").between(settings.CALENDAR_START, settings.run_day(spark))
    return {
        "bad_month": isnull("date"),
        "outside_calendar": ~in_calendar,
        "unknown_town": isnull("town_is_listed"),
        "unknown_storey": isnull("storey_is_listed"),
        "bad_area": zeroifnull(numeric_cols["floor_area_sqm"]) <= 0,
        "bad_lease_start": isnull(numeric_cols["lease_commence_date"]),
        "bad_lease": isnull("remaining_lease_years"),
        "bad_price": zeroifnull(numeric_cols["resale_price"]) <= 0,
    }
