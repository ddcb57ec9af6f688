"""The fact table: one row per sale in the date range, with dimension keys, bands and unit price."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when

from flatledger import settings
from flatledger.functions.identity import unpack_id, pack_id
from flatledger.functions.measures import price_per_sqm, sale_bands
from flatledger.functions.parsing import read_month
from flatledger.ingest.staging import build_staging_rows
from flatledger.operators.codes import Codebook
from flatledger.operators.joins import join_lookup
from flatledger.schemas import FACT_SCHEMA
from flatledger.sources.inputs import (
    read_snapshot,
    read_storey_lookup,
    read_town_lookup,
)
from flatledger.sources.lock import single_run
from flatledger.sources.tables import LoadedTable, Store, sort_by_date
from flatledger.sources.workspace import measured
from flatledger.warehouse.clean import clean_transactions, filter_to_calendar
from flatledger.warehouse.dimensions import storey_dimension, town_dimension

FACT_TABLE = "fact_transactions"
# Load label for a fact table built from a single snapshot rather than from the main table.
SNAPSHOT_LOAD = "snapshot"


class DimensionKeys:
    """Town and storey key lookups, with their sizes measured once and reused across joins."""

    def __init__(self, towns: DataFrame, storeys: DataFrame) -> None:
        self._towns = measured(towns.select("town", "town_id"))
        self._storeys = measured(storeys.select("storey_range_min", "storey_id"))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "DimensionKeys":
        """Load the dimension keys from the lookup tables in ``data_dir``."""
        towns = town_dimension(read_town_lookup(spark, data_dir))
        return cls(towns, storey_dimension(read_storey_lookup(spark, data_dir)))

    @cached_property
    def fingerprint(self) -> str:
        """A digest that changes whenever :meth:`attach` would assign different keys."""
        hash_expr = "CAST(xxhash64(to_json(struct(*))) AS decimal(38,0)) AS hashed"
        hashes_df = self._towns.rows.selectExpr(hash_expr).union(
            self._storeys.rows.selectExpr(hash_expr)
        )
        return hashes_df.selectExpr("md5(string(coalesce(sum(hashed), 0)))").first()[0]

    def attach(self, sales_df: DataFrame) -> DataFrame:
        """Left join ``town_id`` and ``storey_id``: null if unmatched, else one row per match."""
        with_town_df = join_lookup(sales_df, self._towns, ["town"])
        return join_lookup(
            with_town_df, self._storeys, ["storey_range_min"], keys_from=sales_df
        )


def fact_table(store: Store) -> LoadedTable:
    """Return the store's fact table."""
    return LoadedTable(store.spark, store.path(FACT_TABLE), FACT_SCHEMA)


def fact_rows(
    clean_df: DataFrame,
    keys: DimensionKeys,
    run_day: date,
    strict: bool = False,
    months_from: DataFrame | None = None,
) -> DataFrame:
    """Build fact rows from cleaned transactions, sorted by date.

    A zero floor area yields a null price per square metre, or raises if ``strict``. ``months_from``
    is a DataFrame with the same ``month`` column that is cheaper to scan, used for partitioning.
    """
    sales_df = filter_to_calendar(clean_df, run_day)
    months_df = clean_df if months_from is None else months_from
    dates_df = filter_to_calendar(
        months_df.select(read_month(col("month")).alias("date")), run_day
    )
    area = col("floor_area_sqm")
    if strict:
        zero_area_error = raise_error(concat(lit("zero floor area in "), "unique_id"))
        sales_df = sales_df.withColumn(
            "floor_area_sqm", when(area == 0, zero_area_error).otherwise(area)
        )
    derived_columns = {
        "transaction_id": unpack_id("id"),
        "price_per_sqm": price_per_sqm(col("resale_price"), area),
        **sale_bands(),
    }
    passthrough_columns = [name for name in FACT_SCHEMA if name not in derived_columns]
    keyed_df = keys.attach(sales_df).select(
        pack_id("unique_id").alias("id"),
        *passthrough_columns,
        "remaining_lease_years",
        "remaining_lease_months"
    )
    codebook = Codebook()
    if months_from is None:
        codebook = Codebook.of(keyed_df.drop("id", "date"), clean_df.count())
    sorted_df = codebook.decoded(sort_by_date(codebook.encoded(keyed_df), dates_df))
    return sorted_df.withColumns(derived_columns).selectExpr(*FACT_SCHEMA)


def build_fact_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite the fact table with the sales in today's snapshot.

    Each sale in the calendar range gets town and storey keys, a lease band, a price tier and a
    price per square metre. With ``strict``, an unparseable month or a zero area fails the build.
    """
    snapshot_df = read_snapshot(spark, data_dir, checked=True)
    clean_df = clean_transactions(build_staging_rows(snapshot_df), strict)
    keys = DimensionKeys.read(spark, data_dir)
    fact_df = fact_rows(
        clean_df, keys, settings.run_day(spark), strict, months_from=snapshot_df
    )
    store = Store.at(spark, target)
    with single_run(spark, store.folder):
        fact_table(store).replace(fact_df, SNAPSHOT_LOAD)
    return fact_table(store).read()
