"""Enrich streaming rows by joining them to static lookup tables, and append the results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from flatledger.enquiries.recent import explode_lookback_months, with_asked_month
from flatledger.functions.measures import is_valid_area, sale_bands
from flatledger.operators.joins import join_lookup
from flatledger.sales import parse_calendar_sales, read_unit_priced_sales
from flatledger.schemas import FACT_SCHEMA
from flatledger.sources.inputs import read_enquiries, read_snapshot
from flatledger.sources.tables import LoadedTable, Store
from flatledger.sources.workspace import Measured, measured
from flatledger.streaming.batches import for_each_batch, replay
from flatledger.warehouse.fact import DimensionKeys

LIVE_FACT_COLUMNS = (
    "date",
    "town_id",
    "storey_id",
    "flat_type",
    "floor_area_sqm",
    "resale_price",
    "lease_value_category",
    "price_tier",
)
QUOTES_SCHEMA = {
    "enquiry_id": "bigint",
    "sales": "bigint",
    "avg_unit_price": "double",
    "quote": "double",
}
RATE_KEYS = ("town", "flat_type", "asked_month")


def live_facts(store: Store) -> LoadedTable:
    """Return the fact table of streamed sales. Rows have no ID, as that requires a full snapshot."""
    schema = {name: FACT_SCHEMA[name] for name in LIVE_FACT_COLUMNS}
    return LoadedTable(store.spark, store.path("live_facts"), schema)


def quotes(store: Store) -> LoadedTable:
    """Return the table that stores the price quote for each enquiry."""
    return LoadedTable(store.spark, store.path("quotes"), QUOTES_SCHEMA)


def append_facts(
    rows: DataFrame, store: Store, keys: DimensionKeys
) -> DataStreamWriter:
    """Build a writer that parses and enriches raw rows and appends them to :func:`live_facts`."""

    def append_batch(batch_df: DataFrame, label: str) -> None:
        live_facts(store).append(keys.attach(batch_df), label)

    sales = parse_calendar_sales(rows).withColumns(sale_bands())
    fact_columns = [name for name in LIVE_FACT_COLUMNS if name in sales.columns]
    return for_each_batch(
        sales.select("town", "storey_range_min", *fact_columns),
        store,
        "facts",
        append_batch,
    )


def compute_recent_unit_prices(sales: DataFrame) -> Measured:
    """Compute rolling ``sales`` and ``avg_unit_price`` per town, flat type and month with recent sales."""
    return measured(
        sales.groupBy("town", "flat_type", "sale_month")
        .agg(count("*").alias("sales"), F.sum("unit_price").alias("unit_price_sum"))
        .withColumn("asked_month", explode_lookback_months())
        .groupBy(*RATE_KEYS)
        .agg(
            F.sum("sales").alias("sales"),
            (F.sum("unit_price_sum") / F.sum("sales")).alias("avg_unit_price"),
        )
    )


def append_quotes(
    enquiries: DataFrame, store: Store, rates: Measured
) -> DataStreamWriter:
    """Build a writer that appends :func:`quotes` using rates from :func:`compute_recent_unit_prices`."""
    area = col("floor_area_sqm")
    quote_columns = {
        "sales": zeroifnull("sales"),
        "quote": when(is_valid_area(area), col("avg_unit_price") * area),
    }

    def append_batch(batch_df: DataFrame, label: str) -> None:
        quotes(store).append(
            join_lookup(batch_df, rates, RATE_KEYS).withColumns(quote_columns), label
        )

    keyed_enquiries = with_asked_month(enquiries).select("enquiry_id", *RATE_KEYS, area)
    return for_each_batch(keyed_enquiries, store, "quotes", append_batch)


def stream_fact_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the current snapshot into fact rows with dimension keys, lease band and price tier."""
    store = Store.at(spark, target)
    build_writer = partial(append_facts, keys=DimensionKeys.read(spark, data_dir))
    replay(read_snapshot(spark, data_dir), store, "facts", build_writer)
    return live_facts(store).read()


def stream_enquiry_quotes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream enquiries and quote each at the recent price per square metre for its town and flat type."""
    store = Store.at(spark, target)
    build_writer = partial(
        append_quotes,
        rates=compute_recent_unit_prices(read_unit_priced_sales(spark, data_dir)),
    )
    replay(read_enquiries(spark, data_dir), store, "quotes", build_writer)
    return quotes(store).read()
