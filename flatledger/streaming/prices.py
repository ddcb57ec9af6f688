"""Streaming price aggregates that handle out-of-order sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, try_divide
from pyspark.sql.streaming import DataStreamWriter

from flatledger.functions.measures import mean_price, price_total_aggs, sum_columns
from flatledger.sales import parse_calendar_sales, filter_not_null, filter_priced
from flatledger.schemas import ADDRESS_COLUMNS, PRICE_TYPE
from flatledger.sources.inputs import read_snapshot
from flatledger.sources.tables import LoadedTable, Store, MutableTable
from flatledger.streaming.batches import for_each_batch, replay

MONTH_KEYS = ("date", "town", "flat_type")
MONTHLY_PRICES_SCHEMA = {
    "date": "date",
    "town": "string",
    "flat_type": "string",
    "sales": "bigint",
    "priced_sales": "bigint",
    "avg_price": "double",
}

BLOCK_KEYS = (*ADDRESS_COLUMNS, "flat_type")
BLOCK_PRICES_SCHEMA = {
    **dict.fromkeys(BLOCK_KEYS, "string"),
    "latest_date": "date",
    "latest_sales": "bigint",
    "latest_sum": "double",
    "record_price": PRICE_TYPE,
    "record_date": "date",
}
LOADS_BEFORE_COMPACTING = 50


def monthly_prices(store: Store) -> MutableTable:
    """Return the table of average prices by month, town and flat type."""
    return MutableTable(
        store.spark, store.path("monthly_prices"), MONTHLY_PRICES_SCHEMA
    )


def block_price_partials_table(store: Store) -> LoadedTable:
    """Return the table of each load's latest-month sales and max price by block and flat type."""
    return LoadedTable(store.spark, store.path("block_prices"), BLOCK_PRICES_SCHEMA)


def block_prices(store: Store) -> DataFrame:
    """Aggregate :func:`block_price_partials_table` into one current row per block and flat type."""
    unpivot_expr = f"""stack(2,
        latest_date, latest_sales, latest_sum, CAST(0 AS {PRICE_TYPE}),
        record_date, 0L, 0D, record_price) AS (date, sales, price_sum, resale_price)"""
    partials_df = block_price_partials_table(store).read()
    return _aggregate_latest_and_max_price(
        partials_df.selectExpr(*BLOCK_KEYS, unpivot_expr)
    )


def track_monthly_prices(rows: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert updated averages into :func:`monthly_prices`. The state is four numbers per group."""
    updates_df = (
        parse_calendar_sales(rows)
        .groupBy(*MONTH_KEYS)
        .agg(*price_total_aggs())
        .withColumn("avg_price", mean_price())
        .select(*MONTHLY_PRICES_SCHEMA)
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        monthly_prices(store).upsert(batch_df, MONTH_KEYS, label)

    return for_each_batch(updates_df, store, "monthly_prices", upsert_batch).outputMode(
        "update"
    )


def track_block_prices(rows: DataFrame, store: Store) -> DataStreamWriter:
    """Incrementally maintain the partial aggregates behind :func:`block_prices`.

    Only the latest month and the month of the maximum price are needed. Each micro-batch appends
    those two for its own blocks without reading stored rows. The loads are compacted into one
    every ``LOADS_BEFORE_COMPACTING`` batches to keep reads cheap.
    """
    partials_table = block_price_partials_table(store)
    sales = filter_not_null(
        filter_priced(parse_calendar_sales(rows)), *BLOCK_KEYS
    ).selectExpr(
        *BLOCK_KEYS,
        "date",
        "1L AS sales",
        "double(resale_price) AS price_sum",
        "resale_price",
    )

    def append_and_compact(batch_df: DataFrame, label: str) -> None:
        partials_table.append(_aggregate_latest_and_max_price(batch_df), label)
        if len(partials_table.loads()) >= LOADS_BEFORE_COMPACTING:
            partials_table.replace(block_prices(store), label)

    return for_each_batch(sales, store, "block_prices", append_and_compact)


def stream_monthly_prices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream today's snapshot into average prices by month, town and flat type.

    Late-arriving sales always update the month in which they occurred.
    """
    store = Store.at(spark, target)
    replay(
        read_snapshot(spark, data_dir), store, "monthly_prices", track_monthly_prices
    )
    return monthly_prices(store).read()


def stream_block_latest_and_record_price(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream today's snapshot into the latest and maximum price per block and flat type.

    Recency is based on event time (the month of sale), not arrival order. ``record_date`` is the
    first month in which the maximum price was reached.
    """
    store = Store.at(spark, target)
    replay(read_snapshot(spark, data_dir), store, "block_prices", track_block_prices)
    latest_price = try_divide("latest_sum", "latest_sales").alias("latest_price")
    return block_prices(store).select(
        *BLOCK_KEYS,
        "latest_date",
        "latest_sales",
        latest_price,
        "record_price",
        "record_date",
    )


def _aggregate_latest_and_max_price(sales: DataFrame) -> DataFrame:
    return (
        sales.groupBy(*BLOCK_KEYS, "date")
        .agg(*sum_columns("sales", "price_sum"), F.max("resale_price").alias("highest"))
        .groupBy(*BLOCK_KEYS)
        .agg(
            F.max("date").alias("latest_date"),
            max_by("sales", "date").alias("latest_sales"),
            max_by("price_sum", "date").alias("latest_sum"),
            F.max("highest").alias("record_price"),
            min_by("date", struct(-col("highest"), "date")).alias("record_date"),
        )
    )
