"""Register the stored warehouse tables as temporary views for Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.ingest.landing import read_landed_archive
from flatledger.ingest.merging import MAIN_TABLE, get_main_table
from flatledger.ingest.staging import STAGING
from flatledger.schemas import FACT_SCHEMA, MAIN_SCHEMA
from flatledger.sources.inputs import LANDING_TABLE, list_landed_partitions
from flatledger.sources.tables import Store
from flatledger.warehouse.clean import CLEAN_VIEW, clean_transactions
from flatledger.warehouse.dimensions import DIMENSION_KEYS
from flatledger.warehouse.fact import FACT_TABLE
from flatledger.warehouse.lookups import STOREY_LOOKUP_TABLE, TOWN_LOOKUP_TABLE


def open_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the warehouse tables found in ``folder`` and register each as a temporary view."""
    store = Store.at(spark, folder)
    schemas = {STAGING: MAIN_SCHEMA, FACT_TABLE: FACT_SCHEMA}
    tables = {
        name: store.read(name, schemas[name]) for name in filter(store.has, schemas)
    }
    for name in filter(
        store.has, [*DIMENSION_KEYS, TOWN_LOOKUP_TABLE, STOREY_LOOKUP_TABLE]
    ):
        tables[name] = spark.read.parquet(store.current(name))
    if list_landed_partitions(spark, store.folder):
        tables[LANDING_TABLE] = read_landed_archive(store)
    if store.has(MAIN_TABLE):
        tables[MAIN_TABLE] = get_main_table(store).read()
        tables[CLEAN_VIEW] = clean_transactions(tables[MAIN_TABLE])
    if not tables:
        raise FileNotFoundError(f"there is no warehouse in {folder}")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables
