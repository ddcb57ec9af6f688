"""Load the manually maintained town and storey range lookups as typed tables."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.sources.inputs import read_storey_lookup, read_town_lookup
from flatledger.sources.tables import Store

TOWN_LOOKUP_TABLE = "town_lookup"
STOREY_LOOKUP_TABLE = "storey_lookup"


def load_lookups(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite both lookup tables from their source files and return all loaded entries."""
    store = Store.at(spark, target)
    town_lookup_df = read_town_lookup(spark, data_dir)
    storey_lookup_df = read_storey_lookup(spark, data_dir)
    towns_df = store.replace(TOWN_LOOKUP_TABLE, town_lookup_df).selectExpr(
        "'town' AS lookup",
        "town_id AS id",
        "town AS name",
        "region AS category",
        "is_mature_estate",
    )
    storeys_df = store.replace(STOREY_LOOKUP_TABLE, storey_lookup_df).selectExpr(
        "'storey' AS lookup",
        "storey_id AS id",
        "storey_range AS name",
        "storey_category AS category",
    )
    return towns_df.unionByName(storeys_df, allowMissingColumns=True)
