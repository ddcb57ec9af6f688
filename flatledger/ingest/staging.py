"""Assign ids to raw rows and cast them to the main table's schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count

from flatledger.functions.identity import unique_id
from flatledger.functions.parsing import parse_numeric_columns
from flatledger.operators.copies import number_duplicates, per_distinct_row
from flatledger.schemas import MAIN_SCHEMA
from flatledger.sources.inputs import read_snapshot
from flatledger.sources.lock import single_run
from flatledger.sources.tables import Store

STAGING = "staging"


def build_staging_rows(snapshot_df: DataFrame) -> DataFrame:
    """Assign an id to every row of a snapshot. Duplicate rows are separate sales and are all kept."""
    row_count = snapshot_df.count()
    histories_df = per_distinct_row(
        snapshot_df, array(count("*")).alias("history"), count=row_count
    )
    return cast_to_main_schema(number_duplicates(histories_df, count=row_count))


def cast_to_main_schema(numbered_df: DataFrame) -> DataFrame:
    """Cast raw rows with a hash and counter to the main schema. Unparseable numbers become null."""
    return numbered_df.withColumns(
        {"unique_id": unique_id(), **parse_numeric_columns()}
    ).selectExpr(*MAIN_SCHEMA)


def stage_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the staging table with today's snapshot, adding row ids and parsing numeric columns."""
    snapshot_df = read_snapshot(spark, data_dir, checked=True)
    store = Store.at(spark, target)
    with single_run(spark, store.folder):
        return store.replace(STAGING, build_staging_rows(snapshot_df))
