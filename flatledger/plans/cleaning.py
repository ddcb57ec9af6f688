"""Data cleaning pipeline in which each repair is computed from the previous repair's output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, inline, struct

from flatledger.ingest.staging import build_staging_rows
from flatledger.operators.joins import join_lookup
from flatledger.operators.levels import join_narrowest_level
from flatledger.operators.sparse_joins import join_sparse
from flatledger.quality.lookup_matches import suggest_towns
from flatledger.quality.repairs import (
    IMPUTATION_LEVELS,
    compute_area_modes,
    compute_lease_start_modes,
)
from flatledger.quality.spellings import standardize_streets
from flatledger.schemas import ADDRESS_COLUMNS, RAW_COLUMNS
from flatledger.sources.inputs import read_snapshot, read_town_lookup
from flatledger.sources.lock import single_run
from flatledger.sources.tables import Store
from flatledger.sources.workspace import checkpointed, measured

REPAIRED_COLUMNS = ("town", "street_name", "lease_commence_date", "floor_area_sqm")


def repaired_sales(staged_df: DataFrame, town_lookup_df: DataFrame) -> DataFrame:
    """Repair the staged rows and record each row's modifications in a ``changes`` array."""
    original_values = struct(*REPAIRED_COLUMNS).alias("old")
    df = checkpointed(staged_df.select("unique_id", *RAW_COLUMNS, original_values))
    df = _apply_repairs(
        df, "town", [], suggest_towns(df, town_lookup_df), "suggested_town"
    )
    df = _apply_repairs(
        df, "street_name", ["town"], standardize_streets(df), "standard_name"
    )

    lease_starts_df = checkpointed(
        df.select(*ADDRESS_COLUMNS, "lease_commence_date").distinct()
    )
    lease_modes_df = join_lookup(
        lease_starts_df,
        compute_lease_start_modes(df, "lease_commence_date"),
        ADDRESS_COLUMNS,
        "inner",
    )
    df = _apply_repairs(
        df, "lease_commence_date", ADDRESS_COLUMNS, lease_modes_df, "usual_year"
    )

    missing_area_df = df.filter("floor_area_sqm IS NULL OR floor_area_sqm <= 0")
    imputed_df = join_narrowest_level(
        missing_area_df, compute_area_modes(df, "floor_area_sqm"), IMPUTATION_LEVELS
    )
    imputed_df = imputed_df.withColumn(
        "floor_area_sqm", coalesce("filled_area", "floor_area_sqm")
    )
    df = df.filter("floor_area_sqm > 0").union(imputed_df.select(*df.columns))

    changes_sql = ", ".join(
        f"""IF({name} <=> old.{name}, NULL, named_struct('column', '{name}',
               'old_value', string(old.{name}), 'new_value', string({name})))"""
        for name in REPAIRED_COLUMNS
    )
    return df.withColumn("changes", expr(f"array_compact(array({changes_sql}))")).drop(
        "old"
    )


def publish_repaired_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Correct towns, street names and lease starts, impute missing areas, and publish the sales.

    Row IDs are preserved, and ``repaired`` lists the columns that changed. The ``repair_log``
    table records the old and new value of each change.
    """
    staged_df = build_staging_rows(read_snapshot(spark, data_dir, checked=True))
    sales_df = repaired_sales(staged_df, read_town_lookup(spark, data_dir))
    store = Store.at(spark, target)
    with single_run(spark, store.folder):
        store.replace("repair_log", sales_df.select("unique_id", inline("changes")))
        output_df = sales_df.withColumn("repaired", col("changes.column")).drop(
            "changes"
        )
        return store.replace("repaired_sales", output_df)


def _apply_repairs(
    df: DataFrame,
    column: str,
    location_cols: Sequence[str],
    repairs_df: DataFrame,
    replacement_col: str,
) -> DataFrame:
    """Apply replacements matched on location and current value, using a sparse join to limit shuffle."""
    join_key = struct(*location_cols, column).alias("stated")
    changes_df = repairs_df.filter(
        f"{replacement_col} IS NOT NULL AND NOT ({replacement_col} <=> {column})"
    )
    joined_df = join_sparse(
        df.select("*", join_key),
        measured(changes_df.select(join_key, replacement_col)),
        "stated",
    )
    return joined_df.withColumn(column, coalesce(replacement_col, column)).select(
        *df.columns
    )
