"""Key and referential integrity checks for the warehouse, since Parquet enforces no constraints."""

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from flatledger.warehouse.clean import CLEAN_VIEW
from flatledger.warehouse.dimensions import DIM_DATE, DIMENSION_KEYS
from flatledger.warehouse.fact import FACT_TABLE


def run_integrity_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the number of ``failing_rows`` for each ``table_name`` and ``check``.

    Dimensions are checked for null keys (``missing_key``), duplicate keys (``repeated_key``) and
    orphaned foreign keys in the fact table (``unlisted_key``). The cleaned view is checked for
    ``repeated_key``. The fact table is reconciled against the sales in the calendar range for
    ``missing_sale``, ``unknown_sale`` and ``multiplied_sale``.
    """
    return reduce(
        DataFrame.unionByName, [*_check_dimensions(tables), _check_sales(tables)]
    )


def _check_dimensions(tables: Mapping[str, DataFrame]) -> Iterator[DataFrame]:
    for name, key in DIMENSION_KEYS.items():
        dim_keys = tables[name].selectExpr(f"{key} AS key", "true AS is_listed")
        fact_keys = tables[FACT_TABLE].selectExpr(f"{key} AS key", "false AS is_listed")
        counts = (
            dim_keys.unionByName(fact_keys)
            .groupBy("key")
            .agg(
                expr("count_if(is_listed) AS listed"),
                expr("count_if(NOT is_listed) AS used"),
            )
        )
        yield _count_failures(
            counts,
            {
                (name, "missing_key"): "IF(key IS NULL, listed, 0)",
                (
                    name,
                    "repeated_key",
                ): "IF(key IS NOT NULL AND listed > 1, listed - 1, 0)",
                (name, "unlisted_key"): "IF(key IS NOT NULL AND listed = 0, used, 0)",
            },
        )


def _check_sales(tables: Mapping[str, DataFrame]) -> DataFrame:
    first_day, last_day = tables[DIM_DATE].agg(F.min("date"), F.max("date")).first()
    in_calendar = col("date").between(lit(first_day), lit(last_day))
    loaded = tables[CLEAN_VIEW].select(
        "unique_id", in_calendar.eqNullSafe(True).alias("is_due")
    )
    facts = tables[FACT_TABLE].selectExpr("transaction_id AS unique_id")
    counts = (
        loaded.unionByName(facts, allowMissingColumns=True)
        .groupBy("unique_id")
        .agg(
            count("is_due").alias("loaded"),
            count_if("is_due").alias("due"),
            count_if(isnull("is_due")).alias("facts"),
        )
    )
    return _count_failures(
        counts,
        {
            (CLEAN_VIEW, "repeated_key"): "greatest(loaded - 1, 0)",
            (FACT_TABLE, "missing_sale"): "IF(facts = 0, due, 0)",
            (FACT_TABLE, "unknown_sale"): "IF(due = 0, facts, 0)",
            (FACT_TABLE, "multiplied_sale"): "greatest(facts - 1, 0)",
        },
    )


def _count_failures(
    counts: DataFrame, failure_exprs: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Sum the failing rows for several checks in a single pass and return one row per check."""
    results = (
        struct(
            lit(table).alias("table_name"),
            lit(check).alias("check"),
            zeroifnull(F.sum(expr(count_expr))).alias("failing_rows"),
        )
        for (table, check), count_expr in failure_exprs.items()
    )
    return counts.agg(array(*results).alias("results")).select(inline("results"))
