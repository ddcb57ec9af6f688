"""Compare job output with DuckDB reference results computed from the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from flatledger.sql import prepend_common_ctes

INPUT_TABLES = (
    "resale_snapshot",
    "resale_archive",
    "resale_downloads",
    "town_lookup",
    "storey_lookup",
    "price_enquiries",
)
RELATIVE_TOLERANCE = 1e-9


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def query(data_dir: str, statement: str, **results: pa.Table) -> pd.DataFrame:
    """Run a SQL query against the input tables, the common CTEs and the given job results."""
    connection = connect(data_dir)
    for name, result in results.items():
        connection.register(name, result)
    return connection.sql(prepend_common_ctes(statement)).df(date_as_object=True)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and rounding errors in doubles."""
    connection = duckdb.connect()
    left = connection.from_arrow(actual)
    right = connection.from_arrow(expected)
    assert list(zip(left.columns, left.types)) == list(zip(right.columns, right.types))
    double_columns = [
        name for name, dtype in zip(left.columns, left.types) if dtype == "DOUBLE"
    ]
    sort_keys = [f'"{name}"' for name in left.columns if name not in double_columns]
    sort_keys += [f'try_cast("{name}" AS FLOAT)' for name in double_columns]
    actual, expected = (
        relation.order(", ".join(sort_keys)).to_arrow_table()
        for relation in (left, right)
    )

    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows for {expected.num_rows}"
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        if name in double_columns:
            matches = np.isclose(
                actual[name], expected[name], RELATIVE_TOLERANCE, 0, equal_nan=True
            )
            matches &= np.equal(actual[name].is_null(), expected[name].is_null())
        else:
            matches = np.array([a == b for a, b in zip(actual[name], expected[name])])
        row_index = int(matches.argmin())
        actual_row, expected_row = (
            table.slice(row_index, 1).to_pylist() for table in (actual, expected)
        )
        assert matches.all(), f"{name} differs: {actual_row} for {expected_row}"
