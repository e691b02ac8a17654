"""Helpers for comparing a Spark result with a DuckDB query over the same Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(tables_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``tables_dir``."""
    connection = duckdb.connect()
    for table_path in Path(tables_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
        ).fetchall()
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, tables_dir: str | Path) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual = result_df.toArrow()
    with connect(tables_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), 1e-12, 1e-9, err_msg=name
            )
        elif not left.equals(right):
            pd.testing.assert_series_equal(
                left.to_pandas(), right.to_pandas(), obj=name
            )
            raise AssertionError(f"column {name} differs")


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
