"""Helpers for comparing Spark and DuckDB results, ignoring row order and allowing a floating-point tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def _normalize_and_sort(table: pa.Table) -> pd.DataFrame:
    """Convert non-float columns to strings and sort the rows so that rounding errors do not affect their order."""
    exact_columns, float_columns = {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            assert np.isfinite(
                column.drop_null().to_numpy()
            ).all(), f"{name} is not finite"
            float_columns[name] = column.to_numpy()
        else:
            normalized = (
                column.cast(pa.int64())
                if pa.types.is_timestamp(column.type)
                else column
            )
            exact_columns[name] = list(map(repr, normalized.to_pylist()))
    float_sort_keys = {
        name: (values + np.pi / 1000).astype(np.float32)
        for name, values in float_columns.items()
    }
    sorted_index = (
        pd.DataFrame(exact_columns | float_sort_keys)
        .sort_values([*exact_columns, *float_sort_keys])
        .index
    )
    return (
        pd.DataFrame(exact_columns | float_columns)
        .loc[sorted_index]
        .reset_index(drop=True)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns in the same order and the same rows in any order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    left = _normalize_and_sort(actual)
    right = _normalize_and_sort(expected)
    for name in left:
        if left[name].dtype == float:
            matches = np.isclose(
                left[name], right[name], rtol=1e-8, atol=1e-9, equal_nan=True
            )
        else:
            matches = left[name] == right[name]
        assert (
            matches.all()
        ), f"{name} differs:\n{left[~matches].iloc[0].to_dict()}\n{right[~matches].iloc[0].to_dict()}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the result of a DuckDB query against the tables in ``data_dir``."""
    assert_same_rows(actual, run_sql(sql, data_dir))
