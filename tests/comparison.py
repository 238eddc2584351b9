"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barwright.schemas import INPUT_SCHEMAS
from barwright.sources.tables import table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a relative tolerance of 1e-9."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert len(actual) == len(expected)
    for name, dtype in _get_column_types(actual):
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(dtype):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), f"lengths of {name}"
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
            dtype = dtype.value_type
        if pa.types.is_floating(dtype):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, 1e-9, 1e-10, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    floats_last = sorted(
        _get_column_types(table), key=lambda column: pa.types.is_floating(column[1])
    )
    return table.sort_by(
        [
            (name, "ascending")
            for name, dtype in floats_last
            if not pa.types.is_list(dtype)
        ]
    )
