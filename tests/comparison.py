"""Helpers for comparing results against DuckDB queries over the same Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _normalize_type(dtype: pa.DataType) -> str:
    return (
        f"list<{_normalize_type(dtype.value_type)}>"
        if pa.types.is_list(dtype)
        else str(dtype)
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort rows by the non-double columns, which are compared exactly."""
    keys = {}
    for name, column in zip(table.column_names, table.columns):
        if "double" not in str(column.type):
            is_list = pa.types.is_list(column.type)
            keys[name] = (
                pc.binary_join(column.cast(pa.list_(pa.string())), ",")
                if is_list
                else column
            )
    return (
        table.take(
            pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
        )
        if keys
        else table
    )


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles may differ by ``tolerance``."""
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, left, right in zip(
        actual.column_names, _sort_rows(actual).columns, _sort_rows(expected).columns
    ):
        assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(
                pc.list_value_length(right)
            ), f"lengths differ in {name}"
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        if pa.types.is_floating(left.type):
            left = left.drop_null().to_numpy()
            right = right.drop_null().to_numpy()
            np.testing.assert_allclose(
                left, right, rtol=0, atol=tolerance, equal_nan=False, err_msg=name
            )
        else:
            assert left.equals(right), f"values differ in {name}"
