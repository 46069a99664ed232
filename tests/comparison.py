"""Helpers for order-insensitive result comparison and for running reference SQL in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wetlane.sources.dataset import TABLE_SCHEMAS, table_path


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run `sql` against the dataset. Entries in `tables` add to or override the dataset's tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS.keys() - tables.keys():
            if Path(table_path(data_dir, name)).exists():
                connection.read_parquet(table_path(data_dir, name)).create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table | list) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        round(value, 6) if isinstance(value, float) else -math.inf for value in row
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows match in any order, counting duplicates and tolerating floating-point error."""
    if not isinstance(actual, list) and not isinstance(expected, list):
        assert actual.schema.names == expected.schema.names
    left, right = (
        sorted(to_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(left) == len(right), f"found {len(left)} rows, expected {len(right)}"
