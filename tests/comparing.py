"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.builders import TABLE_COLUMNS
from ticketlake.equivalent_sql import build_equivalent_sql


def collect_sorted_rows(
    result: DataFrame | pa.Table, *columns: str
) -> list[tuple[Any, ...]]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first and timestamps in UTC."""
    table = _to_utc_table(result)
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same schema and rows."""
    actual = _to_utc_table(actual)
    expected = _to_utc_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def run_reference_sql(job: Callable[..., DataFrame], data_dir: str) -> pa.Table:
    """Run a job's equivalent SQL in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for table_name in TABLE_COLUMNS:
            conn.sql(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{data_dir}/{table_name}.parquet')"
            )
        return conn.sql(build_equivalent_sql(job)).to_arrow_table()


def _to_utc_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    dtypes = (
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def _row_sort_key(row: tuple[Any, ...]) -> list[tuple[bool, Any]]:
    non_float_values = [None if isinstance(value, float) else value for value in row]
    return [(value is not None, value) for value in (*non_float_values, *row)]


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected
