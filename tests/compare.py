"""Helpers for comparing results, ignoring row order and allowing a floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert the rows are equal as multisets. Distinct rows must differ in a non-float column."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_non_float_sort_key,
    )
    expected = sorted(expected, key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: pa.Table, sql: str, base_dir: str) -> None:
    """Assert the schema and rows match DuckDB's result for ``sql`` on the ``base_dir`` tables."""
    expected = run_sql(sql, base_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def run_sql(sql: str, base_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in ``base_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(base_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
        return connection.sql(sql).to_arrow_table()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
