"""Helpers for comparing results regardless of row order, with floating-point tolerance."""

import math
from pathlib import Path

import duckdb

from gridlens.catalog import get_query_sql, ready_made_queries
from gridlens.schema import AUDIT_LOG, FACT_TABLES, PAYLOADS, ROW_UPDATES

ALL_TABLES = (*FACT_TABLES, PAYLOADS, ROW_UPDATES, AUDIT_LOG)


def collect_sorted(df, *columns):
    """Collect a DataFrame, or the selected columns, as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row):
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return non_floats and [
        (is_null, str(type(value)), value) for is_null, value in non_floats
    ], _float_fields(row)


def _float_fields(row):
    return [
        (position, value)
        for position, value in enumerate(row)
        if isinstance(value, float)
    ]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, data_dir: Path):
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_query_matches_sql(spark, query_name: str, data_dir: Path):
    columns, expected = run_sql(get_query_sql(query_name), data_dir)
    result_df = ready_made_queries()[query_name](spark, str(data_dir))
    assert result_df.columns == columns
    assert_same_rows(collect_sorted(result_df), expected)
