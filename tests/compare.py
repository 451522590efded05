"""Helpers for comparing Spark results with DuckDB results and with each other."""

import duckdb
import pytest

from tests.made_up import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def run_sql(data_dir, query):
    """Run a DuckDB query and return its columns as (name, Spark type) pairs, and its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = connection.sql(query)
        return (
            list(zip(result.columns, map(_to_spark_type, result.types))),
            result.fetchall(),
        )


def fetch_sql_rows(data_dir, query):
    return run_sql(data_dir, query)[1]


def _to_spark_type(duckdb_type):
    name = str(duckdb_type)
    if name.endswith("[]"):
        return f"array<{_to_spark_type(name[:-2])}>"
    return _SPARK_TYPES.get(name, name.lower())


def _sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _approx_if_float(value):
    if isinstance(value, (list, tuple)):
        return [_approx_if_float(element) for element in value]
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert tuple(actual_row) == tuple(expected_row) or list(
            actual_row
        ) == _approx_if_float(expected_row), (actual_row, expected_row)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_equals_sql(result, data_dir, query):
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    columns, rows = run_sql(data_dir, query)
    assert result.dtypes == columns, (result.dtypes, columns)
    assert_same_rows(result.collect(), rows)
