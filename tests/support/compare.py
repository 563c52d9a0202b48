"""Helpers for comparing Spark results with SQL definitions and expected values."""

import math
import re
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from acreline.definitions import build_sql_definition


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB, loading only the tables it references from ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", statement):
                connection.from_arrow(pq.read_table(path)).create(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir: str, definition_name: str) -> pa.Table:
    """Run the named SQL definition and return its result."""
    return run_sql(data_dir, build_sql_definition(definition_name))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order can vary.
    """
    expected_types = [
        from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString()
        for field in expected.schema
    ]
    assert actual.dtypes == list(
        zip(expected.column_names, expected_types, strict=True)
    )
    actual_rows = sorted(
        (tuple(row.values()) for row in actual.toArrow().to_pylist()), key=_sort_key
    )
    expected_rows = sorted(
        (tuple(row.values()) for row in expected.to_pylist()), key=_sort_key
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column. Nulls sort first."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def index_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that each key is unique."""
    rows = df.collect()
    rows_by_key = {
        (
            tuple(row[name] for name in key_columns)
            if len(key_columns) > 1
            else row[key_columns[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key
