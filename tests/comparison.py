"""Helpers for comparing Spark results with expected rows from DuckDB or plain Python."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.catalog import get_reference_sql
from starmart.sources.archive import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str):
    """Open an in-memory DuckDB connection with the archive tables registered as views."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection


def fetch_sql_rows(data_dir: str, statement: str, *dependencies: str) -> list[tuple]:
    """Run ``statement`` and return its rows. The reference queries in ``dependencies`` are available as tables."""
    connection = connect(data_dir)
    for query_name in dependencies:
        connection.execute(
            f"CREATE TABLE {query_name} AS {get_reference_sql(query_name)}"
        )
    return connection.execute(statement).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows of ``df`` as tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_input_files(df: DataFrame) -> set[str]:
    """Return the files that the rows of ``df`` are read from."""
    return {path for (path,) in collect_rows(df.select(F.input_file_name()))}


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [
        (value is not None, 0.0 if isinstance(value, float) else value) for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    actual_df: DataFrame,
    query_name: str,
    data_dir: str,
    collected_rows: list[tuple] | None = None,
) -> None:
    """Assert that the schema and rows match the reference query. Pass ``collected_rows`` to avoid collecting again."""
    connection = connect(data_dir)
    connection.execute(f"CREATE TABLE expected AS {get_reference_sql(query_name)}")
    duckdb_schema = connection.execute("DESCRIBE expected").fetchall()
    expected_dtypes = [
        (column, SPARK_TYPES.get(duckdb_type))
        for column, duckdb_type, *_ in duckdb_schema
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"got {actual_df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(
        actual_df if collected_rows is None else collected_rows,
        connection.execute("SELECT * FROM expected").fetchall(),
    )
