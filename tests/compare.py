"""Helpers for comparing a DataFrame with a DuckDB query result, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from kerbside.plans import inputs

TABLES = (inputs.RECORDS, inputs.DELIVERIES, inputs.ARCHIVE, inputs.RIDES, inputs.ZONES)


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database loaded with the input tables."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.register("source", pq.read_table(inputs.path(str(data_dir), table)))
        connection.execute(f"CREATE TABLE {table} AS FROM source")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples via Arrow, which preserves wall-clock times in any time zone."""
    table: pa.Table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return (
        [(type(value) is float, value is None) for value in row],
        [(is_null, 0 if is_null else value) for is_null, value in non_float_values],
        [
            (math.isnan(v), 0 if math.isnan(v) else v)
            for v in row
            if isinstance(v, float)
        ],
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n   got {actual_row}\nwanted {expected_row}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    result = connection.execute(sql)
    assert df.columns == [column[0] for column in result.description]
    assert_rows_equal(collect_rows(df), result.fetchall())
