"""Shared test helpers."""

import math
import os
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from salesvane.sources.schemas import SCHEMAS

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "integer": "int",
}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the source tables in ``data_dir`` and return its rows."""
    return connect_duckdb(data_dir).sql(sql).fetchall()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string, before or after execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by a query's Parquet scans. Adaptive execution must be disabled."""
    fresh_df = df.select("*")
    fresh_df.collect()
    leaves = fresh_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        s for s in map(leaves.apply, range(leaves.size())) if "parquet" in s.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (1, v) if v is not None and not isinstance(v, float) else (0, 0) for v in row
    ]
    return exact_values, [float(f"{v:.6g}") for v in row if isinstance(v, float)]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that rows match, comparing floats with a tolerance and all other values exactly."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query.

    Row order is checked only if the last line of the query starts with ``ORDER BY``.
    """
    relation = connect_duckdb(data_dir).sql(sql)
    types = [str(data_type).lower() for data_type in relation.types]
    expected = [
        (name, _SPARK_TYPE_NAMES.get(t, t)) for name, t in zip(relation.columns, types)
    ]
    assert df.dtypes == expected, f"{df.dtypes} != {expected}"
    ordered = sql.splitlines()[-1].startswith("ORDER BY")
    assert_same_rows(rows(df), relation.fetchall(), ordered)
