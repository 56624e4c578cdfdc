"""Helpers for comparing Spark results with their reference SQL definitions."""

import math
import os
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stayspark.definitions import load_sql_definition


def sample_data_dir(scale: str) -> str:
    """Return the sample dataset directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_definition(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the named SQL definition, ignoring row order."""
    assert_matches_sql(result, load_sql_definition(name), data_dir)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the query output, ignoring row order."""
    connection = connect(data_dir)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    connection.register("actual", result.toArrow())

    def get_schema(table: str) -> list[tuple[str, str]]:
        return [row[:2] for row in connection.execute(f"DESCRIBE {table}").fetchall()]

    assert get_schema("actual") == get_schema("expected")
    exact_columns = ", ".join(
        f'"{column}"' for column, dtype in get_schema("actual") if dtype != "DOUBLE"
    )
    for left, right in (("actual", "expected"), ("expected", "actual")):
        diff_sql = f"SELECT {exact_columns} FROM {left} EXCEPT ALL SELECT {exact_columns} FROM {right}"
        rows = connection.execute(f"{diff_sql} ORDER BY ALL").fetchall()
        assert (
            not rows
        ), f"{len(rows)} rows are only in the {left} result, such as {rows[:3]}"

    for column in (
        column for column, dtype in get_schema("actual") if dtype == "DOUBLE"
    ):
        actual, expected = (
            connection.execute(
                f"SELECT {column} FROM {table} ORDER BY {exact_columns}"
            ).fetchall()
            for table in ("actual", "expected")
        )
        assert all(
            math.isclose(a, b, abs_tol=1e-9) for (a,), (b,) in zip(actual, expected)
        )
