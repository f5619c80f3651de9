"""Test helpers for creating Spark sessions, locating sample tables and comparing results."""

import contextlib
import io
import math
import os
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallymill.runtime import SESSION_SETTINGS

# Maps DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "bigint[]": "array<bigint>",
}


def create_local_session(base_dir: Path, num_partitions: int = 4) -> SparkSession:
    """Create a local SparkSession that retries a failed task once.

    The session time zone is deliberately far from UTC, since results must not depend on it.
    """
    spark = (
        SparkSession.builder.master(f"local[{num_partitions},2]")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.sql.shuffle.partitions", num_partitions)
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.ui.retainedExecutions", 1)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_tables_path(scale_factor: str) -> str:
    """Return the directory of the sample tables for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the query plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal, ignoring order and allowing a relative tolerance of 1e-9 for doubles."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = (str(dtype).lower() for dtype in expected.types)
        expected_dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, duckdb_types)
        ]
        assert df.dtypes == expected_dtypes, (df.dtypes, expected_dtypes)
        assert_same_rows(df, expected.fetchall())


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]
