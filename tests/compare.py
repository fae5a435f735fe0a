"""Helpers for comparing Spark results with expected rows or DuckDB queries on the same tables."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from crestline.sources.tables import SCHEMAS

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<bigint>": "BIGINT[]",
    "array<array<string>>": "VARCHAR[][]",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
    return connection


def run_query(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run ``sql`` against the tables in ``data_dir`` and return all rows."""
    return connect(data_dir).sql(sql).fetchall()


def assert_rows_equal(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order. Only doubles are compared with a tolerance."""
    double_flags = [dtype == "double" for _, dtype in result.dtypes]
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_null_safe_sort_key)
        for rows in (result.collect(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        pairs = zip(actual_row, expected_row, double_flags, strict=True)
        assert all(
            a == b or (is_double and _is_close(a, b)) for a, b, is_double in pairs
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that ``result`` has the same schema and rows as ``sql`` run against ``data_dir``."""
    connection = connect(data_dir)
    expected = connection.sql(sql)
    columns = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in result.dtypes
    ]
    assert columns == list(zip(expected.columns, map(str, expected.types), strict=True))
    expected_rows = expected.fetchall()
    assert expected_rows, "Comparing empty results proves nothing."
    assert_rows_equal(result, expected_rows)


def get_physical_plan(result: DataFrame) -> str:
    """Return Spark's initial physical plan as text."""
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain()
    return stdout.getvalue()


def get_final_plan(result: DataFrame) -> str:
    """Run the query and return the final adaptive query execution (AQE) plan as text."""
    result.collect()
    return get_physical_plan(result).partition("== Initial Plan ==")[0]


def _null_safe_sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _is_close(a: float | None, b: float | None) -> bool:
    return None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
